"""Fitting a model computes its examples once; all rows are made up."""

import datetime as dt

import pytest

from patitas.plans import models

DAY = dt.datetime(2025, 1, 1)


@pytest.fixture()
def counted(spark):
    """A table whose rows are counted each time they are computed."""
    seen = spark.sparkContext.accumulator(0)

    def build(rows, schema):
        def count(batches):
            for b in batches:
                seen.add(b.num_rows)
                yield b

        return spark.createDataFrame(rows, schema).mapInArrow(count, schema)

    return build, seen


@pytest.fixture()
def stays(counted):
    rows = []
    for i in range(120):
        days = None if i % 4 == 0 else 10 + 3 * (i % 50)
        start = DAY + dt.timedelta(days=i)
        rows.append((f"k{i}", f"a{i}", start, None if days is None else start + dt.timedelta(days=days), days, days is not None, "s1"))
    schema = "intake_key string, animal_id string, intake_at timestamp_ntz, exit_at timestamp_ntz, stay_days int, adopted boolean, intake_sede_id string"
    return counted[0](rows, schema)


@pytest.fixture()
def animals(spark):
    rows = [(f"a{i}", "Perro" if i % 2 else "Gato", "Mestizo", "M", dt.date(2020, 1, 1), 5.0, True, "Sano") for i in range(120)]
    return spark.createDataFrame(
        rows,
        "natural_animal_id string, especie_animal string, raza_animal string, sexo_animal string, fecha_nacimiento date, "
        "peso_kg double, tiene_microchip boolean, condicion_ingreso string",
    )


def test_stagnation_risk(counted, stays, animals, scratch):
    out, _ = models.stagnation_risk(stays, animals, dt.date(2025, 5, 1), scratch)
    assert out.count() > 0 and counted[1].value == 120


def test_adoption_time(counted, stays, animals, scratch):
    out, _ = models.adoption_time(stays, animals, scratch)
    assert out.count() == 30 and counted[1].value == 120


def test_donor_lapse(spark, counted, scratch):
    build, seen = counted
    day = lambda i: dt.date(2025, 1, 1) + dt.timedelta(days=i)
    gifts = [(f"u{i % 60}", day(i if i % 60 < 30 else i % 100), 5.0 + i % 7, "card" if i % 3 else "cash", "c1") for i in range(240)]
    current = build(gifts, "usuario_key string, donation_date date, donation_amount double, payment_method string, campaign_id string")
    people = [(f"u{i}", "F", "socio", "web", "Lugo", True, dt.date(1980, 1, 1)) for i in range(60)]
    users = spark.createDataFrame(
        people,
        "dim_usuario_key string, genero_usuario string, tipo_usuario string, canal_captacion string, provincia string, "
        "es_socio boolean, fecha_nacimiento date",
    )
    out, _ = models.donor_lapse(current, users, day(120), day(240), scratch)
    # Habits before the cutoff, the main way to pay and gifts after it are three readings.
    assert out.count() == 60 and seen.value <= 3 * 240
