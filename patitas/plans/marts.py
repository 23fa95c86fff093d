"""Gold tables: dimensions and facts of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.functions import text
from patitas.functions.keys import literal_key, surrogate_key
from patitas.operators.dedup import latest_per_key
from patitas.operators.lookups import bounded_broadcast, lookup

# Unknown members that facts point at when a natural id has no match.
UNKNOWN_ANIMAL_KEY = literal_key("-1")  # 6bb61e3b7bce0931da574d19d1d82c88
UNKNOWN_USER_KEY = "-1"
NO_CAMPAIGN_KEY = literal_key(None)  # f14cc5cdce0420f4a5a6b6d9d7b85f39

UNKNOWN_ANIMAL = {
    "dim_animal_key": UNKNOWN_ANIMAL_KEY,
    "natural_animal_id": "-1",
    "nombre_animal": "Animal No Registrado",
    "especie_animal": "Desconocido",
    "raza_animal": "Desconocido",
    "color_animal": "Desconocido",
    "sexo_animal": "Desconocido",
    "fecha_nacimiento": None,
    "peso_kg": None,
    "tiene_microchip": None,
    "condicion_ingreso": "Error en Origen",
}

UNKNOWN_USER = {
    "dim_usuario_key": UNKNOWN_USER_KEY,
    "natural_user_id": "Desconocido",
    "genero_usuario": "N/A",
    "fecha_nacimiento": None,
    "profesion": "N/A",
    "tipo_usuario": "N/A",
    "canal_captacion": "N/A",
    "es_socio": False,
    "fecha_alta_at": None,
    "codigo_postal": "N/A",
    "ciudad": "Desconocido",
    "provincia": "Desconocido",
}


def append_member(dim: DataFrame, values: dict) -> DataFrame:
    """``dim`` plus one constant row typed like the dimension's columns."""
    one = dim.sparkSession.range(1).select(
        *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(one)


def dim_users(users: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Golden record per person id, no contact data, with city and province."""
    golden = latest_per_key(users, ["user_id"], [F.col("ingested_at").desc(), F.col("user_key").asc()])
    codes = bounded_broadcast(postal_codes.select("zip_code", "city_name", "province_name"))
    joined = golden.join(codes, golden["codigo_postal"] == codes["zip_code"], "left")
    dim = joined.select(
        surrogate_key(F.col("user_id")).alias("dim_usuario_key"),
        F.col("user_id").alias("natural_user_id"),
        "genero_usuario",
        "fecha_nacimiento",
        "profesion",
        "tipo_usuario",
        "canal_captacion",
        "es_socio",
        "fecha_alta_at",
        F.coalesce("zip_code", F.lit("Inválido")).alias("codigo_postal"),
        F.coalesce("city_name", F.lit("Desconocido")).alias("ciudad"),
        F.coalesce("province_name", F.lit("Desconocido")).alias("provincia"),
    )
    return append_member(dim, UNKNOWN_USER)


def dim_animals(animals: DataFrame) -> DataFrame:
    """Golden record per normalised animal id, keeping its history key."""
    golden = latest_per_key(animals, ["animal_id"], [F.col("ingested_at").desc(), F.col("animal_key").asc()])
    dim = golden.select(
        F.col("animal_key").alias("dim_animal_key"),
        F.col("animal_id").alias("natural_animal_id"),
        "nombre_animal", "especie_animal", "raza_animal", "color_animal", "sexo_animal",
        "fecha_nacimiento", "peso_kg", "tiene_microchip", "condicion_ingreso",
    )
    return append_member(dim, UNKNOWN_ANIMAL)


def dim_sites(sites: DataFrame) -> DataFrame:
    """Cleansed sites with renamed keys; repeated ids stay repeated."""
    return sites.select(
        F.col("sede_key").alias("dim_sede_key"),
        F.col("sede_id").alias("natural_sede_id"),
        "nombre_sede", "tipo_instalacion", "capacidad_maxima", "direccion", "ciudad",
        "codigo_postal", "telefono", "responsable_sede", "is_active",
    )


def dim_campaigns(donations: DataFrame) -> DataFrame:
    """Campaigns as of each campaign's newest donation (NULL id is one group).

    The window's partial top-1 runs before the shuffle, so a campaign with
    very many gifts still sends one row per map task.
    """
    newest = latest_per_key(
        donations, ["campaign_id"], [F.col("donation_at").desc_nulls_last(), F.col("donation_key").asc()]
    )
    return newest.select(
        surrogate_key(F.col("campaign_id")).alias("dim_campana_key"),
        F.col("campaign_id").alias("natural_campaign_id"),
        text.title_case_trimmed(F.col("campaign_name")).alias("campaign_name"),
        F.col("campaign_budget").cast("double").alias("campaign_budget"),
    )


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in [start, end) with calendar attributes.

    Weeks start on Sunday, ISO weeks on Monday; the week of 1 January is week 1.
    """
    days = max((end - start).days, 0)
    d = F.col("date_day")
    base = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    year_ago = F.add_months(d, -12)
    sunday = lambda c: F.date_sub(c, F.dayofweek(c) - 1)
    monday = lambda c: F.date_sub(c, F.weekday(c))
    week = lambda c: (F.datediff(sunday(c), sunday(F.trunc(c, "year"))) / 7 + 1).cast("int")
    week_start = sunday(d)
    iso_week_start = monday(d)
    return base.select(
        d,
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.add_months(d, -12).alias("prior_year_date_day"),
        F.date_sub(d, 364).alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week(d).alias("week_of_year"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        week(year_ago).alias("prior_year_week_of_year"),
        sunday(year_ago).alias("prior_year_week_start_date"),
        F.date_add(sunday(year_ago), 6).alias("prior_year_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        iso_week_start.alias("iso_week_start_date"),
        F.date_add(iso_week_start, 6).alias("iso_week_end_date"),
        F.weekofyear(year_ago).alias("prior_year_iso_week_of_year"),
        monday(year_ago).alias("prior_year_iso_week_start_date"),
        F.date_add(monday(year_ago), 6).alias("prior_year_iso_week_end_date"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(year_ago, "month").alias("prior_year_month_start_date"),
        F.last_day(year_ago).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"),
    )


def calendar(movements: DataFrame, visits: DataFrame, donations: DataFrame) -> DataFrame:
    """``dim_date`` from the earliest to the latest day with a movement, visit or donation."""
    days = (
        movements.select(F.to_date("fecha_evento").alias("d"))
        .unionByName(visits.select(F.to_date("fecha_visita").alias("d")))
        .unionByName(donations.select(F.col("donation_date").alias("d")))
    )
    first, last = days.agg(F.min("d"), F.max("d")).first()
    if first is None:
        first, last = dt.date(2000, 1, 1), dt.date(1999, 12, 31)
    return dim_date(movements.sparkSession, first, last + dt.timedelta(days=1))


MOVEMENT_FACT_COLUMNS = [
    "movimiento_key", "dim_animal_key", "dim_usuario_key", "dim_sede_key", "dim_fecha_key",
    "natural_movimiento_id", "tipo_evento", "metodo_evento", "coste_operacion", "fecha_evento",
]

DONATION_FACT_COLUMNS = [
    "donation_key", "transaction_id", "usuario_key", "campana_key", "fecha_key", "importe", "metodo_pago",
]


def key_movements(movements: DataFrame, animals: DataFrame | None, users: DataFrame, sites: DataFrame, extra=()) -> DataFrame:
    """Staged movements with dimension keys; only the animal has a fallback.

    Ids match exactly; a natural id held by several dimension rows gives a
    row per match. ``extra`` columns of ``movements`` are carried along.
    Without ``animals``, all movements get the unknown animal's key, for callers that look it up themselves.

    Hashed keys take more room than all else in a row, so each is added as late as
    possible: the movement's own after the shuffles, and the user's, which most movements lack, before the animal's.
    """
    m = lookup(movements.drop("movimiento_key"), users, "user_id", "natural_user_id", {"dim_usuario_key": "dim_usuario_key"})
    if animals is None:
        m = m.withColumn("dim_animal_key", F.lit(UNKNOWN_ANIMAL_KEY))
    else:
        m = lookup(m, animals, "animal_id", "natural_animal_id", {"dim_animal_key": "dim_animal_key"},
                   unknown={"dim_animal_key": UNKNOWN_ANIMAL_KEY})
    m = lookup(m, bounded_broadcast(sites), "sede_id", "natural_sede_id", {"dim_sede_key": "dim_sede_key"})
    return m.select(
        surrogate_key("movimiento_id").alias("movimiento_key"), "dim_animal_key", "dim_usuario_key", "dim_sede_key",
        F.to_date("fecha_evento").alias("dim_fecha_key"),
        F.col("movimiento_id").alias("natural_movimiento_id"),
        "tipo_evento", "metodo_evento", "coste_operacion", "fecha_evento", *extra,
    )


def key_donations(donations: DataFrame, users: DataFrame, extra=()) -> DataFrame:
    """Staged donations with the donor key (``-1`` when unknown or anonymous)
    and the campaign key hashed directly from the campaign id."""
    d = lookup(donations, users, "user_id", "natural_user_id", {"usuario_key": "dim_usuario_key"},
               unknown={"usuario_key": UNKNOWN_USER_KEY})
    return d.select(
        "donation_key", "transaction_id", "usuario_key",
        surrogate_key(F.col("campaign_id")).alias("campana_key"),
        F.col("donation_date").alias("fecha_key"),
        F.col("donation_amount").alias("importe"),
        F.col("payment_method").alias("metodo_pago"),
        *extra,
    )
