"""Records of one person are recognised by what they say, whatever their ids."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from patitas import jobs
from patitas.operators.linkage import pair_quality
from patitas.operators.store import VersionedTable
from patitas.plans.people import match_people
from patitas.session import job_dir

COLUMNS = ("user_key string, user_id string, nombre_completo string, genero_usuario string, fecha_nacimiento date, email string, "
           "telefono string, codigo_postal string, profesion string, canal_captacion string, fecha_alta_at date, ingested_at timestamp_ntz")


def made_up_people(seed=5, people=500):
    """Made-up people; two in five have a second record with a typing error and outdated or missing values."""
    r = random.Random(seed)
    syllables = ["ma", "ro", "lu", "ti", "sen", "bar", "vi", "co", "nel", "da", "que", "fi"]
    word = lambda: "".join(r.choice(syllables) for _ in range(3)).title()
    rows = []
    for i in range(people):
        name = f"{word()} {word()} {word()}"
        born, joined = dt.date(1950, 1, 1) + dt.timedelta(r.randrange(18000)), dt.date(2024, 1, 1) + dt.timedelta(r.randrange(800))
        phone = f"6{r.randrange(10**8):08d}" if i % 50 else "600000000"  # a phone that strangers share
        row = [name, r.choice(["FEMENINO", "MASCULINO"]), born, f"{name.split()[0].lower()}{i}@mail.example", phone,
               f"{r.randrange(1000, 52999):05d}", r.choice(["Estudiante", "Jubilada", None]), r.choice(["WEB", "RADIO"]), joined]
        rows.append((f"k{i}", f"U{i}", *row, dt.datetime(2026, 1, 1)))
        if r.random() < 0.4:
            at = r.randrange(1, len(name))
            row[0] = name[:at] + "x" + name[at + 1 :]
            for j in r.sample([2, 3, 4, 5, 8], 2):
                row[j] = None
            rows.append((f"k{i}b", f"U{i}", *row, dt.datetime(2026, 2, 1)))
    return rows


def groups(matched):
    found = defaultdict(set)
    for r in matched.collect():
        found[r.person_id].add(r.user_key)
    return {frozenset(g) for g in found.values()}


def test_misspelt_people_are_recognised(spark, scratch):
    rows = made_up_people()
    matched = match_people(spark, spark.createDataFrame(rows, COLUMNS), scratch + "/a")
    quality = VersionedTable(spark, scratch + "/a/quality").read().first()
    assert quality.true_pairs > 150 and quality.precision >= 0.9 and quality.recall >= 0.85, quality
    people = VersionedTable(spark, scratch + "/a/people").read()
    assert people.count() == len(groups(matched)) and people.agg(F.sum("records")).first()[0] == len(rows)

    random.Random(1).shuffle(rows)
    anew = [(r[0], f"new {i}", *r[2:]) for i, r in enumerate(rows)]
    assert groups(match_people(spark, spark.createDataFrame(anew, COLUMNS), scratch + "/b")) == groups(matched)


def test_rows_that_say_nothing_stay_apart(spark, scratch):
    silent = [(f"s{i}", f"S{i}", "Anónimo", "DESCONOCIDO", *[None] * 7, dt.datetime(2026, 1, 1)) for i in range(3)]
    users = spark.createDataFrame([*made_up_people(people=60), *silent], COLUMNS)
    assert {frozenset({f"s{i}"}) for i in range(3)} <= groups(match_people(spark, users, scratch + "/a"))
    assert match_people(spark, users.limit(0), scratch + "/b").count() == 0


def test_pair_quality_by_hand(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 2), ("c", 3)], "found string, truth int")
    assert tuple(pair_quality(rows, "found", "truth").first()) == (3, 2, 1, pytest.approx(1 / 3), 0.5)


def test_people_table_quality(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    assert jobs.match_person_records(spark, path).count() == jobs.stage_users(spark, path).count()
    quality = VersionedTable(spark, job_dir(spark, "match_person_records", path) + "/quality").read().first()
    assert quality.precision >= 0.9 and quality.recall >= 0.85
