"""Stranded animal keys are found and repaired, and nothing else changes."""

import os

import pytest
from pyspark.sql import functions as F

from patitas import jobs
from patitas.operators.store import VersionedTable
from patitas.plans.repair import UNKNOWN_ANIMAL_KEY, animal_keys_by_load, repair_animal_keys
from patitas.plans.warehouse import Warehouse
from patitas.session import job_dir


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_fact_equals_the_fact_with_current_keys(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    changed = jobs.repair_stranded_movement_keys(spark, tables)
    pairs = {(r[0], r[1]): r[2] for r in changed.collect()}
    assert pairs and len(pairs) == changed.count() and all(old != new for (_, old), new in pairs.items())
    base = job_dir(spark, "repair_stranded_movement_keys", tables)
    nightly, repaired = (VersionedTable(spark, f"{base}/{name}") for name in ("nightly", "repaired"))
    # Nothing but the animal key of the listed rows has changed.
    listed = changed.select("movimiento_key", F.col("old_dim_animal_key").alias("dim_animal_key"), "new_dim_animal_key")
    by_hand = nightly.read().join(listed, ["movimiento_key", "dim_animal_key"], "left")
    by_hand = by_hand.withColumn("dim_animal_key", F.coalesce("new_dim_animal_key", "dim_animal_key"))
    assert same(repaired.read(), by_hand)
    assert same(repaired.read().drop("animal_id"), jobs.fact_movements_incremental(spark, tables))
    # A second repair, in place, changes nothing.
    before = repaired.parts()
    assert repair_animal_keys(repaired, repaired, Warehouse(spark, tables, jobs.AS_OF).dim_animals).isEmpty()
    assert repaired.parts() == before
    assert jobs.repair_stranded_movement_keys(spark, tables).exceptAll(changed).isEmpty()


def test_keys_by_load_match_dimensions_built_at_each_load(spark, small):
    wh = Warehouse(spark, small, jobs.AS_OF)
    raw = wh.raw("animales").cache()
    keys = {r.natural_animal_id: r.keys for r in animal_keys_by_load(wh.animals_history).collect()}
    stamps = sorted(r[0] for r in raw.select("_loaded_at").distinct().collect())
    for stamp in stamps[:: max(1, len(stamps) // 4)]:
        then = Warehouse(spark, small, jobs.AS_OF)
        then.raw = lambda name, stamp=stamp: raw.filter(F.col("_loaded_at") <= stamp)
        expected = {r.natural_animal_id: r.dim_animal_key for r in then.dim_animals.collect() if r.dim_animal_key != UNKNOWN_ANIMAL_KEY}
        got = {i: [k.key for k in own if k.since <= stamp] for i, own in keys.items()}
        assert {i: own[-1] for i, own in got.items() if own} == expected
