"""Catch-up of many runs in one job equals applying them one by one."""

import datetime as dt
from decimal import Decimal
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patitas.plans import facts
from patitas.operators.incremental import HighWaterMark, SchemaMismatch, catch_up, schema_differences
from patitas.operators.store import VersionedTable
from patitas.plans.warehouse import Warehouse

from brute import sequential_fact


def _multiset(rows):
    return Counter(tuple(sorted(r.items())) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_movements_catch_up_matches_run_by_run(spark, data_root, folder):
    runs = Warehouse(spark, os.path.join(data_root, folder)).movement_runs()
    got = catch_up(None, runs, "movimiento_key", facts.MOVEMENT_MARK, "_run", facts.movement_prefer())
    want = sequential_fact([r.asDict() for r in runs.collect()], "movimiento_key", "fecha_evento")
    assert _multiset(r.asDict() for r in got.collect()) == _multiset(want)


def test_donations_catch_up_matches_run_by_run(spark, data_root):
    runs = Warehouse(spark, os.path.join(data_root, "sf0.001")).donation_runs()
    got = catch_up(None, runs, "donation_key", facts.DONATION_MARK, "_run")
    want = sequential_fact([r.asDict() for r in runs.collect()], "donation_key", "fecha_key")
    assert _multiset(r.asDict() for r in got.collect()) == _multiset(want)


def test_lookback_keeps_every_strict_key(spark, data_root):
    runs = Warehouse(spark, os.path.join(data_root, "sf0.001")).movement_runs()
    strict = catch_up(None, runs, "movimiento_key", facts.MOVEMENT_MARK, "_run", facts.movement_prefer())
    loose = catch_up(None, runs, "movimiento_key", HighWaterMark("fecha_evento", lookback="7 days"), "_run", facts.movement_prefer())
    assert strict.select("movimiento_key").exceptAll(loose.select("movimiento_key")).distinct().isEmpty()
    want = sequential_fact([r.asDict() for r in runs.collect()], "movimiento_key", "fecha_evento", lookback=dt.timedelta(days=7))
    assert _multiset(r.asDict() for r in loose.collect()) == _multiset(want)


def test_commits_in_steps_equal_one_commit(spark, data_root, scratch):
    runs = Warehouse(spark, os.path.join(data_root, "sf0.001")).movement_runs()
    one = facts.maintain_fact(VersionedTable(spark, os.path.join(scratch, "a")), runs, "movimiento_key", facts.MOVEMENT_MARK, facts.movement_prefer())
    store = VersionedTable(spark, os.path.join(scratch, "b"))
    steps = facts.maintain_fact(store, runs, "movimiento_key", facts.MOVEMENT_MARK, facts.movement_prefer(), max_runs_per_commit=250)
    assert store.manifest()["version"] > 1
    assert one.exceptAll(steps).isEmpty() and steps.exceptAll(one).isEmpty()
    version = store.manifest()["version"]
    facts.maintain_fact(store, runs, "movimiento_key", facts.MOVEMENT_MARK, facts.movement_prefer())
    assert store.manifest()["version"] == version


def test_schema_guard(spark):
    target = spark.createDataFrame([("k", Decimal("1.5"))], "movimiento_key string, coste decimal(10,2)").schema
    delta = spark.createDataFrame([("k", "x", "n")], "MOVIMIENTO_KEY string, coste string, nota string").schema
    diff = schema_differences(target, delta)
    assert sorted(diff) == [("coste", "retyped", "decimal(10,2)", "string"), ("nota", "added", None, "string")]
    base = spark.createDataFrame([("k", dt.datetime(2024, 1, 1))], "k string, t timestamp_ntz")
    bad = spark.createDataFrame([("k", dt.datetime(2024, 1, 2), "x", 1)], "k string, t timestamp_ntz, extra string, _run int")
    with pytest.raises(SchemaMismatch):
        catch_up(base, bad, "k", HighWaterMark("t"), "_run")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_month_partitioned_commits_match_run_by_run(spark, data_root, scratch, folder):
    """Commits of 100 runs each, rewriting only touched months, give the literal result."""
    runs = Warehouse(spark, os.path.join(data_root, folder)).movement_runs()
    store = VersionedTable(spark, os.path.join(scratch, "m"))
    got = facts.maintain_fact(store, runs, "movimiento_key", facts.MOVEMENT_MARK, facts.movement_prefer(), 100)
    want = sequential_fact([r.asDict() for r in runs.collect()], "movimiento_key", "fecha_evento")
    assert _multiset(r.asDict() for r in got.collect()) == _multiset(want)
    assert len(store.meta["months"]) > 12
