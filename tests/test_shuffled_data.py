"""Long rows and hashed keys are shuffled and stored no more often than needed."""

import datetime as dt

import pytest

from patitas.functions.keys import surrogate_key
from patitas.operators.incremental import HighWaterMark, catch_up
from patitas.operators.linkage import Field, likely_pairs
from patitas.operators.store import VersionedTable
from patitas.plans import facts, marts
from patitas.plans.changes import PublishedStar
from patitas.plans.repair import keyed_as_built
from patitas.plans.warehouse import Warehouse


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables that are too large to broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _movements(spark):
    row = ("M1", "A1", "U1", "S1", "INGRESO", "Rescate", 1, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))
    rows = spark.createDataFrame([row], "movimiento_id string, animal_id string, user_id string, sede_id string, tipo_evento string, "
                                 "metodo_evento string, coste_operacion int, fecha_evento timestamp_ntz, _run timestamp_ntz")
    return rows.withColumn("movimiento_key", surrogate_key("movimiento_id"))


def _keyed(spark, movements, animals):
    users = spark.createDataFrame([("U1", "user")], "natural_user_id string, dim_usuario_key string")
    sites = spark.createDataFrame([("S1", "site")], "natural_sede_id string, dim_sede_key string")
    return marts.key_movements(movements, animals, users, sites, extra=["animal_id", "_run"])


def test_winners_are_shuffled_once(spark, large_tables):
    day = lambda n: dt.datetime(2026, 1, n)
    runs = spark.createDataFrame([("a", day(1), day(1)), ("b", day(1), day(1)), ("a", day(2), day(2)), ("c", day(3), day(3))],
                                 "key string, at timestamp_ntz, _run timestamp_ntz")
    fact = catch_up(None, runs, "key", HighWaterMark("at"), "_run")
    assert sorted(map(tuple, fact.collect())) == [("a", day(2)), ("b", day(1)), ("c", day(3))]
    # What picks the winners stands in the plan once.
    assert _plan(catch_up(None, runs, "key", HighWaterMark("at"), "_run")).count("Window [row_number()") == 1


def test_pending_runs_are_not_held_in_memory(spark, scratch, monkeypatch):
    commit, held = facts._commit_batch, []

    def watched(store, batch, *args):
        held.append("InMemoryTableScan" in _plan(batch))
        return commit(store, batch, *args)

    monkeypatch.setattr(facts, "_commit_batch", watched)
    runs = spark.createDataFrame([("a", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))], "key string, at timestamp_ntz, _run timestamp_ntz")
    stored = facts.maintain_fact(VersionedTable(spark, scratch), runs, "key", HighWaterMark("at"))
    assert stored.count() == 1 and held == [False]


def test_movement_keys_are_made_after_the_lookups(spark, large_tables):
    animals = spark.createDataFrame([("A1", "animal")], "natural_animal_id string, dim_animal_key string")
    keyed = _keyed(spark, _movements(spark), animals)
    assert keyed.select("dim_animal_key", "dim_usuario_key", "dim_sede_key").first() == ("animal", "user", "site")
    plan = keyed._jdf.queryExecution().optimizedPlan().toString()
    assert "movimiento_key" not in plan[plan.index("Join") :]


def test_repair_looks_animals_up_once(spark, large_tables):
    keys = spark.sql("select 'A1' natural_animal_id, array(struct(timestamp_ntz'2026-01-01' since, 'then' key)) keys")
    runs = keyed_as_built(_keyed(spark, _movements(spark), None), keys)
    assert [r.dim_animal_key for r in runs.collect()] == ["then"]
    plan = runs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 3 and "movimiento_key" not in plan[plan.index("Join") :]


def test_blocks_are_dealt_without_a_shuffle_of_their_own(spark, large_tables):
    people = spark.createDataFrame([("1", "ana", "x"), ("2", "ana", "x"), ("3", "eva", "y")], "id string, name string, town string")
    pairs = likely_pairs(people, [Field("name"), Field("town")], [[people.name, people.town]])
    assert [(r.u, r.v) for r in pairs.collect()] == [("1", "2")]
    assert "SortMergeJoin" not in _plan(pairs)


def test_facts_look_up_the_published_dimensions(spark, small, scratch):
    warehouse = Warehouse(spark, small)
    PublishedStar(spark, scratch).store(warehouse)
    read = warehouse.donation_runs().inputFiles()
    assert not [f for f in read if "adopters" in f] and [f for f in read if "/tables/dim_users/" in f]


def test_stored_keys_are_compressed(spark, scratch):
    table = VersionedTable(spark, scratch)
    table.overwrite(spark.range(5000).select(surrogate_key("id").alias("key")))
    files = table.read().inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
