"""Change feeds lead from one state to the next, and report the keys that differ."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest
from patitas.operators.changes import apply_changes, changed_rows, summarise_changes
from patitas.operators.incremental import SchemaMismatch
from patitas.plans import sql as oracle
from patitas.plans.changes import STAR_KEYS, PublishedStar
from patitas.sources.raw import RAW_TABLES

OLD = [("a", 1), ("a", 1), ("b", None), ("c", 3), ("c", 4), (None, 5), ("e", 6), ("f", None)]
NEW = [("a", 1), ("b", None), ("c", 3), ("c", 7), ("c", 7), (None, 8), ("d", 9), ("f", 0)]


def test_feed_of_hand_worked_rows(spark):
    old, new = (spark.createDataFrame(rows, "k string, v int") for rows in (OLD, NEW))
    feed = changed_rows(old, new, "k")
    assert {r.row_key: (r.change, r.old_rows, r.new_rows) for r in summarise_changes(feed, "k").collect()} == {
        "a": ("changed", 2, 1), "c": ("changed", 2, 3), None: ("changed", 1, 1),
        "d": ("added", 0, 1), "e": ("removed", 1, 0), "f": ("changed", 1, 1),
    }
    assert Counter(map(tuple, apply_changes(old, feed, "k").collect())) == Counter(NEW)
    assert changed_rows(old, old, "k").isEmpty()
    with pytest.raises(SchemaMismatch):
        changed_rows(old, new.withColumnRenamed("v", "w"), "k")


def test_published_tables_follow_their_builds(spark, scratch):
    star = PublishedStar(spark, scratch)
    columns = "dim_campana_key string, budget int"
    for rows in ([], OLD, OLD, NEW, []):
        before = Counter() if not star.table("dim_campaigns").exists() else Counter(map(tuple, star.table("dim_campaigns").read().collect()))
        found = star.publish({"dim_campaigns": spark.createDataFrame(rows, columns)}).collect()
        assert Counter(map(tuple, star.table("dim_campaigns").read().collect())) == Counter(rows)
        assert bool(found) == (before != Counter(rows))


def _states(folder, name, until):
    """Rows of a table by key, in SQL, over loads before ``until``."""
    con = duckdb.connect()
    for t in [*RAW_TABLES, "map_razas", "map_especies_reglas"]:
        limit = f" WHERE _loaded_at < TIMESTAMP '{until}'" if t in ("adopters", "animales", "movimientos", "donations") else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}'){limit}")
    cur = con.execute(oracle.load(name))
    at = [d[0] for d in cur.description].index(STAR_KEYS[name])
    out = {}
    for row in cur.fetchall():
        out.setdefault(row[at], Counter())[row] += 1
    return out
