"""Merges by key touch only the buckets and months that may hold the keys."""

import datetime as dt

from pyspark.sql import functions as F

from patitas.operators.buckets import BucketedTable, KeyIndex
from patitas.operators.incremental import HighWaterMark
from patitas.operators.store import VersionedTable
from patitas.plans.facts import maintain_fact
from patitas.streaming.changelog import newest_per_key


def test_a_batch_rewrites_only_its_buckets(spark, scratch):
    table = BucketedTable(VersionedTable(spark, f"{scratch}/t"), "k", newest_per_key(["k"], [F.col("v").desc()]), buckets=16)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k string, v int")
    table.append(rows(*((f"k{i}", 1) for i in range(200)), ("k5", 3)), 0)
    before = table.table.meta["parts"]
    table.append(rows(("k5", 2), ("k7", 9), (None, 1)), 1)
    table.append(rows(("k7", 99)), 1)  # a batch that was merged before the stop
    after = table.table.meta["parts"]
    assert 1 <= sum(before.get(b) != part for b, part in after.items()) <= 3 and len(before) == 16
    found = {r.k: r.v for r in table.current().collect()}
    assert table.current().count() == len(found) == 201
    assert (found["k5"], found["k7"], found["k8"], found[None]) == (3, 9, 1, 1)


def test_a_small_commit_reads_few_months(spark, scratch, monkeypatch):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(n)
    runs = [(f"k{i}", day(i), day(400)) for i in range(360)]
    later = [("k3", day(370), day(401)), ("new", day(371), day(401))]
    schema = "k string, t timestamp_ntz, _run timestamp_ntz"
    store = VersionedTable(spark, f"{scratch}/f")
    maintain_fact(store, spark.createDataFrame(runs, schema), "k", HighWaterMark("t"))
    before = store.meta["months"]
    read = []
    original = VersionedTable.read

    def noted(self, parts=None):
        if self is store and parts is not None:
            read.extend(parts)
        return original(self, parts)

    monkeypatch.setattr(VersionedTable, "read", noted)
    got = maintain_fact(store, spark.createDataFrame(runs + later, schema), "k", HighWaterMark("t"))
    assert read == [before["2024-01"]]  # where k3 was; its new month had no rows
    assert got.count() == 361 and got.filter("k = 'k3'").first().t == day(370)
    assert {m for m, part in store.meta["months"].items() if before.get(m) != part} == {"2024-01", "2025-01"}
    assert KeyIndex(store, "k").months(spark.createDataFrame([("k3",), ("k40",), ("none",)], "k string")) == {"2024-01", "2024-02", "2025-01"}


def test_a_fact_built_anew_is_indexed_anew(spark, scratch):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(n)
    rows = lambda *made: spark.createDataFrame(list(made), "k string, t timestamp_ntz, _run timestamp_ntz")
    store, mark = VersionedTable(spark, f"{scratch}/f"), HighWaterMark("t")
    loads = [("a", day(0), day(100)), ("b", day(40), day(101))]
    maintain_fact(store, rows(*loads[:1]), "k", mark)
    maintain_fact(store, rows(*loads), "k", mark)
    loads += [("c", day(70), day(100))]  # late, so all loads are applied again
    maintain_fact(store, rows(*loads), "k", mark)
    got = maintain_fact(store, rows(*loads, ("c", day(95), day(102))), "k", mark)
    assert sorted((r.k, r.t) for r in got.collect()) == [("a", day(0)), ("c", day(95))]
