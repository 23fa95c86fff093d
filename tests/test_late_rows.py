"""Rows that arrive late, and marks that fall, never lose rows of stored tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from patitas.operators.incremental import HighWaterMark
from patitas.operators.loads import LateRows
from patitas.operators.store import VersionedTable
from patitas.plans import facts, history
from patitas.sources.raw import LOADED_AT
from patitas.streaming import changelog

RUNS = "k string, t timestamp_ntz, _run timestamp_ntz"


def day(n, month=1):
    return dt.datetime(2024, month, n)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_history_takes_in_rows_under_an_applied_stamp(spark, small, scratch):
    spec = history.animals_spec()
    raw = spark.read.parquet(os.path.join(small, "animales.parquet"))
    late = F.pmod(F.xxhash64("id_animal"), F.lit(10)) == 0
    store = history.StoredHistory(VersionedTable(spark, os.path.join(scratch, "h")), spec)
    store.apply(raw.filter(~late))
    assert store.apply(raw)["changed"]
    want = history.build_history(raw, spec)
    got = store.read().select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    newest = raw.agg(F.max(LOADED_AT)).first()[0]
    with pytest.raises(LateRows):  # the source has dropped its old loads
        store.apply(raw.filter(F.col(LOADED_AT) == newest).union(raw.filter(F.col(LOADED_AT) == newest)))


def test_fact_takes_in_rows_under_an_applied_run(spark, scratch):
    runs = spark.createDataFrame([("a", day(1), day(1, 2)), ("b", day(2), day(2, 2)), ("late", day(3), day(2, 2))], RUNS)
    store = VersionedTable(spark, os.path.join(scratch, "f"))
    facts.maintain_fact(store, runs.filter("k != 'late'"), "k", HighWaterMark("t"))
    assert rows(facts.maintain_fact(store, runs, "k", HighWaterMark("t"))) == [("a", day(1)), ("b", day(2)), ("late", day(3))]


@pytest.mark.parametrize("per_commit", [None, 1, 2])
def test_lookback_does_not_depend_on_commits(spark, scratch, per_commit):
    """``b`` held the mark and moves back six days, so ``c`` is recent enough again."""
    made = [("a", day(10), day(1, 2)), ("b", day(20), day(2, 2)), ("b", day(14), day(3, 2)), ("c", day(10), day(4, 2)), ("d", day(6), day(5, 2))]
    store = VersionedTable(spark, os.path.join(scratch, "f"))
    got = facts.maintain_fact(
        store, spark.createDataFrame(made, RUNS), "k", HighWaterMark("t", lookback="7 days"), max_runs_per_commit=per_commit
    )
    assert rows(got) == [("a", day(10)), ("b", day(14)), ("c", day(10))]


def test_pending_runs_are_computed_once_for_all_commits(spark, scratch):
    made = [(k, day(n), day(n, 2)) for n, k in enumerate("abcde", 1)]
    computed = spark.sparkContext.accumulator(0)

    def counting(batches):
        for b in batches:
            computed.add(b.num_rows)
            yield b

    runs = spark.createDataFrame(made, RUNS).mapInArrow(counting, RUNS)
    loads = {run.isoformat(sep=" "): 1 for _, _, run in made}
    store = VersionedTable(spark, os.path.join(scratch, "f"))
    got = facts.maintain_fact(store, runs, "k", HighWaterMark("t"), max_runs_per_commit=2, loads=loads)
    assert rows(got) == [(k, t) for k, t, _ in made] and computed.value == len(made)
    # Only published parts stay, the kept runs don't.
    assert {name for name, _ in store.list_files(f"{store.root}/data")} >= {p.split("/")[0] for p in store.parts()}
    assert not any(is_file for name, _ in store.list_files(f"{store.root}/data")
                   for file, is_file in store.list_files(f"{store.root}/data/{name}") if file.endswith(".parquet"))


def test_merging_parts_leaves_merged_ones_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(changelog, "MERGE_PARTS", 2)
    log = changelog.Changelog(VersionedTable(spark, os.path.join(scratch, "c")), changelog.summed(["k"], "n"))
    first = None
    for i in range(7):
        log.append(spark.createDataFrame([("x", 1), (str(i), 1)], "k string, n bigint"), i)
        if log.table.meta["merged_parts"] and first is None:
            first = log.table.parts()[0]
    assert log.table.parts()[0] == first and log.table.meta["merged_parts"] == 2
    assert dict(map(tuple, log.current().collect())) == {"x": 7, **{str(i): 1 for i in range(7)}}


def test_calendar(spark):
    from patitas.plans.marts import dim_date

    row = dim_date(spark, dt.date(2024, 3, 3), dt.date(2024, 3, 4)).first()  # a Sunday
    assert (row.week_of_year, row.week_start_date, row.iso_week_of_year) == (10, dt.date(2024, 3, 3), 9)
    assert (row.prior_year_week_of_year, row.prior_year_week_end_date) == (9, dt.date(2023, 3, 4))
    assert (row.prior_year_iso_week_of_year, row.prior_year_iso_week_start_date) == (9, dt.date(2023, 2, 27))
    assert row.prior_year_month_end_date == dt.date(2023, 3, 31)
