"""Incremental maintenance of the fact tables in a stored target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patitas.operators.buckets import KeyIndex
from patitas.operators.incremental import (
    HighWaterMark,
    first_fall,
    guard_schema,
    kept_rows,
    latest_winners,
    split_first_run,
    upsert,
)
from patitas.operators.loads import load_sizes, must_rebuild
from patitas.operators.store import VersionedTable

MOVEMENT_MARK = HighWaterMark("fecha_evento")
DONATION_MARK = HighWaterMark("fecha_key")


def movement_prefer():
    """Among one run's different rows for a movement, the latest event wins."""
    return [F.col("fecha_evento").desc_nulls_last()]


def month_of(mark: HighWaterMark):
    """Partition label of a row: the month of its event value ('none' if NULL)."""
    return F.coalesce(F.date_format(F.to_date(F.col(mark.event_col)), "yyyy-MM"), F.lit("none"))


def write_months(store: VersionedTable, rows: DataFrame, mark: HighWaterMark) -> tuple[dict, dict]:
    """Write ``rows`` split by month; returns {month: part} and {month: max event}."""
    name = store.write_part_partitioned(rows.withColumn("_month", month_of(mark)), "_month")
    parts = {m: f"{name}/_month={m}" for m in store.partition_values(name, "_month")}
    if not parts:
        return {}, {}
    written = store.read_paths(list(parts.values()), rows.schema)
    maxima = {
        r["_m"]: (None if r["_x"] is None else r["_x"].isoformat(sep=" ") if hasattr(r["_x"], "hour") else r["_x"].isoformat())
        for r in written.groupBy(month_of(mark).alias("_m")).agg(F.max(mark.event_col).alias("_x")).collect()
    }
    return parts, maxima


def _commit_batch(
    store: VersionedTable, batch: DataFrame, key: str, mark: HighWaterMark, prefer, last_run: str, loads: dict, meta: dict
) -> str:
    """Apply one batch of runs, rewriting only the months it touches; returns the last run applied.

    ``meta`` is the state to go on from (empty for a new table), ``loads`` the
    sizes of all runs. A batch ends early where a lookback lets the mark fall.
    """
    months: dict = dict(meta.get("months", {}))
    maxima: dict = dict(meta.get("month_max", {}))
    cols = [c for c in batch.columns if c != "_run"]
    schema = store.schema()

    def progress() -> dict:
        applied = {run: n for run, n in loads.items() if run <= last_run}
        return {"applied_through": last_run, "loads": {**meta.get("loads", {}), **applied}}

    def winners_of(later: DataFrame, base: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The row that each key ends with, and all rows that passed the mark."""
        nonlocal last_run
        kept = kept_rows(later, base_mark, mark, "_run")
        fall = first_fall(base, later, base_mark, key, mark, "_run", prefer) if mark.lookback else None
        if fall is not None:
            last_run = fall.isoformat(sep=" ")
            kept = kept.filter(F.col("_run") <= F.lit(last_run).cast(later.schema["_run"].dataType))
        return latest_winners(kept, key, "_run", prefer), kept

    if schema is not None:
        guard_schema(schema, batch.drop("_run").schema)
    if not months:
        base, later, base_mark = split_first_run(batch, mark, "_run")
        if base_mark is None:
            new_rows = base
        else:
            winners, kept = winners_of(later, base)
            new_rows = upsert(base, winners, key, kept)
        touched = set()
    else:
        marks = [v for v in maxima.values() if v is not None]
        if not marks:
            # A stored target without any event value has a NULL mark, which
            # no row passes: the runs change nothing.
            store.commit(list(months.values()), schema, {**meta, **progress()})
            return last_run
        base_mark = max(marks)
        stored = store.read()
        winners, kept = winners_of(batch, stored)
        # Months to rewrite: those of the winners and those where a replaced key is stored now.
        index = KeyIndex(store, key)
        if not index.exists():
            index.add(stored, month_of(mark))
        touched = index.months(winners) & months.keys()
        touched |= {r["_m"] for r in winners.select(month_of(mark).alias("_m")).distinct().collect()}
        index.add(winners, month_of(mark))
        base = store.read([months[m] for m in sorted(touched) if m in months]) if touched else None
        if base is None:
            new_rows = None
        else:
            new_rows = upsert(base.select(*cols), winners, key, kept)
    kept_months = {m: p for m, p in months.items() if m not in touched}
    kept_max = {m: v for m, v in maxima.items() if m not in touched}
    if new_rows is not None:
        new_parts, new_max = write_months(store, new_rows.select(*cols), mark)
        if not months and new_parts and KeyIndex(store, key).exists():
            # A fact built anew may keep keys in other months than before.
            index_rows = store.read_paths(list(new_parts.values()), new_rows.select(*cols).schema)
            KeyIndex(store, key).add(index_rows, month_of(mark))
        kept_months.update(new_parts)
        kept_max.update(new_max)
    out_schema = schema if schema is not None else batch.drop("_run").schema
    store.commit(list(kept_months.values()), out_schema,
                 {**progress(), "months": kept_months, "month_max": kept_max})
    return last_run


def maintain_fact(
    store: VersionedTable,
    runs: DataFrame,
    key: str,
    mark: HighWaterMark,
    prefer=(),
    max_runs_per_commit: int | None = None,
    loads: dict[str, int] | None = None,
) -> DataFrame:
    """Apply every run newer than the store's last applied one, then read it.

    ``runs`` holds the fact columns plus ``_run`` (the load stamp). Pending
    runs are applied in commits of up to ``max_runs_per_commit`` runs (all at
    once by default). The fact is stored one part per event month; a commit
    rewrites only the months that receive rows or lose replaced ones, and
    publishes the new month list atomically with the last run it applied. A
    job stopped at any point resumes at the first unapplied run and never
    applies one twice.

    If an applied run has grown since, the fact is built anew. ``loads`` gives
    the size of each run at its source, where lookups may change the number of
    rows in ``runs``.
    """
    run_type = runs.schema["_run"].dataType
    loads = {s: n for s, n in (loads or load_sizes(runs, "_run")).items() if s}
    meta = {} if must_rebuild(loads, store.meta) else store.meta
    stamps = sorted(s for s in loads if s > meta.get("applied_through", ""))
    step = max_runs_per_commit or len(stamps) or 1
    if stamps:
        between = lambda first, last: (F.col("_run") >= F.lit(first).cast(run_type)) & (F.col("_run") <= F.lit(last).cast(run_type))
        # Pending runs feed every commit and its steps (first-run split, marks,
        # winners, the write); storing them once avoids recomputing their lineage
        # (staging and dimension lookups) for each. Files let each step read only its
        # columns and leave the memory to the sorts, which would spill beside cached rows.
        kept = store.write_part(runs.filter(between(stamps[0], stamps[-1])))
        pending = store.read_paths([kept], runs.schema)
        try:
            while stamps:
                last = stamps[:step][-1]
                last = _commit_batch(store, pending.filter(between(stamps[0], last)), key, mark, prefer, last, loads, meta)
                meta, stamps = store.meta, [s for s in stamps if s > last]
        finally:
            store.drop_superseded([kept])
    out = store.read()
    return out if out is not None else runs.drop("_run").limit(0)
