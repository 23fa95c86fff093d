"""Incremental fact loading: high-water mark, keyed upsert, schema guard.

A *run* loads one batch of rows (one nightly load) into a target table:

* the first run (no target, or an empty one) stores all its rows as they are;
* a later run keeps rows whose event value is strictly after the target's
  greatest event value (minus an optional lookback), then merges on the key:
  identical rows count once, every stored row with the key takes the new
  values, other keys are inserted, nothing is deleted.

``catch_up`` applies any number of pending runs in one job instead of one job
per run. With a strict mark no stored event value ever decreases (a replaced
row's new value passed the mark), so the mark before run *i* is the running
maximum of the target's mark and the event maxima of runs before *i*. That is
a window over one row per run. Each key then ends with the values of the
latest run that kept it, repeated as often as the key was stored before.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patitas.operators.lookups import bounded_broadcast


class SchemaMismatch(ValueError):
    """An incremental batch whose columns differ from the stored target's."""

    def __init__(self, differences: list[tuple[str, str, str | None, str | None]]):
        self.differences = differences
        super().__init__(
            "incremental load refused, columns differ: "
            + ", ".join(f"{c} {k} ({t} -> {d})" for c, k, t, d in differences)
        )


def schema_differences(target: StructType, delta: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """(column, change, target_type, delta_type) for each differing column.

    Names compare case-insensitively and nullability is ignored; ``change`` is
    ``added`` (only in the delta), ``removed`` (only in the target) or
    ``retyped``.
    """
    t = {f.name.lower(): f for f in target.fields}
    d = {f.name.lower(): f for f in delta.fields}
    out = []
    for name, f in d.items():
        if name not in t:
            out.append((f.name, "added", None, f.dataType.simpleString()))
    for name, f in t.items():
        if name not in d:
            out.append((f.name, "removed", f.dataType.simpleString(), None))
        elif _strip_nullability(f.dataType) != _strip_nullability(d[name].dataType):
            out.append((f.name, "retyped", f.dataType.simpleString(), d[name].dataType.simpleString()))
    return out


def _strip_nullability(dt):
    """Type text without nullability (``simpleString`` omits it)."""
    return dt.simpleString()


def _typed_literal(value, dtype):
    """A literal of the column's own type (text round trip keeps zone-less
    timestamps exact)."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast(dtype)


def guard_schema(target: StructType, delta: StructType) -> None:
    """Raise ``SchemaMismatch`` unless the delta has the target's columns."""
    diff = schema_differences(target, delta)
    if diff:
        raise SchemaMismatch(diff)


@dataclass(frozen=True)
class HighWaterMark:
    """How a run filters its rows against the stored target.

    ``event_col`` is compared strictly against the target's greatest value of
    ``target_col`` (the same column unless renamed in the target). ``lookback``
    is a Spark interval such as ``"7 days"`` subtracted from the mark.
    """

    event_col: str
    target_col: str | None = None
    lookback: str | None = None

    @property
    def stored_col(self) -> str:
        return self.target_col or self.event_col


def _with_marks(later: DataFrame, base_mark, mark: HighWaterMark, run_col: str) -> DataFrame:
    """Rows of ``later`` runs with ``_mark``, the greatest event value before their run.

    It is the greatest of ``base_mark`` and the event maxima of the earlier
    runs. The runs table has one row per load, so it is small as a rule.
    """
    per_run = later.groupBy(run_col).agg(F.max(mark.event_col).alias("_run_max"))
    before = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.select(
        run_col,
        F.greatest(_typed_literal(base_mark, later.schema[mark.event_col].dataType), F.max("_run_max").over(before)).alias("_mark"),
    )
    return later.join(bounded_broadcast(per_run), run_col)


def _passes(mark: HighWaterMark) -> Column:
    threshold = F.col("_mark")
    if mark.lookback:
        threshold = threshold - F.expr(f"INTERVAL {mark.lookback}")
    return F.col(mark.event_col) > threshold


def kept_rows(later: DataFrame, base_mark, mark: HighWaterMark, run_col: str) -> DataFrame:
    """Rows of ``later`` runs that pass the mark in force before their run."""
    return _with_marks(later, base_mark, mark, run_col).filter(_passes(mark)).drop("_mark")


def first_fall(base: DataFrame, later: DataFrame, base_mark, key: str, mark: HighWaterMark, run_col: str, prefer: Sequence = ()):
    """The first run that replaces a row with the greatest event value by an earlier one, or None.

    Only a lookback lets such rows pass. After that run the mark may be lower
    than the running maximum, so the runs behind it need a look at the target.
    """
    kept = _with_marks(later, base_mark, mark, run_col).filter(_passes(mark))
    order = [*prefer, *[F.col(c).asc_nulls_first() for c in later.columns]]
    event = F.col(mark.event_col)
    taken = (
        kept.withColumn("_rank", F.row_number().over(Window.partitionBy(key, run_col).orderBy(*order)))
        .filter("_rank = 1")
        .select(F.col(key).alias("_key"), run_col, "_mark", event.alias("_event"))
        .withColumn("_before", F.lag("_event").over(Window.partitionBy("_key").orderBy(run_col)))
    )
    stored = base.groupBy(F.col(key).alias("_key")).agg(F.max(mark.stored_col).alias("_stored"))
    before = F.coalesce("_before", "_stored")
    falls = taken.join(stored, "_key", "left").filter((before > F.col("_event")) & (before >= F.col("_mark")))
    return falls.agg(F.min(run_col)).first()[0]


def latest_winners(kept: DataFrame, key: str, run_col: str, prefer: Sequence = ()) -> DataFrame:
    """Per key, the preferred row of the latest run that kept it."""
    cols = [c for c in kept.columns if c != run_col]
    order = [F.col(run_col).desc(), *prefer, *[F.col(c).asc_nulls_first() for c in cols]]
    return (
        kept.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
        .filter("_rank = 1")
        .drop("_rank", run_col)
    )


def upsert(base: DataFrame, winners: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """``base`` with every row of a winner's key replaced by the winner (as
    many copies as the key had) and new keys inserted once.

    ``keys`` may give the winners' keys from where they are cheaper to read; they may repeat.
    """
    cols = base.columns
    stored_copies = bounded_broadcast(base.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")))
    replaced = (
        winners.join(stored_copies, key, "left")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)).cast("int"))))
        .select(*cols)
    )
    # Keys that ``base`` doesn't hold are dropped before they are shuffled, if it is small.
    replacing = (winners if keys is None else keys).select(key).join(stored_copies, key, "left_semi")
    untouched = base.join(replacing, key, "left_anti")
    return untouched.unionByName(replaced)


def split_first_run(runs: DataFrame, mark: HighWaterMark, run_col: str):
    """(rows of the first run, later runs, the first run's mark) for an empty target."""
    first_run = runs.agg(F.min(run_col)).first()[0]
    if first_run is None:
        return None, None, None
    first = _typed_literal(first_run, runs.schema[run_col].dataType)
    base = runs.filter(F.col(run_col) == first).drop(run_col)
    later = runs.filter(F.col(run_col) > first)
    return base, later, base.agg(F.max(mark.event_col)).first()[0]


def catch_up(
    target: DataFrame | None,
    runs: DataFrame,
    key: str,
    mark: HighWaterMark,
    run_col: str,
    prefer: Sequence = (),
) -> DataFrame:
    """The target after applying every run in ``runs`` in ``run_col`` order.

    ``runs`` holds the target's columns plus ``run_col`` (e.g. the load stamp).
    ``prefer`` orders a run's different rows for one key (first wins); all
    columns break remaining ties, so the result is deterministic.
    """
    cols = [c for c in runs.columns if c != run_col]
    if target is not None:
        guard_schema(target.schema, runs.drop(run_col).schema)
        target = target.select(*cols)
    if target is None or target.isEmpty():
        base, later, base_mark = split_first_run(runs, mark, run_col)
        if base is None:
            return target if target is not None else runs.drop(run_col)
    else:
        base, later = target, runs
        base_mark = target.agg(F.max(mark.stored_col)).first()[0]
    if base_mark is None:
        # A stored target without any event value has a NULL mark, which no
        # row passes, so no later run changes it.
        return base
    kept = kept_rows(later, base_mark, mark, run_col)
    return upsert(base, latest_winners(kept, key, run_col, prefer), key, kept)
