"""Type-2 history ("snapshots") of raw entity rows.

Loads are applied in ascending order of their stamp. For each key present in
a load: with no open version, a version opens at the load's stamp; when the
open version differs null-safely in a tracked column, it closes at that stamp
and a new one opens. Keys missing from a load and untracked changes leave the
history as it is.

Applying loads one by one would take one job per load. Because a version only
opens on a change, the open version's tracked values always equal those of
the key's previous row in load order. So the whole sequence is one window
pass: per key and load pick one row, compare its tracked values with the
previous picked row (``lag``), keep the rows that differ, and close each kept
row at the next kept row's stamp (``lead``). Picking one row per (key, load)
first also bounds every window group by the number of loads, however hot the
key, and all three windows share a single shuffle on the key.

The same pass continues an existing history: the open versions are fed in as
the first row of their key, so any number of new loads is applied in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
_PRIOR = "_prior_version"


def _null_safe_equal(cols: Sequence[str], prefix: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def history_versions(
    rows: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_col: str = "_loaded_at",
    prior_open: DataFrame | None = None,
) -> DataFrame:
    """Versions of ``rows`` (which hold ``key`` and ``load_col``).

    Returns the row that opened each version plus ``valid_from`` and
    ``valid_to`` (NULL while open). With ``prior_open`` (open versions of an
    existing history, same columns), those versions come out too, closed when
    a later row changes them; rows must then be newer than the prior versions.
    """
    data_cols = [c for c in rows.columns if c not in (VALID_FROM, VALID_TO)]
    flagged = rows.select(*data_cols, F.lit(False).alias(_PRIOR))
    if prior_open is not None:
        # A version opens at its row's load stamp, so the stored row of an open
        # version stands in for it; it sorts before new rows of its key.
        flagged = flagged.unionByName(prior_open.select(*data_cols, F.lit(True).alias(_PRIOR)))

    others = [c for c in data_cols if c not in (key, load_col)]
    load_order = [F.col(load_col), F.col(_PRIOR).desc()]
    by_key = Window.partitionBy(key).orderBy(*load_order, *[F.col(c).asc_nulls_first() for c in others])
    # One row per (key, load): the first in a deterministic order.
    picked = flagged.withColumn("_prev_load", F.lag(load_col).over(by_key)).filter(
        F.col("_prev_load").isNull() | (F.col("_prev_load") != F.col(load_col))
    )
    in_load_order = Window.partitionBy(key).orderBy(*load_order)
    lagged = picked.select(
        "*",
        F.lag(F.lit(1)).over(in_load_order).isNull().alias("_first"),
        *[F.lag(c).over(in_load_order).alias("_lag_" + c) for c in tracked],
    )
    changes = lagged.filter(F.col("_first") | ~_null_safe_equal(tracked, "_lag_"))
    versions = changes.select(
        *data_cols,
        F.col(load_col).alias(VALID_FROM),
        F.lead(load_col).over(in_load_order).alias(VALID_TO),
    )
    return versions


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.filter(F.col(VALID_TO).isNull())


def versions_at(history: DataFrame, instant) -> DataFrame:
    """Versions valid at ``instant``: half-open [valid_from, valid_to)."""
    text = instant.isoformat(sep=" ") if hasattr(instant, "isoformat") else str(instant)
    t = F.lit(text).cast("timestamp_ntz")
    return history.filter((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > t)))


def change_log(history: DataFrame, key: str, cols: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per version that followed an earlier version of its key.

    Gives ``changed_at`` and the ``old_``/``new_`` values of ``cols``.
    """
    w = Window.partitionBy(key).orderBy(VALID_FROM)
    prev = history.select(
        key,
        *carry,
        F.col(VALID_FROM).alias("changed_at"),
        F.lag(VALID_TO).over(w).alias("_prev_to"),
        *[F.lag(c).over(w).alias("old_" + c) for c in cols],
        *[F.col(c).alias("new_" + c) for c in cols],
    )
    out = prev.filter(F.col("_prev_to").isNotNull() & (F.col("_prev_to") == F.col("changed_at")))
    ordered = [key, *carry, "changed_at"]
    for c in cols:
        ordered += ["old_" + c, "new_" + c]
    return out.select(*ordered)
