"""Dimension lookups and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reference tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the table is small.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; beyond the bound the join is left to the
    optimizer and AQE (sort-merge or a runtime broadcast).
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def _spread_nulls(c: Column, salt: Column) -> Column:
    """Replace NULL join keys by distinct values no dimension row holds.

    A left join sends every NULL key to the same shuffle partition; spreading
    them by a deterministic salt keeps task sizes even (and stays stable when
    a task is retried).
    """
    return F.coalesce(c, F.concat(F.lit("\u0000"), F.pmod(salt, F.lit(4096)).cast("string")))


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    take: dict[str, str],
    unknown: dict[str, object] | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``fact_col = dim_col`` and add columns from it.

    ``take`` maps output names to dimension columns. Several matching
    dimension rows give a row each. ``unknown`` gives the value used when no
    row matches (NULL ids included); without it the columns stay NULL.
    """
    salt = F.xxhash64(*[F.col(c) for c in fact.columns])
    left = fact.withColumn("_join_id", _spread_nulls(F.col(fact_col), salt))
    right = dim.select(F.col(dim_col).alias("_join_id"), *[F.col(src).alias("_dim_" + out) for out, src in take.items()])
    joined = left.join(right, "_join_id", "left").drop("_join_id")
    for out in take:
        value = F.col("_dim_" + out)
        if unknown and out in unknown:
            value = F.coalesce(value, F.lit(unknown[out]))
        joined = joined.withColumn(out, value).drop("_dim_" + out)
    return joined
