"""Data-quality checks. Each returns a DataFrame of violations (empty = pass)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def null_rows(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def unexpected_values(df: DataFrame, col: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside ``accepted`` with their count; NULL passes."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(accepted)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def orphans(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no equal parent value, with child row counts.

    The child is aggregated first, so only one row per distinct value meets
    the anti join.
    """
    counts = child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("child_value")).agg(
        F.count(F.lit(1)).alias("child_rows")
    )
    parents = parent.select(F.col(field).alias("child_value")).filter(F.col("child_value").isNotNull()).distinct()
    return counts.join(parents, "child_value", "left_anti")
