"""Top-1 per key ("golden record") selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    NULL keys form one group. Filtering directly on ``row_number() == 1`` lets
    Spark insert a partial ``WindowGroupLimit`` before the shuffle, so each map
    task forwards at most one row per key: a hot key does not flood one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
