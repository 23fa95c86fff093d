"""Tells most rows that a join would drop before they are shuffled.

A Bloom filter of bounded size over the join keys goes to every task. Rows that
it rules out need no join; the others, all true matches and a few more, still take
it. However many keys there are, results stay exact: a full filter only lets
more rows through.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the largest filter: 8 MB in every task.
BITS = 1 << 26


class Sieve:
    """Tells whether column ``key`` (``bigint``) of ``keys`` may hold a value."""

    def __init__(self, keys: DataFrame, key: str):
        bits = min(BITS, 1 << max(16 * keys.count(), 1 << 12).bit_length())
        places = F.explode(F.array(F.col(key), F.shiftrightunsigned(key, 32))).alias("place")
        words = (
            keys.select(places).select(F.col("place").bitwiseAND(bits - 1).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
            .toArrow()  # a row per 64 bits of the filter at most
        )
        packed = np.zeros(bits // 64, np.int64)
        packed[words["word"].to_numpy()] = words["bits"].to_numpy()
        self.shared = keys.sparkSession.sparkContext.broadcast(packed)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        packed, found = self.shared.value, np.ones(len(values), bool)
        last = 64 * len(packed) - 1
        for place in (values & last, (values >> 32) & last):
            found &= (packed[place >> 6] >> (place & 63)) & 1 > 0
        return found


def sieve(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """The same as a function from a column to a boolean column."""
    known = Sieve(keys, key)

    @F.pandas_udf("boolean")
    def may_hold(values: pd.Series) -> pd.Series:
        return pd.Series(known.may_hold(values.to_numpy(np.int64)))

    return may_hold
