"""Mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(c: Column, lg_config_k: int = 12) -> Column:
    """Approximate number of distinct non-NULL values (HLL sketch aggregate).

    The sketch keeps exact coupon lists for small counts and fixed-size
    registers beyond (relative error about 1.6% at lgK=12); partial sketches
    merge across partitions, so no group has to meet in one task. The sketch
    ignores empty strings, so values are sketched as their 64-bit hashes, in
    which "" is a value like any other (and hashing is cheaper than text).
    """
    hashed = F.when(c.isNotNull(), F.xxhash64(c.cast("string")))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k))
