"""Probabilistic record linkage: which records describe the same thing, judged by what they say.

After Fellegi and Sunter, each field of a pair of records agrees, nearly agrees
or differs. How much each outcome speaks for a match is learned from the data:
from random pairs for strangers, and by expectation maximisation over likely
pairs for matches. Only counts of outcome patterns reach Spark's driver, whose
number depends on the fields, not on the records.

Likely pairs share two fields (``keys``) and are neighbours in the order of all
fields, so a value that very many records share yields a few pairs per record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each record is compared with this many that follow it in a block.
NEIGHBOURS = 4
#: Records of a block that one task orders; larger blocks are split by their remaining values.
BLOCK = 10_000
#: Outcomes of comparing a field. A missing value says nothing.
MISSING, DIFFERS, CLOSE, EQUAL = range(4)


@dataclass(frozen=True)
class Field:
    """A field to compare; ``close`` tells whether two different values may be variants of one."""

    name: str
    close: Callable[[Column, Column], Column] | None = None

    def outcome(self, a: Column, b: Column) -> Column:
        a, b = a[self.name], b[self.name]
        result = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
        if self.close:
            result = result.when(self.close(a, b), CLOSE)
        return result.otherwise(DIFFERS)


def _pattern(fields: Sequence[Field], a: Column, b: Column) -> Column:
    """Outcomes of all fields as digits of one number."""
    return sum((f.outcome(a, b).cast("bigint") * 4**i for i, f in enumerate(fields)), F.lit(0).cast("bigint"))


def _neighbours(blocks: DataFrame, fields: Sequence[Field], order: Sequence[str], reach: int) -> DataFrame:
    """Pairs (``u`` < ``v``) of records at most ``reach`` places apart within ``block``, with their pattern."""
    window = Window.partitionBy("block").orderBy(*order)
    near = blocks.select("record", F.array(*[F.lead("record", i).over(window) for i in range(1, reach + 1)]).alias("near"))
    pairs = near.select("record", F.explode("near").alias("other")).filter("other is not null and record.id != other.id")
    return pairs.select(
        F.least("record.id", "other.id").alias("u"),
        F.greatest("record.id", "other.id").alias("v"),
        _pattern(fields, F.col("record"), F.col("other")).alias("pattern"),
    ).distinct()


def likely_pairs(records: DataFrame, fields: Sequence[Field], keys: Sequence[Sequence[Column]]) -> DataFrame:
    """Pairs of ``records`` (``id`` and the fields) that share all values of one of ``keys``."""
    blocks = []
    for i, key in enumerate(keys):
        known = reduce(Column.__and__, [c.isNotNull() for c in key])
        blocks.append(F.when(known, F.xxhash64(F.lit(i), *key)))
    whole = F.struct("id", *[f.name for f in fields]).alias("record")
    names = [f.name for f in fields]
    dealt = records.select(whole, F.explode(F.array_compact(F.array(*blocks))).alias("block"), F.xxhash64(*names).alias("rest"))
    large = dealt.groupBy("block").count().filter(F.col("count") > BLOCK)
    split = F.when(F.col("count").isNull(), F.col("block")).otherwise(
        F.xxhash64("block", F.pmod("rest", F.ceil(F.col("count") / BLOCK)))
    )
    # A record is in one block a key at most, so there is at most one large block for every BLOCK / len(keys) records.
    dealt = dealt.join(F.broadcast(large), "block", "left").select("record", split.alias("block"))
    return _neighbours(dealt, fields, [f"record.{n}" for n in names] + ["record.id"], NEIGHBOURS)


def random_pairs(records: DataFrame, fields: Sequence[Field], size: int) -> DataFrame:
    """Two pairs per record with records that have nothing to do with it."""
    place = F.pmod(F.xxhash64("id"), F.lit(max(1, size // BLOCK)))
    dealt = records.select(F.struct("id", *[f.name for f in fields]).alias("record"), place.alias("block"), F.xxhash64("id", F.lit(1)).alias("at"))
    return _neighbours(dealt, fields, ["at"], 2)


def _counts(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = pairs.groupBy("pattern").count().toPandas()
    return rows["pattern"].to_numpy(np.int64), rows["count"].to_numpy(float)


@dataclass(frozen=True)
class Weights:
    """Evidence for a match, in log odds: ``prior`` for any two records, ``outcomes[field][outcome]`` on top."""

    prior: float
    outcomes: np.ndarray

    def log_odds(self, patterns: np.ndarray) -> np.ndarray:
        total = np.full(len(patterns), self.prior)
        for i, weights in enumerate(self.outcomes):
            total += weights[(patterns >> (2 * i)) & 3]
        return total

    def column(self, pattern: Column) -> Column:
        """The same as a Spark expression."""
        total = F.lit(float(self.prior))
        for i, weights in enumerate(self.outcomes):
            table = F.array(*[F.lit(float(w)) for w in weights])
            total = total + F.get(table, F.shiftright(pattern, 2 * i).bitwiseAND(3).cast("int"))
        return total


def _shares(patterns: np.ndarray, counts: np.ndarray, fields: int) -> np.ndarray:
    """Share of each outcome among the pairs that tell, for each field; no outcome is impossible."""
    table = np.array([np.bincount((patterns >> (2 * i)) & 3, counts, 4) for i in range(fields)], float)
    table[:, 1:] += 0.5
    table[:, 0] = 0
    return table / table.sum(axis=1, keepdims=True)


def fit_weights(likely: DataFrame, random: DataFrame, fields: Sequence[Field], size: int, rounds: int = 50) -> Weights:
    """Learn how strongly each outcome speaks for a match among ``size`` records; no labelled pairs are needed."""
    patterns, counts = _counts(likely)
    strangers = _shares(*_counts(random), len(fields))
    # To begin with, matches agree in nine of ten fields.
    matches = np.tile([0, 0.1, 0.2, 0.7], (len(fields), 1))
    every = max(size * (size - 1) / 2, 2)
    found = size / 2
    for step in range(rounds + 1):
        outcomes = np.zeros((len(fields), 4))
        outcomes[:, 1:] = np.log(matches[:, 1:] / strangers[:, 1:])
        share = min(max(found, 1) / every, 0.5)
        weights = Weights(float(np.log(share / (1 - share))), outcomes)
        if step == rounds or not len(patterns):
            return weights
        odds = weights.log_odds(patterns)
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        matches = _shares(patterns, counts * chance, len(fields))
        found = float((counts * chance).sum())


def pair_quality(rows: DataFrame, found: str, truth: str) -> DataFrame:
    """Precision and recall of the groups ``found`` against ``truth``, over all pairs of rows."""

    def pairs(name: str, *keys: str) -> DataFrame:
        n = F.col("count").cast("double")
        return rows.groupBy(*keys).count().select(F.lit(name).alias("kind"), (n * (n - 1) / 2).alias("pairs"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("pairs"))), F.lit(0.0)).alias(f"{name}_pairs")

    every = pairs("found", found).union(pairs("true", truth)).union(pairs("right", found, truth))
    return every.agg(total("found"), total("true"), total("right")).select(
        "*", F.try_divide("right_pairs", "found_pairs").alias("precision"), F.try_divide("right_pairs", "true_pairs").alias("recall")
    )
