"""Audits how document filters overlap: what each removes in any order, and its fair share.

Which filters a document fails puts it into one of 2^n groups, so the whole audit
follows from the group sizes. The number of documents that a coalition of filters
removes is its worth in a game; the steps of an order are differences between the
coalitions before and after each filter.

Shapley values come from the Hart-Mas-Colell potential. The potential of a coalition is
its worth plus the potentials of all coalitions with one filter less, divided by its
size; a filter's value is the potential of all filters minus that without it.

Documents are judged in one pass. A text that repeats is found through the smallest id
per digest, so copies are counted where they are read and never meet in one task.

Edge cases: a null text is empty; a null part is the empty string; a document without
labels counts as neither good nor toxic, one with several label rows as good or toxic
if any says so; of repeated rows with the same id and text none fails as a copy of
another; a null id is greater than all others; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.store import stored

#: Counts that are split by filter: all documents, good ones, toxic ones.
COUNTS = ("n", "good", "toxic")
SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: too short, repetitive, shouting, or with markup characters."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def worths(groups: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from the number that fails exactly each set of filters."""
    sets = np.arange(len(groups))
    return np.array([groups[sets & s > 0].sum() for s in sets])


def potentials(worth: np.ndarray) -> np.ndarray:
    """Potential of each coalition, times the factorial of the number of filters, which makes it whole."""
    n = len(worth).bit_length() - 1
    out = np.zeros(len(worth), object)
    for s in range(1, len(worth)):
        less = [out[s ^ 1 << i] for i in range(n) if s >> i & 1]
        out[s] = (factorial(n) * int(worth[s]) + sum(less)) // len(less)
    return out


def audit(groups: dict[str, np.ndarray], names: str) -> pd.DataFrame:
    """Steps of all orders of the filters, from the sizes of the failure groups."""
    worth = {c: worths(groups[c]) for c in COUNTS}
    removed, total, every = worth["n"], groups["n"].sum(), len(groups["n"]) - 1
    potential = potentials(removed)
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            lost = {c: int(worth[c][after] - worth[c][before]) for c in COUNTS}
            rows.append(
                {
                    "filter_order": "".join(names[j] for j in order),
                    "step": step,
                    "kept": int(total - removed[after]),
                    "removed": lost["n"],
                    "redundant": int(removed[1 << i]) - lost["n"],
                    "unique_fails": int(groups["n"][1 << i]),
                    "good_lost": lost["good"],
                    "toxic_lost": lost["toxic"],
                    "shapley": int(potential[every] - potential[every ^ 1 << i]),
                }
            )
            before = after
    return pd.DataFrame(rows)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", copies: str = "E") -> DataFrame:
    """Every step of every order of the text filters and the copy filter, for each value of column ``part``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    ``shapley`` is a filter's Shapley value times the number of orders.
    """
    text = F.coalesce("text", F.lit(""))
    conditions = text_filters(F.col("text"))
    names = "".join(conditions) + copies
    bits = [F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(conditions.values())]
    judged = (
        docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("fails"))
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    # Rows of one id and text are counted first; they differ in their part at most.
    rows = stored(
        judged.join(marks, "doc_id", "left")
        .groupBy("digest", "doc_id", "part", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
        .agg(F.count("*").alias("n")),
        "judged-documents",
    )
    value = F.struct("part", "fails", "good", "toxic", "n")
    firsts = (
        rows.groupBy("digest", "doc_id").agg(F.collect_list(value).alias("rows"))
        .groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "rows"))["rows"].alias("rows"))
        .select(F.inline("rows"))
    )
    # All documents count as copies, then the first of each text is moved to the originals.
    copy = F.lit(1 << len(conditions))
    n = F.col("n")
    moves = (
        rows.select("part", (F.col("fails") + copy).alias("fails"), "good", "toxic", "n")
        .unionByName(firsts.select("part", (F.col("fails") + copy).alias("fails"), "good", "toxic", (-n).alias("n")))
        .unionByName(firsts)
    )
    groups = moves.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )

    def steps(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = {c: np.zeros(1 << len(names), np.int64) for c in COUNTS}
        for c in COUNTS:
            sizes[c][rows["fails"]] = rows[c]
        out = audit(sizes, names)
        out.insert(0, "part", key[0])
        return out

    counts = ", ".join(f"{c} bigint" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    # A group has one row per set of failed filters, 32 at most.
    return groups.groupBy("part").applyInPandas(steps, f"part string, filter_order string, step int, {counts}")


def filter_report(spark: SparkSession, tables: str) -> DataFrame:
    """Interaction of five filters over all ``documents``, by language."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    return audit_filters(read("documents"), read("labels"))
