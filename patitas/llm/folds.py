"""Documents that models may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents, by id, that no model learns from; not so for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` doc_ids of each class outside the held-out third, those with the smallest hashes.

    Classes are counted first, so that only rows likely to be chosen are ranked,
    however many a class has.
    """
    rows = rows.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out()).select("doc_id", label)
    # One row per class, and a model of them all has to fit into memory anyway.
    classes = F.broadcast(rows.groupBy(label).agg(F.count("*").alias("_rows")))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    likely = rows.join(classes, label).filter(place * F.col("_rows") <= size + 6 * size**0.5 + 20)
    pick = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return likely.withColumn("_n", F.row_number().over(pick)).filter(F.col("_n") <= size).select("doc_id", label)
