"""Cleans and mixes a corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables)`` and returns the documents it keeps;
the last returns the blocks of the mix. ``tables`` is the folder with
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patitas.llm.decontamination import drop_contaminated
from patitas.llm.mixing import mixed_blocks
from patitas.llm.near_duplicates import drop_near_duplicates
from patitas.llm.personal_data import mask_personal_data
from patitas.llm.store import stored
from patitas.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_blocks(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)
