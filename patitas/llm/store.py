"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from patitas.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts lineage in a folder that outlives lost executors, and gives the planner
    the true size of the table for its choice of joins.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/patitas-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
