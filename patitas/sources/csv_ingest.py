"""Distributed ingestion of operational CSV exports into raw tables.

An export's file name, up to its exact suffix ``.csv`` and upper-cased, names the
raw table that its records load into. Headers bind to the table's columns ignoring case
and order: missing columns are NULL, extra ones ignored, and every value stays text.
Records are found as ``csv_records`` describes, many tasks to a large file. Those that
don't fit the header of their own file are kept apart, as written and with the reason, so
that the sites can repair and resend them.

A raw table and its rejects are written in one pass, replace what was there (a rerun adds
no rows), and are published only after the write succeeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patitas.operators.store import VersionedTable
from patitas.sources.csv_records import csv_records, field, pieces_of_files, pieces_of_texts
from patitas.sources.raw import LOADED_AT, RAW_COLUMNS

SUFFIX = ".csv"

REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("reason", T.StringType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField(LOADED_AT, T.TimestampNTZType()),
])


class Bronze:
    """Raw tables and their rejected records below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def rejects(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/_rejected/{name}")

    def replace(self, name: str, columns: list[str], records: DataFrame, now: dt.datetime) -> None:
        """Make the good ones of ``records`` the contents of a raw table, and the others its rejects."""
        stamp = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
        # An export may carry its own load stamp; only missing ones are filled.
        loaded_at = F.coalesce(field(LOADED_AT).try_cast("timestamp_ntz"), stamp)
        good = F.col("problem").isNull()
        rows = records.select(
            *map(field, columns),
            F.when(good, loaded_at).otherwise(stamp).alias(LOADED_AT),
            "file_path",
            F.when(~good, F.col("record")).alias("record"),
            "problem",
            good.alias("_accepted"),
        )
        target, rejects = self.table(name), self.rejects(name)
        split = target.write_split(rows, "_accepted")
        schema = T.StructType([*(T.StructField(c, T.StringType()) for c in columns), T.StructField(LOADED_AT, T.TimestampNTZType())])
        rejects.commit([f"{target.root}/data/{split[False]}"] if False in split else [], REJECT_SCHEMA)
        target.commit([split[True]] if True in split else [], schema, {"loaded_at": now.isoformat(sep=" ")})


def export_table(path: Column, tables: dict[str, list[str]] = RAW_COLUMNS) -> Column:
    """The raw table that a CSV file belongs to, by its path; NULL for other files."""
    name = F.element_at(F.split(path, "/"), -1)
    stem = F.upper(F.substring(name, F.lit(1), F.length(name) - len(SUFFIX)))
    return F.when(name.endswith(SUFFIX) & stem.isin([t.upper() for t in tables]), stem)


def ingest_exports(
    files: DataFrame, target_root: str, now: dt.datetime, tables: dict[str, list[str]] = RAW_COLUMNS
) -> DataFrame:
    """Load files given as rows of ``file_path`` and ``content``; returns the rejected records.

    Each raw table is replaced by the good records of all its files.
    """
    spark = files.sparkSession
    bronze = Bronze(spark, target_root)
    known = files.withColumn("table_name", export_table(F.col("file_path"), tables)).filter("table_name is not null")
    records = csv_records(pieces_of_texts(known)).withColumn("table_name", export_table(F.col("file_path"), tables))
    # All files are parsed once; each table then reads its own share.
    parsed = VersionedTable(spark, f"{bronze.root}/_parsed")
    part = parsed.write_part_partitioned(records, "table_name")
    schema = T.StructType([f for f in records.schema.fields if f.name != "table_name"])
    found = set(parsed.partition_values(part, "table_name"))
    rejected = []
    for name in [t.upper() for t in tables]:
        rows = parsed.read_paths([f"{part}/table_name={name}"], schema) if name in found else spark.createDataFrame([], schema)
        bronze.replace(name, tables[name.lower()], rows, now)
        rejected.append(bronze.rejects(name).read().select("file_path", F.lit(name).alias("table_name"), "record", "problem"))
    result = rejected[0]
    for more in rejected[1:]:
        result = result.unionByName(more)
    return result


def ingest_csv_folder(
    spark: SparkSession, folder: str, target_root: str, now: dt.datetime, tables: dict[str, list[str]] = RAW_COLUMNS
) -> DataFrame:
    """Load every export directly in ``folder``; one report row each.

    A folder named like an export is one export in parts, each with a header of its own. An
    export whose table is unknown or whose load fails is reported with the reason, and the
    rest continue.
    """
    folder = folder.rstrip("/")
    bronze = Bronze(spark, target_root)
    probe = VersionedTable(spark, bronze.root)
    report = []
    for name, is_file in sorted(e for e in probe.list_files(folder) if e[0].endswith(SUFFIX)):
        table = name.removesuffix(SUFFIX).upper()
        columns = tables.get(table.lower())
        if columns is None:
            report.append((name, table, "failed", 0, 0, "no such table"))
            continue
        path = f"{folder}/{name}"
        try:
            paths = [path] if is_file else [f"{path}/{part}" for part, _ in probe.list_files(path) if part[0] not in "._"]
            if not paths:
                raise FileNotFoundError(f"{name} has no parts")
            records = csv_records(pieces_of_files(spark, paths)).withColumn("file_path", F.lit(name))
            bronze.replace(table, columns, records, now)
            report.append((name, table, "loaded", bronze.table(table).read().count(), bronze.rejects(table).read().count(), None))
        except Exception as error:
            report.append((name, table, "failed", 0, 0, str(error).split("\n")[0]))
    return spark.createDataFrame(report, REPORT_SCHEMA)
