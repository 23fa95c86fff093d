"""Typed reference data (seeds) loaded from CSV files.

Seeds are small master-data files; they are read with explicit types so
that, for instance, postal codes keep their leading zeros, and each seed
table is replaced on every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from patitas.operators.store import VersionedTable

S = T.StringType()
MONEY = T.DecimalType(10, 2)

SEED_SCHEMAS: dict[str, T.StructType] = {
    "map_razas": T.StructType([
        T.StructField("especie_origen", S), T.StructField("raza_original", S),
        T.StructField("raza_limpia", S), T.StructField("especie_correcta", S),
    ]),
    "map_especies_reglas": T.StructType([
        T.StructField("especie", S), T.StructField("peso_min_kg", MONEY),
        T.StructField("peso_max_kg", MONEY), T.StructField("edad_maxima_biologica", T.IntegerType()),
    ]),
    "zip_codes": T.StructType([T.StructField("codigo_postal", S), T.StructField("municipio_nombre", S)]),
}

REPORT_SCHEMA = T.StructType([T.StructField("seed", S), T.StructField("rows_loaded", T.LongType())])


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A seed CSV (UTF-8, header, CRLF or LF line ends) with explicit types.

    Malformed values fail the load rather than turning into NULL.
    """
    return spark.read.schema(schema).options(header="true", escape='"', encoding="UTF-8", mode="FAILFAST").csv(path)


def load_seeds(spark: SparkSession, paths: dict[str, str], target_root: str,
               schemas: dict[str, T.StructType] = SEED_SCHEMAS) -> DataFrame:
    """Replace each seed table under ``target_root``; rows loaded per seed."""
    report = []
    for seed, path in paths.items():
        table = VersionedTable(spark, f"{target_root.rstrip('/')}/{seed}")
        table.overwrite(read_seed(spark, path, schemas[seed]))
        report.append((seed, table.read().count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)
