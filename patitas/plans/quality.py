"""Source freshness, raw column profiles and the data-quality report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patitas.operators.sketches import approx_distinct
from patitas.sources.raw import LOADED_AT

WARN_AFTER_SECONDS = 24 * 3600
ERROR_AFTER_SECONDS = 48 * 3600


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness(sources: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """Per source: newest load stamp, its age in whole seconds and a status.

    ``error`` when strictly older than 48 h (or empty), ``warn`` when strictly
    older than 24 h, else ``pass``. Only the stamp column is read.
    """
    now_lit = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    parts = [
        df.agg(F.max(LOADED_AT).alias("max_loaded_at")).select(F.lit(name).alias("source"), "max_loaded_at")
        for name, df in sources.items()
    ]
    # Zone-less difference: no session time zone (or its daylight saving
    # shifts) enters the age.
    age_seconds = F.timestamp_diff("SECOND", F.col("max_loaded_at"), now_lit).cast("bigint")
    out = _union(parts).withColumn("age_seconds", age_seconds)
    status = (
        F.when(F.col("age_seconds").isNull() | (F.col("age_seconds") > ERROR_AFTER_SECONDS), F.lit("error"))
        .when(F.col("age_seconds") > WARN_AFTER_SECONDS, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("source", "max_loaded_at", "age_seconds", status.alias("status"))


def profile_columns(tables: dict[str, DataFrame], lg_config_k: int = 12) -> DataFrame:
    """One row per table and column: rows, nulls, blanks, lengths, distinct.

    Each table is scanned once: every column's statistics are aggregates of
    one ``agg`` (partial aggregation, no shuffle of rows), with a mergeable
    HLL sketch per column for the distinct count (one compact binary buffer
    per column, whatever the number of columns).
    """
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != LOADED_AT]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            v = F.col(c).cast("string")
            aggs += [
                F.count_if(v.isNull()).alias(f"n{i}"),
                F.count_if(v.rlike(r"^\s*$")).alias(f"b{i}"),
                F.min(F.length(v)).alias(f"lo{i}"),
                F.max(F.length(v)).alias(f"hi{i}"),
                approx_distinct(v, lg_config_k).alias(f"d{i}"),
            ]
        wide = df.agg(*aggs)
        stacked = F.explode(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"b{i}").alias("blanks"),
                    F.col(f"lo{i}").cast("int").alias("min_length"),
                    F.col(f"hi{i}").cast("int").alias("max_length"),
                    F.col(f"d{i}").cast("bigint").alias("approx_distinct"),
                )
                for i, c in enumerate(cols)
            ])
        )
        parts.append(
            wide.select(F.col("_rows").alias("rows"), stacked.alias("_c")).select(
                F.lit(name).alias("table_name"), "_c.column_name", "rows", "_c.nulls", "_c.blanks",
                "_c.min_length", "_c.max_length", "_c.approx_distinct",
            )
        )
    return _union(parts)


# Declared checks: (table, column, kind, argument). Kinds: unique, not_null,
# accepted (argument: accepted values), at_least_one, relationship (argument:
# (parent table, parent column)), and the three row rules of the facts.
ACCEPTED_SPECIES = ["PERRO", "GATO", "AVE", "CONEJO", "HAMSTER", "EXÓTICO", "DESCONOCIDO", "ERROR"]
ACCEPTED_SEX = ["MACHO", "HEMBRA", "DESCONOCIDO"]
ACCEPTED_GENDER = ["MASCULINO", "FEMENINO", "DESCONOCIDO"]
ACCEPTED_USER_TYPES = ["ADOPTANTE", "VOLUNTARIO", "DONANTE", "SIN TIPO"]

DECLARED_CHECKS: list[tuple[str, str, str, object]] = [
    ("stage_animals", "animal_key", "unique", None),
    ("stage_animals", "animal_key", "not_null", None),
    ("stage_animals", "animal_id", "not_null", None),
    ("stage_animals", "especie_animal", "not_null", None),
    ("stage_animals", "especie_animal", "accepted", ACCEPTED_SPECIES),
    ("stage_animals", "raza_animal", "not_null", None),
    ("stage_animals", "sexo_animal", "not_null", None),
    ("stage_animals", "sexo_animal", "accepted", ACCEPTED_SEX),
    ("stage_users", "user_key", "unique", None),
    ("stage_users", "user_key", "not_null", None),
    ("stage_users", "nombre_completo", "not_null", None),
    ("stage_users", "genero_usuario", "accepted", ACCEPTED_GENDER),
    ("stage_users", "email", "at_least_one", None),
    ("stage_users", "tipo_usuario", "accepted", ACCEPTED_USER_TYPES),
    ("stage_users", "es_socio", "not_null", None),
    ("stage_visits", "visita_medica_key", "unique", None),
    ("stage_visits", "visita_medica_key", "not_null", None),
    ("stage_visits", "visita_id", "not_null", None),
    ("stage_visits", "fecha_visita", "not_null", None),
    ("stage_visits", "coste_visita", "not_null", None),
    ("stage_donations", "donation_key", "unique", None),
    ("stage_donations", "donation_key", "not_null", None),
    ("stage_donations", "transaction_id", "unique", None),
    ("stage_donations", "transaction_id", "not_null", None),
    ("stage_donations", "donation_amount", "not_null", None),
    ("stage_sites", "sede_key", "unique", None),
    ("stage_sites", "sede_key", "not_null", None),
    ("stage_sites", "sede_id", "unique", None),
    ("stage_sites", "sede_id", "not_null", None),
    ("stage_sites", "nombre_sede", "not_null", None),
    ("stage_sites", "capacidad_maxima", "not_null", None),
    ("stage_sites", "is_active", "not_null", None),
    ("stage_postal_codes", "zip_code_key", "unique", None),
    ("stage_postal_codes", "zip_code_key", "not_null", None),
    ("stage_postal_codes", "zip_code", "unique", None),
    ("stage_postal_codes", "zip_code", "not_null", None),
    ("stage_postal_codes", "city_name", "not_null", None),
    ("stage_postal_codes", "province_name", "not_null", None),
    ("stage_movements", "movimiento_key", "unique", None),
    ("stage_movements", "movimiento_key", "not_null", None),
    ("stage_movements", "movimiento_id", "unique", None),
    ("stage_movements", "movimiento_id", "not_null", None),
    ("stage_movements", "animal_id", "not_null", None),
    ("stage_movements", "sede_id", "not_null", None),
    ("stage_movements", "tipo_evento", "not_null", None),
    ("stage_movements", "fecha_evento", "not_null", None),
    ("dim_users", "dim_usuario_key", "unique", None),
    ("dim_users", "dim_usuario_key", "not_null", None),
    ("dim_users", "natural_user_id", "not_null", None),
    ("dim_animals", "dim_animal_key", "unique", None),
    ("dim_animals", "dim_animal_key", "not_null", None),
    ("dim_sites", "dim_sede_key", "unique", None),
    ("dim_sites", "dim_sede_key", "not_null", None),
    ("fact_movements", "movimiento_key", "unique", None),
    ("fact_movements", "movimiento_key", "not_null", None),
    ("fact_movements", "dim_animal_key", "not_null", None),
    ("fact_movements", "dim_animal_key", "relationship", ("dim_animals", "dim_animal_key")),
    ("fact_movements", "dim_usuario_key", "relationship", ("dim_users", "dim_usuario_key")),
    ("fact_movements", "dim_sede_key", "not_null", None),
    ("fact_movements", "dim_sede_key", "relationship", ("dim_sites", "dim_sede_key")),
    ("fact_movements", "coste_operacion", "not_null", None),
    ("fact_movements", "fecha_evento", "not_null", None),
    ("fact_donations", "donation_key", "unique", None),
    ("fact_donations", "donation_key", "not_null", None),
    ("fact_donations", "usuario_key", "not_null", None),
    ("fact_donations", "usuario_key", "relationship", ("dim_users", "dim_usuario_key")),
    ("fact_movements", "coste_operacion", "non_negative", None),
    ("dim_users", "fecha_alta_at", "signup_after_birth", None),
    ("fact_movements", "fecha_evento", "after_birth", None),
]


def quality_report(tables: dict[str, DataFrame], checks: list = DECLARED_CHECKS) -> DataFrame:
    """One row per declared check: failures found and pass/fail status.

    Row-level checks of one table (not NULL, accepted values, at least one,
    the row rules) are evaluated together in a single aggregation per table;
    uniqueness and relationships are one aggregation or anti join each. Only
    the small result is collected by the caller.
    """
    from patitas.operators import checks as ops

    spark = next(iter(tables.values())).sparkSession
    by_table: dict[str, list] = {}
    parts = []
    for i, (table, column, kind, arg) in enumerate(checks):
        name = f"{kind}:{table}.{column}"
        df = tables[table]
        c = F.col(column)
        if kind == "not_null":
            by_table.setdefault(table, []).append((i, name, table, column, kind, F.count_if(c.isNull())))
        elif kind == "accepted":
            by_table.setdefault(table, []).append((i, name, table, column, kind, F.count_if(c.isNotNull() & ~c.isin(list(arg)))))
        elif kind == "at_least_one":
            by_table.setdefault(table, []).append((i, name, table, column, kind, F.when(F.count(c) == 0, 1).otherwise(0)))
        elif kind == "non_negative":
            by_table.setdefault(table, []).append((i, name, table, column, kind, F.count_if(c < 0)))
        elif kind == "signup_after_birth":
            by_table.setdefault(table, []).append(
                (i, name, table, column, kind, F.count_if(F.col("fecha_alta_at") < F.col("fecha_nacimiento")))
            )
        elif kind == "unique":
            failures = ops.repeated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(F.lit(i).alias("_i"), F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                                         F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), "failures"))
        elif kind == "relationship":
            parent, field = arg
            failures = ops.orphans(df, column, tables[parent], field).agg(
                F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("failures")
            )
            parts.append(failures.select(F.lit(i).alias("_i"), F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                                         F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), "failures"))
        elif kind == "after_birth":
            animals = tables["dim_animals"].select("dim_animal_key", F.col("fecha_nacimiento").alias("_birth"))
            failures = df.join(animals, "dim_animal_key").agg(
                F.count_if(F.col("_birth").isNotNull() & (F.col("_birth") > F.to_date(c))).alias("failures")
            )
            parts.append(failures.select(F.lit(i).alias("_i"), F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                                         F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), "failures"))
    for table, items in by_table.items():
        wide = tables[table].agg(*[expr.cast("bigint").alias(f"f{i}") for i, _, _, _, _, expr in items])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(i).alias("_i"), F.lit(n).alias("check_name"), F.lit(t).alias("table_name"),
                     F.lit(col).alias("column_name"), F.lit(k).alias("kind"), F.col(f"f{i}").alias("failures"))
            for i, n, t, col, k, _ in items
        ]))
        parts.append(wide.select(stacked.alias("s")).select("s.*"))
    out = _union(parts)
    return out.select(
        "check_name", "table_name", "column_name", "kind", F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")).alias("status"),
    )
