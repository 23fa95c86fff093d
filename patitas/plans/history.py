"""Type-2 histories of people, animals and veterinary visits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patitas.functions.keys import surrogate_key
from patitas.operators.loads import load_sizes, must_rebuild
from patitas.operators.history import VALID_FROM, VALID_TO, history_versions
from patitas.operators.store import VersionedTable
from patitas.sources.raw import LOADED_AT, RAW_COLUMNS


@dataclass(frozen=True)
class HistorySpec:
    """What versions a raw table: its key, how the key is made, what is tracked."""

    table: str
    key: str
    key_expr: Column
    tracked: tuple[str, ...]
    key_first: bool = True

    def keyed(self, raw: DataFrame) -> DataFrame:
        """Raw rows with the version key (a raw id column is used as it is)."""
        cols = [*RAW_COLUMNS[self.table], LOADED_AT]
        if self.key in cols:
            return raw.select(*cols)
        return raw.select(self.key_expr.alias(self.key), *cols)

    def columns(self) -> list[str]:
        raw = [*RAW_COLUMNS[self.table], LOADED_AT]
        return ([] if self.key in raw else [self.key]) + raw + [VALID_FROM, VALID_TO]


def adopters_spec() -> HistorySpec:
    """People: a name or birth-date change is a new person key; contact and
    membership changes are versions."""
    return HistorySpec(
        "adopters",
        "user_key",
        surrogate_key(
            F.col("id_usuario"), F.col("nombre_completo"), F.coalesce(F.col("fecha_nacimiento"), F.lit("1900-01-01"))
        ),
        ("email", "telefono", "tipo_usuario", "es_socio"),
    )


def animals_spec() -> HistorySpec:
    """Animals: weight, microchip and intake-condition changes are versions."""
    return HistorySpec(
        "animales",
        "animal_key",
        surrogate_key(F.col("id_animal"), F.col("nombre"), F.col("fecha_nacimiento_estimada")),
        ("peso_kg", "tiene_microchip", "condicion_ingreso"),
    )


def visits_spec() -> HistorySpec:
    """Visits: every column is tracked, the load stamp included, so each reload
    of a visit is a version."""
    return HistorySpec(
        "visitas_medicas",
        "id_visita",
        F.col("id_visita"),
        tuple([*RAW_COLUMNS["visitas_medicas"], LOADED_AT]),
    )


def build_history(raw: DataFrame, spec: HistorySpec) -> DataFrame:
    """The full history of ``raw`` over all its loads, in one pass."""
    return history_versions(spec.keyed(raw), spec.key, spec.tracked).select(*spec.columns())


def open_versions(raw: DataFrame, spec: HistorySpec) -> DataFrame:
    """Current (open) versions, as staging reads them."""
    return build_history(raw, spec).filter(F.col(VALID_TO).isNull())


def visits_history(raw: DataFrame) -> DataFrame:
    """Visit history with the id-derived key every version shares."""
    h = build_history(raw, visits_spec())
    return h.select(surrogate_key(F.col("id_visita")).alias("visita_medica_key"), *h.columns)


class StoredHistory:
    """A history kept as a stored table and extended load by load.

    Closed versions never change, so each apply appends one part of newly
    closed versions and replaces only the part of open versions. The manifest
    records the applied loads: rerunning skips them, and a job stopped midway
    resumes from the last published state. If an applied load has grown since,
    the history is built anew. ``finish`` has the last word on what is stored of
    the versions, without an effect on which there are.
    """

    def __init__(self, table: VersionedTable, spec: HistorySpec, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.table = table
        self.spec = spec
        self.finish = finish

    def read(self) -> DataFrame | None:
        return self.table.read()

    def apply(self, raw: DataFrame) -> dict:
        """Apply every load of ``raw`` newer than the last applied one."""
        spec = self.spec
        meta = self.table.meta
        found = load_sizes(raw, LOADED_AT)
        if must_rebuild(found, meta):
            meta = {}
        applied = meta.get("applied_through")
        rows = spec.keyed(raw)
        if applied is not None:
            rows = rows.filter(F.col(LOADED_AT) > F.lit(applied).cast("timestamp_ntz"))
        newest = max(found, default="")
        if newest <= (applied or ""):
            return {"applied_through": applied, "changed": False}
        prior = None
        if meta.get("open_part"):
            prior = self.table.read([meta["open_part"]])
        versions = history_versions(rows, spec.key, spec.tracked, prior_open=prior).select(*spec.columns())
        versions = self.finish(versions)
        split = self.table.write_split(versions.withColumn("_open", F.col(VALID_TO).isNull()), "_open")
        closed = list(meta.get("closed_parts", []))
        if False in split:
            closed.append(split[False])
        open_part = split.get(True)
        parts = closed + ([open_part] if open_part else [])
        new_meta = {
            "applied_through": newest,
            "loads": {**meta.get("loads", {}), **found},
            "closed_parts": closed,
            "open_part": open_part,
        }
        self.table.commit(parts, versions.schema, new_meta)
        return {**new_meta, "changed": True}
