"""Raw operational tables as delivered by the nightly loads.

Business columns are untyped text; ``_loaded_at`` is the zone-less stamp of
the load that brought the row. A table holds every load, so an entity re-sent
later appears once per load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOADED_AT = "_loaded_at"

RAW_COLUMNS: dict[str, list[str]] = {
    "adopters": [
        "id_usuario", "nombre_completo", "genero", "fecha_nacimiento", "email", "telefono",
        "codigo_postal", "profesion", "tipo_usuario", "canal_captacion", "es_socio", "fecha_alta",
    ],
    "animales": [
        "id_animal", "nombre", "especie", "raza", "color", "genero", "fecha_nacimiento_estimada",
        "peso_kg", "tiene_microchip", "condicion_ingreso", "fecha_actualizacion",
    ],
    "movimientos": [
        "id_movimiento", "id_animal", "id_usuario", "id_sede", "tipo_evento", "metodo_evento",
        "coste_operacion", "fecha_evento",
    ],
    "visitas_medicas": [
        "id_visita", "id_animal", "id_sede", "fecha_visita", "motivo", "diagnostico", "coste_visita",
    ],
    "donations": ["transaction_id", "event_timestamp", "payload_donacion"],
    "sedes": [
        "id_sede", "nombre_sede", "tipo_instalacion", "capacidad_maxima", "direccion", "ciudad",
        "codigo_postal", "telefono", "responsable_sede", "es_activa",
    ],
    "zip_codes": ["codigo_postal", "municipio_nombre"],
}

# Raw sources in the order reports list them.
RAW_TABLES = list(RAW_COLUMNS)


class Tables:
    """Reads the tables of one folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw(self, name: str) -> DataFrame:
        """A raw table with its business columns and the load stamp."""
        return self.read(name).select(*RAW_COLUMNS[name], LOADED_AT)
