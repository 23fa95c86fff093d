"""The warehouse as lazy DataFrames over one folder of raw tables.

Each property is a DataFrame plan, built on first use; nothing is computed
until an action runs. Catalyst sees the whole chain from the Parquet scans to
the result, so filters and column pruning reach the scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.plans import history, marts, staging
from patitas.plans import donations as gifts
from patitas.plans import movements as moves
from patitas.sources.raw import Tables


class Warehouse:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = staging.DEFAULT_AS_OF):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.as_of = as_of

    # -- bronze and reference ----------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return self.tables.raw(name)

    @cached_property
    def breeds(self) -> DataFrame:
        return self.tables.read("map_razas")

    @cached_property
    def rules(self) -> DataFrame:
        return self.tables.read("map_especies_reglas")

    # -- history -------------------------------------------------------------
    @cached_property
    def users_history(self) -> DataFrame:
        return history.build_history(self.raw("adopters"), history.adopters_spec())

    @cached_property
    def animals_history(self) -> DataFrame:
        return history.build_history(self.raw("animales"), history.animals_spec())

    @cached_property
    def visits_history(self) -> DataFrame:
        return history.visits_history(self.raw("visitas_medicas"))

    # -- silver ----------------------------------------------------------------
    @cached_property
    def stage_users(self) -> DataFrame:
        return staging.stage_users(self.users_history.filter(F.col("valid_to").isNull()), self.as_of)

    @cached_property
    def open_animals(self) -> DataFrame:
        return self.animals_history.filter(F.col("valid_to").isNull())

    @cached_property
    def stage_animals(self) -> DataFrame:
        return staging.stage_animals(self.open_animals, self.breeds, self.rules, self.as_of)

    @cached_property
    def animal_biology(self) -> DataFrame:
        return staging.validate_animal_biology(self.open_animals, self.breeds, self.rules, self.as_of)

    @cached_property
    def stage_visits(self) -> DataFrame:
        return staging.stage_visits(self.visits_history.filter(F.col("valid_to").isNull()))

    @cached_property
    def stage_donations(self) -> DataFrame:
        return staging.stage_donations(self.raw("donations"))

    @cached_property
    def stage_movements(self) -> DataFrame:
        return staging.stage_movements(self.raw("movimientos"))

    def staged_movements_with_load(self) -> DataFrame:
        raw = self.raw("movimientos")
        return staging.stage_movements(raw, extra=["_loaded_at"]).withColumnRenamed("_loaded_at", "loaded_at")

    def staged_donations_with_load(self) -> DataFrame:
        raw = self.raw("donations")
        return staging.stage_donations(raw, extra=["_loaded_at"]).withColumnRenamed("_loaded_at", "loaded_at")

    @cached_property
    def stage_sites(self) -> DataFrame:
        return staging.stage_sites(self.raw("sedes"))

    @cached_property
    def stage_postal_codes(self) -> DataFrame:
        return staging.stage_postal_codes(self.raw("zip_codes"))

    # -- gold ------------------------------------------------------------------
    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.stage_users, self.stage_postal_codes)

    @cached_property
    def dim_animals(self) -> DataFrame:
        return marts.dim_animals(self.stage_animals)

    @cached_property
    def dim_sites(self) -> DataFrame:
        return marts.dim_sites(self.stage_sites)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return marts.dim_campaigns(self.stage_donations)

    @cached_property
    def fact_movements_initial(self) -> DataFrame:
        return marts.key_movements(self.stage_movements, self.dim_animals, self.dim_users, self.dim_sites)

    @cached_property
    def fact_donations_initial(self) -> DataFrame:
        return marts.key_donations(self.stage_donations, self.dim_users)

    def movement_runs(self, extra=(), with_animals: bool = True) -> DataFrame:
        """Keyed movements of every load, with the load stamp as ``_run`` and ``extra`` staged columns."""
        staged = self.staged_movements_with_load().withColumnRenamed("loaded_at", "_run")
        return marts.key_movements(staged, self.dim_animals if with_animals else None, self.dim_users, self.dim_sites, extra=[*extra, "_run"])

    def donation_runs(self) -> DataFrame:
        staged = self.staged_donations_with_load().withColumnRenamed("loaded_at", "_run")
        return marts.key_donations(staged, self.dim_users, extra=["_run"])

    # -- analytics -------------------------------------------------------------
    @cached_property
    def current_movements(self) -> DataFrame:
        return moves.current_movements(self.staged_movements_with_load())

    @cached_property
    def animal_status(self) -> DataFrame:
        return moves.animal_status(self.current_movements)

    @cached_property
    def stays(self) -> DataFrame:
        return moves.stay_episodes(self.current_movements)

    @cached_property
    def donation_versions(self) -> DataFrame:
        """Current donations without the donor lookup (for campaign and money reports)."""
        return gifts.current_versions(self.staged_donations_with_load())

    @cached_property
    def current_donations(self) -> DataFrame:
        return gifts.current_donations(self.staged_donations_with_load(), self.dim_users)
