"""Publishes what changed in the star schema, so that dashboards refresh only those rows.

Each published table has two stored tables below the base folder::

    <base>/tables/<name>     the state that dashboards show
    <base>/changes/<name>    the change feed that led to it

A new build is compared with the stored state, the feed is stored, and the
state moves on by applying the feed. A job stopped in between finds the old
state and starts over.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.operators.changes import apply_changes, changed_rows, summarise_changes
from patitas.operators.store import VersionedTable
from patitas.plans.warehouse import Warehouse
from patitas.sources.raw import LOADED_AT, Tables

#: Published tables, each with the column that names its rows; dimensions come before the facts that look them up.
STAR_KEYS = {
    "dim_users": "dim_usuario_key",
    "dim_animals": "dim_animal_key",
    "dim_campaigns": "dim_campana_key",
    "fact_movements_initial": "movimiento_key",
    "fact_donations_initial": "donation_key",
}

#: Raw tables that grow load by load; the others are master data, read as they are now.
GROWING = ("adopters", "animales", "movimientos", "donations")


class EarlierTables(Tables):
    """The raw tables as they stood before ``until``."""

    def __init__(self, spark: SparkSession, base: str, until: dt.datetime):
        super().__init__(spark, base)
        self.until = until

    def raw(self, name: str) -> DataFrame:
        rows = super().raw(name)
        if name not in GROWING:
            return rows
        return rows.filter(F.col(LOADED_AT) < F.lit(self.until.isoformat(sep=" ")).cast("timestamp_ntz"))


class PublishedStar:
    """The star schema as dashboards show it, and the changes that led to it."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.base}/tables/{name}")

    def changes(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.base}/changes/{name}")

    def store(self, warehouse: Warehouse) -> None:
        """Replace every table by its state in ``warehouse``, whose facts then look up the stored dimensions."""
        for name in STAR_KEYS:
            self.table(name).overwrite(getattr(warehouse, name))
            setattr(warehouse, name, self.table(name).read())

    def publish_warehouse(self, warehouse: Warehouse) -> DataFrame:
        """Publish the star schema of ``warehouse``, whose facts look up the dimensions just published."""
        summaries = []
        for name in STAR_KEYS:
            summaries.append(self.publish({name: getattr(warehouse, name)}))
            setattr(warehouse, name, self.table(name).read())
        return reduce(DataFrame.unionByName, summaries)

    def publish(self, build: dict[str, DataFrame]) -> DataFrame:
        """Bring every table to its new build; one row per key that changed.

        The first build of a table adds all its rows.
        """
        summaries = []
        for name, rows in build.items():
            key, table, feed = STAR_KEYS[name], self.table(name), self.changes(name)
            if not table.exists():
                table.commit([], rows.schema)
            feed.overwrite(changed_rows(table.read(), rows, key))
            changes = feed.read()
            if not changes.isEmpty():
                table.overwrite(apply_changes(table.read(), changes, key))
            summaries.append(summarise_changes(changes, key).select(F.lit(name).alias("table_name"), "*"))
        return reduce(DataFrame.unionByName, summaries)
