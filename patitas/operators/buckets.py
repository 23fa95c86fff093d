"""Stored tables that are merged by key, and an index from keys to the parts of a table.

A row belongs to one of a fixed number of buckets by the hash of its key, and each bucket
is a part of a ``VersionedTable``. Merging a batch reads and rewrites only the buckets it
has keys of, and publishes them in one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patitas.operators.store import VersionedTable

BUCKETS = 64


class BucketedTable:
    """``resolve`` makes one state of stored rows and new ones; it must not matter how rows are cut into batches."""

    def __init__(self, table: VersionedTable, key: str, resolve: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.table, self.key, self.resolve = table, key, resolve
        # Chosen when the table is made: a bucket should fit into a few tasks.
        self.buckets = table.meta.get("buckets", buckets)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def parts_of(self, keys: DataFrame) -> dict[str, str]:
        """Buckets that may hold a key of ``keys``, with their parts if they have one."""
        found = sorted(str(r[0]) for r in keys.select(self._bucket()).distinct().collect())
        parts = self.table.meta.get("parts", {})
        return {b: parts.get(b) for b in found}

    def append(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch; one with the id of an earlier batch, as after a restart, is skipped."""
        meta = self.table.meta
        last = meta.get("last_batch_id", -1)
        if batch_id is not None and batch_id <= last:
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = self.parts_of(batch)
            stored = [part for part in touched.values() if part]
            rows = batch.unionByName(self.table.read(stored)) if stored else batch
            parts = dict(meta.get("parts", {}))
            if touched:
                name = self.table.write_part_partitioned(self.resolve(rows).withColumn("_bucket", self._bucket()), "_bucket")
                parts |= {b: f"{name}/_bucket={b}" for b in self.table.partition_values(name, "_bucket")}
            self.table.commit(
                list(parts.values()), batch.schema,
                {"buckets": self.buckets, "parts": parts, "last_batch_id": last if batch_id is None else batch_id},
            )
        finally:
            batch.unpersist()

    def current(self) -> DataFrame | None:
        """The stored rows, as merged."""
        return self.table.read()


class KeyIndex:
    """Which months of a fact may hold a key.

    Entries are added before the fact is published and never taken back, so the
    index may name a month too many but never one too few.
    """

    def __init__(self, fact: VersionedTable, key: str):
        self.key = key
        self.entries = BucketedTable(VersionedTable(fact.spark, f"{fact.root}/_keys"), "hash", DataFrame.distinct)

    def exists(self) -> bool:
        return self.entries.table.exists()

    def add(self, rows: DataFrame, month: Column) -> None:
        self.entries.append(rows.select(F.xxhash64(self.key).alias("hash"), month.alias("month")).distinct())

    def months(self, rows: DataFrame) -> set[str]:
        """Months that may hold a key of ``rows``, from the buckets of those keys alone."""
        keys = rows.select(F.xxhash64(self.key).alias("hash")).distinct()
        parts = [part for part in self.entries.parts_of(keys).values() if part]
        if not parts:
            return set()
        found = self.entries.table.read(parts).join(keys, "hash", "left_semi").select("month").distinct()
        return {r.month for r in found.collect()}
