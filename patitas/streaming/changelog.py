"""A stored table fed by micro-batches, resolved to its current state on read.

Each micro-batch is appended as one new part, published atomically together
with its batch id. ``foreachBatch`` may replay a batch after a restart; a
batch id already published is skipped, so every row counts exactly once. The
current state is resolved on read — newest version per key, or the sum of
additive counts — so it does not depend on arrival order or on how the stream
was cut into batches. New parts are merged once they pile up; merged parts are
left alone, so no batch rewrites the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patitas.operators.dedup import latest_per_key
from patitas.operators.store import VersionedTable

MERGE_PARTS = 64


class Changelog:
    def __init__(self, table: VersionedTable, resolve: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.resolve = resolve

    def append(self, batch: DataFrame, batch_id: int) -> None:
        meta = self.table.meta
        if batch_id <= meta.get("last_batch_id", -1):
            return
        parts = self.table.parts()
        schema = batch.schema
        if not batch.isEmpty():
            parts.append(self.table.write_part(batch))
        merged = meta.get("merged_parts", 0)  # they come first
        if len(parts) - merged > MERGE_PARTS:
            parts = parts[:merged] + [self.table.write_part(self.resolve(self.table.read(parts[merged:])))]
            merged += 1
        self.table.commit(parts, schema, {"last_batch_id": batch_id, "merged_parts": merged})

    def current(self) -> DataFrame | None:
        data = self.table.read()
        return None if data is None else self.resolve(data)


def newest_per_key(keys: Sequence[str], order: Sequence[Column]) -> Callable[[DataFrame], DataFrame]:
    """Resolver keeping the first row of each key under ``order``."""
    return lambda df: latest_per_key(df, list(keys), list(order))


def summed(keys: Sequence[str], value: str) -> Callable[[DataFrame], DataFrame]:
    """Resolver adding up ``value`` per key."""
    return lambda df: df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
