"""What changed between two states of a table, as rows that can be stored and applied.

A *change feed* holds every distinct row of each key that differs between the
states, with the number of times either state holds it (``old_copies``,
``new_copies``). It is as large as the change, not as the table. Applied to the
old state it gives the new one, repeated rows included.

Two NULLs are equal, in keys too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patitas.operators.incremental import guard_schema

COPIES = ["old_copies", "new_copies"]


def _same_key(left: DataFrame, right: DataFrame, key: str) -> Column:
    return left[key].eqNullSafe(right[f"_{key}"])


def _keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).alias(f"_{key}")).distinct()


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The change feed from ``old`` to ``new``; both must have the same columns.

    Rows are counted before they are shuffled, so a row that is repeated very
    often costs one row a task.
    """
    guard_schema(old.schema, new.schema)
    columns = old.columns
    sides = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).union(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    counted = sides.groupBy(*columns).agg(F.sum("_old").alias(COPIES[0]), F.sum("_new").alias(COPIES[1]))
    changed = _keys(counted.filter(F.col(COPIES[0]) != F.col(COPIES[1])), key)
    return counted.join(changed, _same_key(counted, changed, key), "left_semi")


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new state: rows of unchanged keys as they are, those of changed keys from the feed."""
    changed = _keys(changes, key)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES[1])))
    current = changes.filter(F.col(COPIES[1]) > 0).select(*old.columns, copies.alias("_copy")).drop("_copy")
    return old.join(changed, _same_key(old, changed, key), "left_anti").unionByName(current)


def summarise_changes(changes: DataFrame, key: str) -> DataFrame:
    """One row per changed key: ``row_key``, ``change``, and its rows in either state."""
    old, new = F.sum(COPIES[0]), F.sum(COPIES[1])
    kind = F.when(old == 0, "added").when(new == 0, "removed").otherwise("changed")
    return changes.groupBy(F.col(key).alias("row_key")).agg(
        kind.alias("change"), old.alias("old_rows"), new.alias("new_rows")
    )
