"""Repair of movements whose animal has got another dimension key since they were stored.

An animal's key covers its name and birth date. A renamed animal, or one that is
registered only after its first movements, therefore leaves stored movements with a key
that no dimension row holds any more. The repair looks every stored movement up again by
the animal id it came with, rewrites only the months that hold stranded ones, and
publishes the repaired fact in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patitas.functions import text
from patitas.functions.keys import surrogate_key
from patitas.operators.history import VALID_FROM
from patitas.operators.lookups import lookup
from patitas.operators.store import VersionedTable
from patitas.plans.facts import MOVEMENT_MARK, month_of, write_months
from patitas.plans.marts import UNKNOWN_ANIMAL_KEY

CHANGES = ("movimiento_key", "old_dim_animal_key", "new_dim_animal_key")


def animal_keys_by_load(history: DataFrame) -> DataFrame:
    """``keys`` of every animal id: the dimension key that it got at which load, in order.

    The dimension keeps the version that came last. Versions only open, so that is the last
    one opened up to a load, whatever came later.
    """
    opened = history.groupBy(text.normalize_id(F.col("id_animal")).alias("natural_animal_id"), F.col(VALID_FROM).alias("since")).agg(
        F.min("animal_key").alias("key")
    )
    before = F.lag("key").over(Window.partitionBy("natural_animal_id").orderBy("since"))
    changes = opened.withColumn("before", before).filter("before is null or before != key")
    # An animal has at most one change a load.
    return changes.groupBy("natural_animal_id").agg(F.sort_array(F.collect_list(F.struct("since", "key"))).alias("keys"))


def keyed_as_built(runs: DataFrame, keys: DataFrame) -> DataFrame:
    """``runs`` of movements with the animal keys that the dimension held at each load (``_run``)."""
    # The hashed key of a movement is made again from its id rather than shuffled.
    known = lookup(runs.drop("movimiento_key"), keys, "animal_id", "natural_animal_id", {"_keys": "keys"})
    known = known.withColumn("movimiento_key", surrogate_key("natural_movimiento_id"))
    then = F.filter("_keys", lambda k: k["since"] <= F.col("_run"))
    key = F.when(F.size(then) > 0, F.element_at(then, -1)["key"])
    return known.withColumn("dim_animal_key", F.coalesce(key, F.lit(UNKNOWN_ANIMAL_KEY))).select(*runs.columns)


def repair_animal_keys(stored: VersionedTable, repaired: VersionedTable, animals: DataFrame) -> DataFrame:
    """Publish ``stored`` with current animal keys as ``repaired``, which may be the same table; returns the changed keys.

    The stored fact is kept by month and has the raw ``animal_id`` of each movement.
    """
    months = stored.meta.get("months", {})
    if not months:
        return stored.spark.createDataFrame([], ", ".join(f"{c} string" for c in CHANGES))

    def current(fact: DataFrame) -> DataFrame:
        return lookup(fact, animals, "animal_id", "natural_animal_id", {"_key": "dim_animal_key"}, unknown={"_key": UNKNOWN_ANIMAL_KEY})

    stranded = current(stored.read()).filter(~F.col("_key").eqNullSafe(F.col("dim_animal_key")))
    changes = VersionedTable(stored.spark, f"{repaired.root}/_changes")
    pairs = stranded.select("movimiento_key", F.col("dim_animal_key").alias(CHANGES[1]), F.col("_key").alias(CHANGES[2]), month_of(MOVEMENT_MARK).alias("month"))
    changes.overwrite(pairs.distinct())
    touched = {r.month for r in changes.read().select("month").distinct().collect()}
    # Months without a stranded movement keep their files.
    parts = {m: part for m, part in months.items() if m not in touched}
    if repaired.root != stored.root:
        parts = {m: part if "://" in part or part[0] == "/" else f"{stored.root}/data/{part}" for m, part in parts.items()}
    if touched:
        columns = stored.schema().names
        rows = current(stored.read([months[m] for m in sorted(touched)])).withColumn("dim_animal_key", F.col("_key")).select(*columns)
        new, _ = write_months(repaired, rows, MOVEMENT_MARK)
        parts |= new
    if touched or repaired.root != stored.root:
        repaired.commit(list(parts.values()), stored.schema(), {**stored.meta, "months": parts})
    return changes.read().select(*CHANGES)
