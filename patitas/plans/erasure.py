"""Erasure of personal data of people who have not been seen for a long time.

Names and contacts of such people are removed from the stored copy of the raw table and
from all versions of the stored history. Rows, keys and all other columns stay, so facts
keep their donors. A register of erased people, ids only, is applied to whatever is stored
later: source loads still hold the values, but a new load, a rerun or a rebuild of the
history can't bring them back.

Parts of a stored table that hold an erased person are written anew. Those that this run
wrote are deleted then; the owner of the storage has to delete older ones, which the
table's ``outdated`` entry lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.operators.store import VersionedTable
from patitas.plans.history import StoredHistory, adopters_spec
from patitas.sources.raw import LOADED_AT

PERSON = "id_usuario"
ERASED = ("nombre_completo", "email", "telefono")


def last_seen(people: DataFrame, movements: DataFrame, donations: DataFrame) -> DataFrame:
    """``last_seen_at`` of every person: their newest load, movement or donation."""
    events = movements.select("user_id", F.col("fecha_evento").alias("at")).unionByName(
        donations.select("user_id", F.col("donation_at").alias("at"))
    )
    events = events.filter("user_id is not null").groupBy(F.col("user_id").alias(PERSON)).agg(F.max("at").alias("at"))
    loads = people.groupBy(PERSON).agg(F.max(LOADED_AT).alias("loaded"))
    return loads.join(events, PERSON, "left").select(PERSON, F.greatest("loaded", "at").alias("last_seen_at"))


class Erasure:
    """Stored people tables below ``root`` that keep nothing personal about erased people."""

    def __init__(self, spark: SparkSession, root: str):
        self.register = VersionedTable(spark, f"{root}/erased_people")
        self.raw = VersionedTable(spark, f"{root}/adopters")
        self.versions = VersionedTable(spark, f"{root}/people_history")
        self.history = StoredHistory(self.versions, adopters_spec(), finish=self.erased)

    def erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without the personal data of registered people; rows loaded after they were last seen are not theirs to hide."""
        register = self.register.read()
        if register is None:
            return rows
        register = register.select(F.col(PERSON).alias("_person"), F.col("last_seen_at").alias("_through"))
        known = rows.join(register, (F.col(PERSON) == F.col("_person")) & (F.col(LOADED_AT) <= F.col("_through")), "left")
        hide = F.col("_person").isNotNull()
        return known.select(*(F.when(~hide, F.col(c)).alias(c) if c in ERASED else c for c in rows.columns))

    def add(self, people: DataFrame) -> None:
        """Register people (``id_usuario``, ``last_seen_at``) for good."""
        known = self.register.read()
        people = people.select(PERSON, "last_seen_at")
        if known is not None:
            people = people.unionByName(known).groupBy(PERSON).agg(F.max("last_seen_at").alias("last_seen_at"))
        self.register.overwrite(people)

    def clean(self, table: VersionedTable) -> None:
        """Write the parts of a stored table that hold an erased value anew, without it."""
        if not table.exists():
            return
        register, meta = self.register.read(), table.meta
        holds = F.lit(False)
        for column in ERASED:
            holds |= F.col(column).isNotNull()
        renamed = {}
        for part in table.parts():
            rows = table.read([part])
            theirs = rows.filter(holds).join(register, PERSON).filter(F.col(LOADED_AT) <= F.col("last_seen_at"))
            if not theirs.isEmpty():
                renamed[part] = table.write_part(self.erased(rows))
        if not renamed:
            return
        new = lambda part: renamed.get(part, part)
        if "open_part" in meta:  # a history names its parts by role
            meta |= {"open_part": new(meta["open_part"]), "closed_parts": [*map(new, meta["closed_parts"])]}
        parts = [*map(new, table.parts())]
        table.commit(parts, table.schema(), meta)
        left = table.drop_superseded([*renamed])
        if left:
            table.commit(parts, table.schema(), {**meta, "outdated": [*meta.get("outdated", []), *left]})


def erase_inactive(
    spark: SparkSession, root: str, people: DataFrame, movements: DataFrame, donations: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Erase people last seen before ``cutoff`` from the stored people tables; returns one row each.

    ``people`` are the raw rows of all loads. New loads are taken into the stored tables on the way.
    Who comes back after an erasure is known by the new data only.
    """
    erasure = Erasure(spark, root)
    limit = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    inactive = VersionedTable(spark, f"{root}/inactive_people")
    inactive.overwrite(last_seen(people, movements, donations).filter(F.col("last_seen_at") < limit))
    erasure.add(inactive.read())
    for table in (erasure.raw, erasure.versions):
        erasure.clean(table)
    erasure.raw.overwrite(erasure.erased(people))
    erasure.history.apply(people)
    count = lambda table, name: table.read().groupBy(PERSON).agg(F.count("*").alias(name))
    return (
        inactive.read()
        .join(count(erasure.raw, "raw_rows"), PERSON)
        .join(count(erasure.versions, "history_versions"), PERSON)
    )
