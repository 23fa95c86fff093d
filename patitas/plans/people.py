"""Recognises the same person behind differently typed records, without relying on ids.

Records of one person may be misspelt, outdated or incomplete, and strangers
may share a contact, a name or a birthday. No single field decides: all are
weighed by how much their agreement tells (``patitas.operators.linkage``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.operators.components import connected_components
from patitas.operators.linkage import EQUAL, MISSING, Field, fit_weights, likely_pairs, pair_quality, random_pairs
from patitas.operators.store import VersionedTable

#: Log odds from which two records count as one person: 20 to 1.
CERTAIN = 3.0
#: Texts that stand for a missing value in the cleansed table.
PLACEHOLDERS = ["", "anónimo", "desconocido", "null x", "n/a", "sin tipo", "@."]


def _similar_names(a: Column, b: Column) -> Column:
    """A typing error or two, or a surname more."""
    longer = F.greatest(F.length(a), F.length(b))
    return (F.levenshtein(a, b) <= longer / 6) | F.startswith(a, F.concat(b, F.lit(" "))) | F.startswith(b, F.concat(a, F.lit(" ")))


def _similar_emails(a: Column, b: Column) -> Column:
    """The same name at another provider, or a typing error or two."""
    return (F.substring_index(a, "@", 1) == F.substring_index(b, "@", 1)) | (F.levenshtein(a, b) <= 2)


def _similar_codes(a: Column, b: Column) -> Column:
    """One or two characters mistyped, or two swapped."""
    return F.levenshtein(a, b) <= 2


FIELDS = [
    Field("nombre_completo", _similar_names),
    Field("fecha_nacimiento", _similar_codes),
    Field("email", _similar_emails),
    Field("telefono", _similar_codes),
    Field("codigo_postal"),
    Field("genero_usuario"),
    Field("profesion"),
    Field("canal_captacion"),
    Field("fecha_alta_at"),
]


def _keys() -> list[list[Column]]:
    """Pairs of fields that records of one person are likely to share."""
    name, birth, email, phone, postal, signup = (
        F.col(c) for c in ("nombre_completo", "fecha_nacimiento", "email", "telefono", "codigo_postal", "fecha_alta_at")
    )
    first, mailbox = F.substring_index(name, " ", 1), F.substring_index(email, "@", 1)
    return [
        [first, birth], [first, mailbox], [first, phone], [first, postal], [first, signup],
        [birth, postal], [birth, phone], [birth, mailbox], [birth, signup], [postal, signup], [phone, mailbox],
    ]


def evidence(users: DataFrame) -> DataFrame:
    """Each ``row`` with what it says about its person, as comparable text, and ``id``, equal for equal statements."""
    columns = []
    for f in FIELDS:
        text = F.lower(F.trim(F.col(f.name).cast("string")))
        columns.append(F.when(~text.isin(PLACEHOLDERS), text).alias(f.name))
    said = users.select(F.struct("*").alias("row"), *columns)
    return said.withColumn("id", F.md5(F.to_json(F.struct(*[f.name for f in FIELDS]))))


def match_people(spark: SparkSession, users: DataFrame, base: str) -> DataFrame:
    """``user_key``, ``user_id`` and ``person_id`` of every row of the cleansed people table.

    Below ``base`` it stores ``people``, one golden record per person with the
    newest known value of each column, and ``quality``, precision and recall
    with equal ids as the truth. Rows that say too little to recognise anybody
    stay on their own, even where they say the same.
    """
    said = VersionedTable(spark, f"{base}/evidence")
    said.overwrite(evidence(users))
    rows = said.read()
    records = rows.select("id", *[f.name for f in FIELDS]).distinct()
    pairs = VersionedTable(spark, f"{base}/pairs")
    pairs.overwrite(likely_pairs(records, FIELDS, _keys()))
    size = records.count()
    weights = fit_weights(pairs.read(), random_pairs(records, FIELDS, size), FIELDS, size)

    links = pairs.read().filter(weights.column(F.col("pattern")) >= CERTAIN).select("u", "v")
    persons = connected_components(records, links)
    # A record that couldn't be told from a stranger's doesn't even match its like.
    itself = sum((F.when(F.col(f.name).isNull(), MISSING).otherwise(EQUAL).cast("bigint") * 4**i for i, f in enumerate(FIELDS)), F.lit(0).cast("bigint"))
    telling = weights.column(itself) >= CERTAIN
    person = F.when(telling, F.col("component")).otherwise(F.md5(F.concat("id", "row.user_key")))
    matched = VersionedTable(spark, f"{base}/matched")
    matched.overwrite(rows.join(persons, "id").select(person.alias("person_id"), "row.*"))

    VersionedTable(spark, f"{base}/quality").overwrite(pair_quality(matched.read(), "person_id", "user_id"))
    VersionedTable(spark, f"{base}/people").overwrite(golden_people(matched.read()))
    return matched.read().select("user_key", "user_id", "person_id")


def golden_people(matched: DataFrame) -> DataFrame:
    """One record per ``person_id`` with the newest known value of each column, and its number of rows."""

    def newest(name: str) -> Column:
        value = F.col(name)
        told = ~F.lower(F.trim(value.cast("string"))).isin(PLACEHOLDERS)
        return F.max(F.when(value.isNotNull(), F.struct(told, "ingested_at", value.alias("value"))))["value"].alias(name)

    columns = [c for c in matched.columns if c not in ("person_id", "user_key", "user_id", "ingested_at")]
    return matched.groupBy("person_id").agg(F.count("*").alias("records"), *[newest(c) for c in columns])
