"""Near-duplicate documents by an n-gram Jaccard join over a MinHash LSH forest.

Each text is a set of hashed five-word shingles. A signature holds one trie
path of min-hashes for each tree; two texts are candidates when they share a
path prefix in some tree. The prefix is shortened until the expected recall at
the similarity threshold reaches its target. Candidates are then compared
exactly, group by group, as incidence matrices.

Exact copies are folded into one class first, so a text repeated millions of
times costs one comparison. Large candidate groups are cut into blocks that are
compared pair by pair in separate tasks. Links are counted where they are found
and never become rows.

Edge cases: a null or empty text has no shingles and links with nothing, its
exact copies included; a text of one to four words has one shingle, all its
words; repeated rows count as copies of each other; a null ``doc_id`` is never
a group's representative unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.sieve import sieve
from patitas.llm.store import stored
from patitas.llm.words import Words, forest, mix, runs, shingles, slices, text_bytes
from patitas.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
TREES = 20
TARGET_RECALL = 0.999
#: Texts, and bytes of text, that one block of a candidate group holds.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 8 << 20


def prefix_depth(similarity: float, trees: int, target: float, longest: int = 16) -> int:
    """Longest path prefix by which a pair at ``similarity`` still meets in some tree often enough."""
    depth = longest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < target:
        depth -= 1
    return depth


def path_keys(column: pa.Array, trees: int, depth: int) -> pa.ListArray:
    """One hashed trie prefix per tree for each text; an empty list for texts without words."""
    sets, number = shingles(Words(column), SHINGLE)
    filled = number > 0
    keys = np.zeros((int(filled.sum()), trees), np.uint64)
    if len(keys):
        base = (sets >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate(([0], np.cumsum(number)[:-1]))[filled]
        seeds = np.random.default_rng(7).integers(1, 1 << 32, (trees, depth, 2), dtype=np.uint64).astype(np.uint32)
        for t in range(trees):
            keys[:, t] = np.uint64(t + 1)
            for factor, shift in seeds[t]:
                low = np.minimum.reduceat(base * (factor | np.uint32(1)) + shift, starts)
                keys[:, t] = mix(keys[:, t] * np.uint64(31) + low)
    ends = np.concatenate(([0], np.cumsum(filled * trees))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch], trees: int, depth: int) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        keys = path_keys(b.column("text"), trees, depth)
        yield pa.RecordBatch.from_arrays(
            [b.column("digest"), b.column("doc_id"), pa.array(np.diff(text_bytes(b.column("text"))[1])), keys],
            names=["digest", "doc_id", "size", "keys"],
        )


def linked(column: pa.Array, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of texts (i < j) whose shingle sets have at least this Jaccard similarity."""
    n = len(column)
    sets, number = shingles(Words(column), SHINGLE)
    doc = np.repeat(np.arange(n), number)
    order = np.lexsort((doc, sets))
    sets, doc = sets[order], doc[order]
    new = np.ones(len(sets), bool)
    new[1:] = (sets[1:] != sets[:-1]) | (doc[1:] != doc[:-1])
    sets, doc = sets[new], doc[new]
    size = np.bincount(doc, minlength=n)
    first = np.ones(len(sets), bool)
    first[1:] = sets[1:] != sets[:-1]
    column_of = np.cumsum(first) - 1
    shared = np.bincount(column_of)[column_of] > 1 if len(sets) else first
    doc, column_of = doc[shared], column_of[shared]
    common = np.zeros((n, n), np.float32)
    if len(doc):
        _, column_of = np.unique(column_of, return_inverse=True)
        width = 4096
        for low in range(0, int(column_of[-1]) + 1, width):
            i, j = np.searchsorted(column_of, (low, low + width))
            part = np.zeros((n, min(width, int(column_of[-1]) + 1 - low)), np.float32)
            part[doc[i:j], column_of[i:j] - low] = 1
            common += part @ part.T
    either = size[:, None] + size[None, :] - common
    a, b = np.nonzero((common > 0) & (common >= similarity * either - 1e-6))
    return a[a < b], b[a < b]


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare each group's texts; one row per text with its links here and its group root."""
    for group in runs(batches, "task"):
        group = group.combine_chunks()
        digests = np.array(group["digest"].to_pylist(), object)
        _, keep = np.unique(digests, return_index=True)  # a row of the table may be repeated
        group, digests = group.take(keep), digests[keep]
        column = group["text"].combine_chunks()
        a, b = linked(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, similarity)
        side = group["side"].to_numpy()
        if group["across"][0].as_py():  # two blocks; each is compared with itself in a task of its own
            other = side[a] != side[b]
            a, b = a[other], b[other]
        n, copies = len(digests), group["copies"].to_numpy()
        links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        some = links > 0
        if some.any():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digests[some], pa.binary()),
                    pa.array(digests[forest(a, b, n)[some]], pa.binary()),
                    pa.array(links[some].astype(np.int64)),
                ],
                names=["digest", "root", "links"],
            )


def _row_key(name: str) -> tuple[Column, Column]:
    """A ``doc_id`` that joins where it is null, too."""
    return F.coalesce(name, F.lit(0)).alias("doc_id"), F.col(name).isNull().alias("no_id")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Classes of equal texts that have copies or near copies.

    Returns ``digest`` (MD5 of the text), ``copies``, ``first_id`` (smallest
    doc_id of the class), ``same_rows`` (rows with that doc_id), ``n_links``
    (other documents at least this similar), and of the whole near-duplicate
    group ``group_id`` (smallest doc_id) and ``group_digest`` (its text).
    """
    depth = prefix_depth(similarity, trees, target_recall)
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest")).filter("text is not null")
    signed = stored(
        texts.mapInArrow(
            lambda it: _signatures(it, trees, depth), "digest binary, doc_id bigint, size bigint, keys array<bigint>"
        ),
        "signatures",
    ).filter(F.size("keys") > 0)
    # Two steps keep a text with very many copies out of any single task.
    classes = stored(
        signed.groupBy("digest", "doc_id")
        .agg(F.count("*").alias("rows"), F.any_value("size").alias("size"), F.any_value("keys").alias("keys"))
        .groupBy("digest")
        .agg(
            F.sum("rows").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "rows"))["rows"].alias("same_rows"),
            F.any_value("size").alias("size"),
            F.any_value("keys").alias("keys"),
        ),
        "classes",
    )
    paths = classes.select("digest", F.explode("keys").alias("path"))
    shared = paths.groupBy("path").agg(F.min("digest").alias("v"), F.count("*").alias("n")).filter("n > 1")
    meets = paths.join(shared, "path").select(F.col("digest").alias("u"), "v").filter("u != v").distinct()
    meets = stored(meets, "candidates")
    ends = meets.select(F.col("u").alias("id")).union(meets.select(F.col("v").alias("id")))
    candidates = connected_components(ends, meets).withColumnRenamed("id", "digest")
    candidates = stored(candidates.join(classes.drop("keys"), "digest"), "groups")

    blocks = candidates.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)).alias("blocks")
    )
    dealt = (
        candidates.join(blocks, "component")
        .withColumn("side", F.pmod(F.xxhash64("digest"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(
            *_row_key("first_id"),
            "digest",
            F.xxhash64("component", F.least("side", "other"), F.greatest("side", "other")).alias("task"),
            "copies",
            "side",
            (F.col("side") != F.col("other")).alias("across"),
        )
    )
    dealt = stored(dealt, "tasks")
    row = F.xxhash64("doc_id", "no_id", "digest")
    wanted = sieve(dealt.select(row.alias("row")), "row")
    # Only texts to compare are shuffled. Of the rows without an id, one of each text is enough.
    fetched = texts.select(*_row_key("doc_id"), "digest", "text").filter(wanted(row))
    fetched = fetched.filter("not no_id").unionByName(fetched.filter("no_id").dropDuplicates(["digest"]))
    tasks = fetched.hint("merge").join(dealt, ["doc_id", "no_id", "digest"])
    links = stored(
        tasks.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(lambda it: _verify(it, similarity), "digest binary, root binary, links bigint"),
        "links",
    )
    roots = connected_components(
        links.select(F.col("digest").alias("id")),
        links.select(F.col("digest").alias("u"), F.col("root").alias("v")),
    ).withColumnRenamed("id", "digest")
    linked_classes = (
        links.groupBy("digest").agg(F.sum("links").alias("links")).join(roots, "digest")
    )
    every = (
        classes.drop("keys")
        .join(linked_classes, "digest", "left")
        .filter("copies > 1 or links is not null")
        .withColumn("component", F.coalesce("component", "digest"))
    )
    first = every.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "digest")).alias("first")
    )
    return every.join(first, "component").select(
        "digest",
        "copies",
        "first_id",
        "same_rows",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("first.first_id").alias("group_id"),
        F.col("first.digest").alias("group_digest"),
    )


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row per document: its group and the number of other documents it links with.

    ``group_id`` is the smallest doc_id reachable by links, its own for a
    document that links with nothing.
    """
    classes = near_duplicate_classes(docs, **options).select("digest", "n_links", "group_id")
    return (
        docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
        .join(stored(classes, "classes"), "digest", "left")
        .select(
            "doc_id",
            F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
            F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        )
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    classes = stored(near_duplicate_classes(docs, **options), "classes").select(
        "digest", "first_id", "same_rows", (F.col("digest") == F.col("group_digest")).alias("stays")
    )
    grouped = sieve(classes.select(F.xxhash64("digest").alias("key")), "key")
    # Columns of ``docs`` may have any name, so they travel in one.
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5("text")).alias("digest"))
    rows = rows.withColumn("grouped", grouped(F.xxhash64("digest")))
    some = rows.filter("grouped").hint("merge")
    own = F.col("stays") & F.col("row.doc_id").eqNullSafe(F.col("first_id"))
    kept = rows.filter("not grouped").select("row").unionByName(
        some.join(classes, "digest", "left").filter(F.col("stays").isNull() | (own & (F.col("same_rows") == 1))).select("row")
    )
    repeated = classes.filter("stays and same_rows > 1")
    if not repeated.isEmpty():
        kept = kept.unionByName(some.join(repeated, "digest").filter(own).dropDuplicates(["digest"]).select("row"))
    return kept.select("row.*")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group and number of links of every document in ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
