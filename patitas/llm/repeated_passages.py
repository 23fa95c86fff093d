"""Removal of passages that repeat across or within documents, by seed and extend.

A passage counts as repeated where ``WINDOW`` consecutive words also start
earlier: in a document with a smaller doc_id, or earlier in the same one.

Seeds are winnowed anchors: of the short word n-grams inside a window the one
with the least hash. Equal windows have equal anchors, so only documents that
share an anchor need to meet. A *run* is the stretch of windows around one
anchor, which is the anchor extended both ways as far as its windows reach.

1. Runs are grouped by anchor. Where all runs of an anchor have equal words, all
   but the first are repeats as a whole.
2. Where they differ, their windows are compared one by one by hash.
3. Overlapping repeated windows merge into maximal repeats, whose words go.

Step 1 leaves few windows for step 2, and both pre-aggregate, so a passage that
a large share of all documents holds stays spread over all tasks.

Edge cases: a null text has no words; a null ``doc_id`` comes after all others;
different texts of one doc_id, or without any, are told apart by their hash, whose
order decides which of them comes first;
a row that is repeated with its doc_id keeps the same words in each copy; texts
shorter than a window stay whole. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.store import stored
from patitas.llm.words import Words, gram_hashes, gram_starts, mix, slices

WINDOW = 20
ANCHOR = 6
_LAST = (1 << 63) - 1


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchored_runs(words: Words, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: document, first word, number of windows, hashes."""
    starts = gram_starts(words, window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return {"doc": none, "start": none, "size": none, "anchor": none, "whole": none, "again": none > 0}
    hashes = words.hashes()
    least = sliding_min(gram_hashes(hashes, anchor), window - anchor + 1)[starts]
    doc = words.documents()[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    size = np.diff(np.append(at, len(starts)))
    each = gram_hashes(hashes, window)[starts]
    position = np.arange(len(starts)) - np.repeat(at, size)
    whole = np.add.reduceat(mix(each + position.astype(np.uint64)), at)
    first = starts[at] - words.first[doc[at]]
    # A text of short period repeats windows within one run.
    again = size > window - anchor + 1
    run = np.repeat(np.arange(len(at)), size)
    for step in range(1, window - anchor + 1):
        same = np.flatnonzero(each[step:] == each[:-step])
        again[run[same[run[same] == run[same + step]]]] = True
    return {
        "doc": doc[at],
        "start": first,
        "size": size,
        "anchor": mix(least[at]).view(np.int64),
        "whole": whole.view(np.int64),
        "again": again,
    }


def _runs(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        r = anchored_runs(Words(b.column("text")), window, anchor)
        doc = pa.array(r["doc"])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(r["anchor"]),
                pa.array(r["whole"]),
                b.column("id").take(doc),
                b.column("mark").take(doc),
                pa.array(r["start"].astype(np.int32)),
                pa.array(r["size"].astype(np.int32)),
                pa.array(r["again"]),
            ],
            names=["anchor", "whole", "id", "mark", "start", "size", "again"],
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, which halves what the joins by document shuffle."""
    codec = pa.Codec("zstd", 1)
    for b in slices(batches):
        texts = [(x or "").encode() for x in b.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("id"), b.column("mark")]
            + [pa.array([codec.compress(x, asbytes=True) for x in texts], pa.binary()), pa.array([len(x) for x in texts])],
            names=["doc_id", "id", "mark", "packed", "size"],
        )


def _unpacked(batches: Iterator[pa.RecordBatch], limit: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Slices of packed documents with their words."""
    codec = pa.Codec("zstd", 1)
    for b in batches:
        at = np.concatenate(([0], np.cumsum(b.column("size").to_numpy())))
        i = 0
        while i < b.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
            part = b.slice(i, j - i)
            texts = [
                codec.decompress(x, n, asbytes=True) if n else b""
                for x, n in zip(part.column("packed").to_pylist(), part.column("size").to_pylist())
            ]
            yield part, Words(pa.array(texts, pa.binary()).cast(pa.string()))
            i = j


def _ranges(column: pa.Array, fields: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """Row number and fields of every element of a list-of-structs column."""
    column = column.filter(pa.array(np.ones(len(column), bool)))  # drops any slice offset
    sizes = np.diff(column.offsets.to_numpy()) * column.is_valid().to_numpy(zero_copy_only=False)
    items = column.flatten()
    return np.repeat(np.arange(len(column)), sizes), *(items.field(f).to_numpy(zero_copy_only=False) for f in fields)


def _expand(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the ranges."""
    return np.arange(size.sum()) + np.repeat(start - np.concatenate(([0], np.cumsum(size)[:-1])), size)


def _open_windows(words: Words, part: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and hash of each window of the runs that are still open."""
    doc, start, size = _ranges(part.column("open"), ("start", "size"))
    each = _expand(start.astype(np.int64), size.astype(np.int64)) if len(doc) else np.zeros(0, np.int64)
    doc = np.repeat(doc, size)
    hashes = gram_hashes(words.hashes(), window)[words.first[doc] + each] if len(doc) else np.zeros(0, np.uint64)
    return doc, each, hashes.view(np.int64)


def _emit_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part, words in _unpacked(batches):
        doc, start, hashes = _open_windows(words, part, window)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes), *(part.column(c).take(pa.array(doc)) for c in ("id", "mark")), pa.array(start.astype(np.int32))],
            names=["window", "id", "mark", "start"],
        )


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by single spaces."""
    doc = words.documents()[keep]
    start, size = words.start[keep], (words.end - words.start)[keep]
    n = len(words.first) - 1
    if not len(doc):
        return pa.array([""] * n, pa.string())
    gap = np.zeros(len(doc), np.int64)
    gap[:-1] = doc[1:] == doc[:-1]
    out = words.data[np.minimum(_expand(start, size + gap), len(words.data) - 1)]
    ends = np.cumsum(size + gap)
    out[ends[gap > 0] - 1] = 32
    offsets = np.concatenate(([0], ends))[np.searchsorted(doc, np.arange(n + 1))].astype(np.int32)
    return pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(out))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Drop the words of repeated windows."""
    for part, words in _unpacked(batches):
        doc, start, size = _ranges(part.column("gone"), ("start", "size"))
        open_doc, open_start, hashes = _open_windows(words, part, window)
        own = np.zeros(len(open_doc), bool)
        if len(open_doc):
            kept_doc, kept_start, kept_hash = _ranges(part.column("firsts"), ("start", "window"))
            if len(kept_doc):
                key = np.stack([open_doc, open_start, hashes], 1)
                kept = np.stack([kept_doc, kept_start, kept_hash], 1).astype(np.int64)
                _, code = np.unique(np.concatenate([key, kept]), axis=0, return_inverse=True)
                own = np.isin(code[: len(key)], code[len(key) :])
        # +1 where a repeated stretch starts, -1 behind its last word.
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, words.first[doc] + start, 1)
        np.add.at(depth, words.first[doc] + start + size + window - 1, -1)
        at = words.first[open_doc[~own]] + open_start[~own]
        np.add.at(depth, at, 1)
        np.add.at(depth, at + window, -1)
        keep = np.cumsum(depth[:-1]) == 0
        total = words.counts
        kept_number = np.bincount(words.documents()[keep], minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), joined_words(words, keep), pa.array(total), pa.array(total - kept_number)],
            names=["doc_id", "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` (kept words joined by one space), ``n_words``, ``n_removed``."""
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(_LAST)).alias("id"),
        F.xxhash64("text").alias("mark"),  # tells texts of one doc_id apart
        "text",
    )
    runs = texts.mapInArrow(
        lambda it: _runs(it, window, anchor),
        "anchor bigint, whole bigint, id bigint, mark bigint, start int, size int, again boolean",
    )
    shared = (
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.min("whole").alias("low"),
            F.max("whole").alias("high"),
            F.max("again").alias("again"),
            F.min(F.struct("id", "mark", "start")).alias("first"),
        )
        .filter((F.col("n") > 1) | F.col("again"))
        .select("anchor", "first", ((F.col("low") == F.col("high")) & ~F.col("again")).alias("same"))
    )
    run = F.struct("start", "size")
    marked = (
        runs.drop("whole", "again")
        .hint("merge")
        .join(shared, "anchor")
        .filter(~F.col("same") | (F.struct("id", "mark", "start") > F.col("first")))
        .groupBy("id", "mark")
        .agg(
            F.collect_set(F.when(F.col("same"), run)).alias("gone"),
            F.collect_set(F.when(~F.col("same"), run)).alias("open"),
        )
    )
    marked = stored(marked, "repeats")
    packed = texts.mapInArrow(_pack, "doc_id bigint, id bigint, mark bigint, packed binary, size bigint")
    firsts = (
        packed.hint("merge")
        .join(marked.filter(F.size("open") > 0), ["id", "mark"])
        .select("id", "mark", "packed", "size", "open")
        .mapInArrow(lambda it: _emit_windows(it, window), "window bigint, id bigint, mark bigint, start int")
        .groupBy("window")
        .agg(F.min(F.struct("id", "mark", "start")).alias("first"))
        .groupBy("first.id", "first.mark")
        .agg(F.collect_list(F.struct(F.col("first.start").alias("start"), "window")).alias("firsts"))
    )
    marked = stored(marked.join(firsts, ["id", "mark"], "left"), "repeats-decided")
    return (
        packed.hint("merge")
        .join(marked, ["id", "mark"], "left")
        .select("doc_id", "packed", "size", "gone", "open", "firsts")
        .mapInArrow(lambda it: _cut(it, window), "doc_id bigint, text string, n_words bigint, n_removed bigint")
    )


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document, those removed as repeats, and a digest of the text that stays."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
