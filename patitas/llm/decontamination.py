"""Finds benchmark items inside training texts, edited and paraphrased copies included.

1. The n-grams of ``SEED`` words of an item are counted in the documents, where one more
   word may stand within each. Its rarest are its seeds: so many that every copy which
   reaches the score keeps one at least, whatever words were changed, left out or added.
   Items too short for that guarantee are sought by their word pairs.
2. Seeds join passages of documents to items. A pair goes on if it shares a rare seed, or
   as many n-grams as such a copy keeps; common phrases alone don't make a pair.
3. Smith-Waterman local alignment over words scores each pair; a pair counts as
   contaminated from ``SCORE`` of the item's best possible score.

Words are compared in lower case and without punctuation; in scripts written
without spaces, each character is a word. The pass over the documents looks n-grams
up in a Bloom filter of fixed size, so only real matches, and few others, leave the
tasks.

Edge cases: null and empty texts match nothing; a single word matches only an item that
has no other, whatever the score; repeated items and documents are
reported once per distinct pair of ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patitas.llm.store import stored
from patitas.llm.words import LOWER, PUNCTUATION, Words, gram_hashes, gram_starts, slices, text_bytes

SEED = 3
SCORE = 0.5
#: Bits of the Bloom filter: 2 MB in every task, whatever the benchmark's size.
BITS = 1 << 24
#: A seed in so many passages at most is rare.
RARE = 1000
#: Thai, Lao, Myanmar, Khmer, kana and Han characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Words and their hashes; each character of a script without spaces is a word."""
    if (text_bytes(column)[0] >= 0xE0).any():
        column = pa.array([_UNSPACED.sub(r" \g<0> ", t) if t else t for t in column.to_pylist()], pa.string())
    words = Words(column, PUNCTUATION)
    return words, words.hashes(LOWER[words.data])


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def _grams(words: Words, hashes: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and size of all n-grams of these sizes, by first word."""
    at = [gram_starts(words, n) for n in sizes]
    grams = [gram_hashes(hashes, n)[i] for n, i in zip(sizes, at)]
    size = np.repeat(sizes, [len(i) for i in at])
    at = np.concatenate(at)
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate(grams)[order], size[order]


def _with_added(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of all n-grams of ``SEED`` words with one more word somewhere within."""
    at = gram_starts(words, SEED + 1)
    found = []
    for added in range(1, SEED):
        kept = [hashes[at + j] for j in range(SEED + 1) if j != added]
        found.append(gram_hashes(np.stack(kept, 1).ravel(), SEED)[::SEED])
    return np.tile(at, SEED - 1), np.concatenate(found)


def gram_rule(n_words: np.ndarray, score: float) -> tuple[np.ndarray, np.ndarray]:
    """Size of the n-grams that items of ``n_words`` words are sought by, and how many of them a copy with ``score`` may lack.

    A changed or missing word costs a copy two points and ``SEED`` n-grams at most. An added
    word, or one cut off at an end, costs one point and one n-gram.
    """
    points = np.floor((1 - score) * n_words + 1e-9).astype(np.int64)
    lost = points * SEED // 2
    long = n_words - SEED + 1 > lost
    pairs = np.clip(points, 0, np.maximum(n_words - 2, 0))
    return np.where(long, SEED, np.minimum(n_words, 2)), np.where(long, lost, pairs)


def _items(batches: Iterator[pa.RecordBatch], score: float) -> Iterator[pa.RecordBatch]:
    """Word codes and n-grams of every item."""
    for b in slices(batches):
        words, hashes = _words(b.column("text"))
        at, grams, size = _grams(words, hashes, range(1, SEED + 1))
        wanted, lost = gram_rule(words.counts, score)
        own = size == wanted[np.searchsorted(words.first, at, side="right") - 1]
        at, grams = at[own], grams[own]
        first = np.searchsorted(at, words.first)
        yield pa.RecordBatch.from_arrays(
            [
                b.column("item_id"),
                _lists(hashes.astype(np.uint32).view(np.int32), words.first),
                _lists(grams.view(np.int64), first),
                pa.array(wanted),
                pa.array(lost),
            ],
            names=["item_id", "words", "grams", "size", "lost"],
        )


def _bits(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return gram & np.uint64(BITS - 1), (gram >> np.uint64(32)) & np.uint64(BITS - 1)


def bloom_filter(grams: DataFrame) -> bytes:
    """Packed bits set by column ``gram``; at most ``BITS`` positions reach the driver."""
    halves = F.array(F.col("gram").bitwiseAND(BITS - 1), F.shiftrightunsigned("gram", 32).bitwiseAND(BITS - 1))
    on = np.zeros(BITS, bool)
    on[grams.select(F.explode(halves.cast("array<int>")).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    return np.packbits(on, bitorder="little").tobytes()


def _hits(words: Words, hashes: np.ndarray, bits: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the documents' n-grams that may be in the filter."""
    at, grams, _ = _grams(words, hashes, sizes)
    if SEED in sizes:
        more, wider = _with_added(words, hashes)
        at, grams = np.concatenate((at, more)), np.concatenate((grams, wider))
        order = np.argsort(at, kind="stable")
        at, grams = at[order], grams[order]
    both = np.ones(len(grams), bool)
    for part in _bits(grams):
        both &= (bits[part >> np.uint64(3)] >> (part & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return at[both], grams[both]


def _passages(batches: Iterator[pa.RecordBatch], packed: bytes, sizes: Sequence[int], reach: int) -> Iterator[pa.RecordBatch]:
    """Stretches of ``reach`` words around n-grams of items, overlapping ones merged, with these and their first words."""
    bits = np.frombuffer(packed, np.uint8)
    for b in slices(batches):
        words, hashes = _words(b.column("text"))
        at, grams = _hits(words, hashes, bits, sizes)
        if not len(at):
            continue
        doc = np.searchsorted(words.first, at, side="right") - 1
        low = np.maximum(at - reach, words.first[doc])
        high = np.minimum(at + reach, words.first[doc + 1])
        new = np.ones(len(at), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (low[1:] > high[:-1])
        first = np.flatnonzero(new)
        place = low[first] - words.first[doc[first]]
        low, high = low[first], high[np.append(first[1:], len(at)) - 1]
        size = high - low
        ends = np.concatenate(([0], np.cumsum(size)))
        codes = hashes[np.arange(ends[-1]) + np.repeat(low - ends[:-1], size)].astype(np.uint32).view(np.int32)
        rows = pa.array(doc[first])
        yield pa.RecordBatch.from_arrays(
            [
                b.column("doc_id").take(rows),
                b.column("digest").take(rows),
                pa.array(place),
                _lists(codes, ends),
                _lists(grams.view(np.int64), np.append(first, len(at))),
                _lists((at - np.repeat(low, np.diff(np.append(first, len(at))))).astype(np.int32), np.append(first, len(at))),
            ],
            names=["doc_id", "digest", "place", "passage", "grams", "at"],
        )


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each pair: 1 for an equal word, -1 for a changed, added or missing one."""
    rows, width = len(items), max(map(len, passages))
    text = np.full((rows, width), -1, np.int64)
    item = np.full((rows, max(map(len, items))), -2, np.int64)
    for r in range(rows):
        text[r, : len(passages[r])] = passages[r].view(np.uint32)
        item[r, : len(items[r])] = items[r].view(np.uint32)
    slope = np.arange(width + 1, dtype=np.int32)
    score = np.zeros((rows, width + 1), np.int32)
    best = np.zeros(rows, np.int32)
    for i in range(item.shape[1]):
        new = np.zeros_like(score)
        step = np.where(text == item[:, i : i + 1], 1, -1).astype(np.int32)
        np.maximum(score[:, :-1] + step, score[:, 1:] - 1, out=new[:, 1:])
        np.maximum(new, 0, out=new)
        # Added words: each cell may continue any earlier one of its row.
        score = np.maximum.accumulate(new + slope, axis=1) - slope
        np.maximum(best, score.max(1), out=best)
    return best


def _score(batches: Iterator[pa.RecordBatch], cells: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    for b in batches:
        items = [np.asarray(x.values) for x in b.column("words")]
        passages = [np.asarray(x.values) for x in b.column("passage")]
        size = np.array([len(x) for x in passages], np.int64)
        order, best = np.argsort(size, kind="stable"), np.zeros(len(size))
        i = 0
        while i < len(order):
            j = i + 1
            while j < len(order) and (j + 1 - i) * size[order[j]] <= cells:
                j += 1
            part = order[i:j]
            best[part] = align([items[k] for k in part], [passages[k] for k in part])
            i = j
        best /= np.array([len(x) for x in items])
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("digest"), b.column("item_id"), pa.array(best)],
            names=["doc_id", "digest", "item_id", "score"],
        )


def contaminated(docs: DataFrame, benchmark: DataFrame, score: float = SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: ``doc_id``, ``digest`` of the text, ``item_id``, ``score``."""
    items = stored(
        benchmark.select("item_id", "text").mapInArrow(
            lambda it: _items(it, score), "item_id bigint, words array<int>, grams array<bigint>, size bigint, lost bigint"
        ),
        "items",
    )
    # Equal items have equal n-grams, so seeds go by the words and not by the id.
    grams = stored(items.select("words", "lost", F.explode("grams").alias("gram")).distinct(), "grams")
    sizes = [r.n for r in items.select(F.col("size").alias("n")).filter("n > 0").distinct().collect()]
    reach = 2 * (items.agg(F.max(F.size("words"))).first()[0] or 0)
    packed = bloom_filter(grams)
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest"))
    passages = stored(
        texts.mapInArrow(
            lambda it: _passages(it, packed, sizes or [SEED], reach),
            "doc_id bigint, digest binary, place bigint, passage array<int>, grams array<bigint>, at array<int>",
        ),
        "passages",
    )
    found = passages.select("digest", "place", F.explode(F.array_distinct("grams")).alias("gram"))
    rank = F.row_number().over(Window.partitionBy("words").orderBy(F.coalesce("passages", F.lit(0)), "gram"))
    seeds = stored(
        grams.join(found.groupBy("gram").agg(F.count("*").alias("passages")), "gram")
        .withColumn("rank", rank).filter(F.col("rank") <= F.col("lost") + 1),
        "seeds",
    )
    pairs = found.join(seeds, "gram").groupBy("digest", "place", "words").agg(F.min("passages").alias("rarest"))
    shared = F.size(F.array_intersect("grams", "item_grams"))
    ends = F.transform(F.filter(F.arrays_zip("grams", "at"), lambda g: F.array_contains("item_grams", g["grams"])), lambda g: g["at"])
    # Only what an item can reach from its own n-grams is aligned with it.
    width = 2 * F.size("words")
    low = F.greatest(F.array_min("ends") - width, F.lit(0))
    matches = (
        passages.join(pairs, ["digest", "place"])
        .join(items.select("item_id", "words", "lost", F.col("grams").alias("item_grams")).distinct(), "words")
        .filter((F.col("rarest") <= RARE) | (shared >= F.size(F.array_distinct("item_grams")) - F.col("lost")))
        .withColumn("ends", ends)
        .select("doc_id", "digest", F.slice("passage", low + 1, F.array_max("ends") + width - low).alias("passage"), "item_id", "words")
    )
    return (
        matches.mapInArrow(_score, "doc_id bigint, digest binary, item_id bigint, score double")
        .filter(F.col("score") >= score)
        .groupBy("doc_id", "digest", "item_id").agg(F.max("score").alias("score"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, score: float = SCORE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = stored(contaminated(docs, benchmark, score).select("digest").distinct(), "contaminated")
    # Columns of ``docs`` may have any name, so they travel in one.
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5("text")).alias("digest"))
    return rows.join(found, "digest", "left_anti").select("row.*")


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``, with the item and the alignment score."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    return contaminated(read("documents"), read("benchmark")).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
