"""Mixes sources to target weights in fixed-length blocks.

Every source's words, document after document, are packed into blocks. A
source's target says how many words the mix takes from it; its whole blocks are
dealt to output shards by multinomial draws, conditioned on each source's total
so that totals are met. Slot ``i`` of a source maps to a block by a pseudorandom
permutation of the block numbers, a new one for each pass over the source, so no
document is taken more than one time oftener than another of its source. Slots
and blocks join by block number.

The list of sources, with one total each, is the mix's configuration and is the
only thing the driver sees.

Edge cases: null and empty texts have no words and fill no block; a null source
is a source of its own, the last; repeated rows count each; the documents of a
source are packed in an order set by their ids and texts, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patitas.llm.store import stored
from patitas.llm.words import Words, slices

WEIGHTS = (5, 2, 1)
BLOCK = 256
SHARDS = 64
REPEATS = 3
#: A source's documents are numbered side by side in parts of about this many.
PART = 1024


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: float = REPEATS) -> np.ndarray:
    """Words to take per source: the total shared by weight, none above ``repeats`` times its size."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    out, full = np.zeros(len(size)), size == 0
    rest = size.sum()
    while rest > 0 and not full.all():
        share = rest * weight / weight[~full].sum()
        over = ~full & (share > repeats * size)
        if not over.any():
            out[~full] = share[~full]
            break
        out[over] = repeats * size[over]
        full |= over
        rest = size.sum() - out[full].sum()
    return out


def permuted(index: np.ndarray, key: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0 .. size-1, chosen by ``key``, at each ``index`` (Feistel, cycle walking)."""
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2).astype(float) + 1) / 2)).astype(np.uint64), np.uint64(1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        k, h, m, x = key[todo].astype(np.uint64), half[todo], mask[todo], out[todo]
        left, right = x >> h, x & m
        for step in range(4):
            f = (right + k) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo[todo] = out[todo] >= size[todo].astype(np.uint64)
    return out.astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        size = pa.array(Words(b.column("text")).counts)
        yield pa.RecordBatch.from_arrays([*b.columns[:-1], size], names=[*b.schema.names[:-1], "size"])


class Mix:
    """The plan of a mix: ``sources`` (number, source, source_size, target), and slots and documents by block."""

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[float] = WEIGHTS,
        block: int = BLOCK,
        shards: int = SHARDS,
        repeats: float = REPEATS,
        seed: int = 1,
    ):
        self.spark, self.block, self.shards, self.seed = docs.sparkSession, block, shards, seed
        part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 + docs.count() // PART))
        self.texts = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), "text").withColumn("part", part)
        # The size of each text in words; texts themselves stay where they are.
        self.docs = self.texts.select("doc_id", "source", "text_hash", "part", "text").mapInArrow(
            _counted, "doc_id bigint, source string, text_hash bigint, part bigint, size bigint"
        )
        self.parts = stored(self.docs.groupBy("source", "part").agg(F.sum("size").alias("words")), "parts")
        rows = self.parts.groupBy("source").agg(F.sum("words").alias("n")).collect()
        rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))  # by code point, null last
        size = np.array([r["n"] for r in rows], np.int64)
        self.sources = pd.DataFrame({"number": np.arange(len(rows)), "source": [r["source"] for r in rows]})
        self.sources["source_size"] = size
        self.sources["target"] = targets(size, [weights[i % len(weights)] for i in range(len(rows))], repeats)

    def facts(self) -> DataFrame:
        """The sources with their numbers, small enough for every task."""
        rows = [(int(r.number), r.source, int(r.source_size), float(r.target)) for r in self.sources.itertuples()]
        return F.broadcast(self.spark.createDataFrame(rows, "number int, _source string, source_size bigint, target double"))

    def known(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the facts of their ``source`` in its place."""
        return rows.join(self.facts(), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")

    def bases(self) -> DataFrame:
        """``base`` of each part: the number of its source's words before it."""
        before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return self.known(self.parts).select("number", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))

    def placed(self) -> DataFrame:
        """Documents with their source's ``number`` and ``start``, the number of words before them in it."""
        inside = Window.partitionBy("number", "part").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
        start = F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))
        docs = self.known(self.docs).hint("merge").join(self.bases(), ["number", "part"])
        return docs.withColumn("start", start).drop("part", "base")

    def in_order(self) -> DataFrame:
        """Each part in one task: a row with its ``base``, then its texts in order."""
        texts = self.known(self.texts).select("number", "part", F.lit(None).cast("bigint").alias("base"), "doc_id", "text_hash", "text")
        rows = texts.unionByName(self.bases(), allowMissingColumns=True)
        # An explicit repartition, since the planner may split a large part of a join.
        return rows.repartition("number", "part").sortWithinPartitions(
            "number", "part", F.col("base").asc_nulls_last(), "doc_id", "text_hash"
        )

    def slots(self) -> DataFrame:
        """One row per slot: ``shard``, ``slot``, source ``number``, ``block`` and how many of its ``words`` to take."""
        block, seed = self.block, self.seed
        size, target = self.sources["source_size"].to_numpy(), self.sources["target"].to_numpy()
        blocks = -(-size // block)
        passes = (target // np.maximum(size, 1)).astype(np.int64)
        rest = np.rint(target - passes * size).astype(np.int64)
        left = passes * blocks - (-rest // block)
        start, rows, rng = np.zeros(len(left), np.int64), [], np.random.default_rng(seed)
        for shard in range(self.shards):
            n = int(left.sum()) // (self.shards - shard)
            drawn = left if shard == self.shards - 1 or not n else np.minimum(rng.multinomial(n, left / left.sum()), left)
            rows += [(shard, i, int(a), int(k)) for i, (a, k) in enumerate(zip(start, drawn)) if k]
            start, left = start + drawn, left - drawn

        def mapped(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                n, index = f["number"].to_numpy(), f["index"].to_numpy()
                turn, at = index // blocks[n], index % blocks[n]
                # The short last block ends each pass, so what a pass has taken before a slot is known.
                full = np.maximum(blocks[n] - 1, 1)
                number = np.where(at < blocks[n] - 1, permuted(np.minimum(at, full - 1), turn * 1_000_003 + n * 7919 + seed, full), at)
                due = np.where(turn < passes[n], size[n], rest[n]) - at * block
                yield pd.DataFrame(
                    {"shard": f["shard"], "slot": f["index"] - f["first"], "number": n, "block": number, "words": np.minimum(due, block)}
                )

        step = 1 << 16
        counts = self.spark.createDataFrame(rows, "shard int, number int, first bigint, n bigint")
        low = F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(step).cast("bigint"))
        return (
            counts.withColumn("low", F.explode(low))
            .repartition("shard", "number", "low")
            .withColumn("at", F.explode(F.sequence("low", F.least(F.col("low") + step, "n") - 1)))
            .select("shard", "number", "first", (F.col("first") + F.col("at")).alias("index"))
            .mapInPandas(mapped, "shard int, slot bigint, number int, block bigint, words bigint")
        )


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, beside its source's size and target."""
    mix = Mix(docs.select("doc_id", "source", "text"), **options)
    placed = stored(mix.placed(), "placed")
    columns = ["doc_id", "size", "source_size", "target"]
    ends = F.col("start") + F.col("size")
    pieces = (
        placed.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / mix.block), F.floor((ends - 1) / mix.block))))
        .withColumn("low", F.greatest(F.col("start") - F.col("block") * mix.block, F.lit(0)))
        .withColumn("high", F.least(ends - F.col("block") * mix.block, F.lit(mix.block)))
    )
    words = F.greatest(F.least("high", F.coalesce("words", F.lit(0))) - F.col("low"), F.lit(0))
    taken = (
        # Slots grow with the documents, which the planner can't see.
        pieces.hint("merge").join(mix.slots(), ["number", "block"], "left")
        .groupBy("number", "start", *columns)
        .agg(F.coalesce(F.sum(words), F.lit(0)).alias("taken"))
    )
    empty = placed.filter("size = 0").withColumn("taken", F.lit(0).cast("bigint"))
    return taken.select(*columns, "taken").union(empty.select(*columns, "taken"))


def _pieces(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Cut each text at its source's block borders; rows come as in ``Mix.in_order``."""
    done = 0
    for b in slices(batches):
        words = Words(b.column("text"))
        size, base = words.counts, b.column("base")
        new = base.is_valid().to_numpy(zero_copy_only=False)
        # A text starts after the base of its part and the texts since.
        gone = np.where(new, base.fill_null(0).to_numpy(), size)
        before = done + np.concatenate(([0], np.cumsum(gone)[:-1]))
        start = before - np.maximum.accumulate(np.where(new, before, 0))
        done = int(start[-1] + gone[-1])
        own = np.flatnonzero(size)
        first, end = start[own] // block, (start[own] + size[own] - 1) // block
        number = end - first + 1
        doc = np.repeat(own, number)
        part = np.arange(len(doc)) + np.repeat(first - np.concatenate(([0], np.cumsum(number)[:-1])), number)
        low = np.maximum(part * block, start[doc])
        high = np.minimum((part + 1) * block, start[doc] + size[doc])
        word = words.first[doc] - start[doc]
        begin, stop = words.start[word + low], words.end[word + high - 1]
        raw = words.data.tobytes()
        rows = pa.array(doc)
        yield pa.RecordBatch.from_arrays(
            [
                b.column("number").take(rows),
                pa.array(part),
                pa.array(low - part * block),
                b.column("doc_id").take(rows),
                pa.array([raw[i:j] for i, j in zip(begin.tolist(), stop.tolist())], pa.binary()).cast(pa.string()),
            ],
            names=["number", "block", "at", "doc_id", "text"],
        )


def mixed_blocks(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text`` of every block taken.

    Texts move twice: to the documents of their part, and as pieces to their block.
    """
    mix = Mix(docs.select("doc_id", "source", "text"), **options)
    block = mix.block
    piece = "number int, block bigint, at bigint, doc_id bigint, text string"
    blocks = (
        mix.in_order().select("number", "base", "doc_id", "text")
        .mapInArrow(lambda it: _pieces(it, block), piece)
        .groupBy("number", "block")
        .agg(F.sort_array(F.collect_list(F.struct("at", "doc_id", "text"))).alias("pieces"))  # at most a block of words
    )
    text = F.array_join("pieces.text", "\n")
    # A pass that ends inside a block takes only its first words.
    shortened = F.array_join(F.slice(F.split(text, r"[\x20\x09-\x0D]+"), F.lit(1), F.col("words").cast("int")), " ")
    return (
        blocks.hint("merge").join(mix.slots(), ["number", "block"])
        .join(mix.facts().withColumnRenamed("_source", "source"), "number")
        .withColumn("pieces", F.filter("pieces", lambda p: p["at"] < F.col("words")))
        .withColumn("text", F.when(F.col("words") < block, shortened).otherwise(text))
        .select("shard", "slot", "source", "words", F.array_distinct("pieces.doc_id").alias("doc_ids"), "text")
    )


def mixing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix of all ``documents`` takes of each."""
    return taken_words(spark.read.parquet(f"{tables}/documents.parquet"))
