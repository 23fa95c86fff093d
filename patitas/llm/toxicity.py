"""Toxic documents by a convolutional text classifier.

Words and word stems are hashed into small embedding tables. Filters one to
three words wide slide over the whole text, the strongest response of each is
kept (max pooling), and a logistic layer turns them into a score.

It learns from every labelled document. Spark deals them into shards of bounded size; each
task trains the network on one, all from the same start, and the parameters are averaged.
What a shard says about a word counts by the number of its texts that hold the word, so
rare words keep what they taught.

The score is calibrated on all of these documents too, so that ``CUT`` separates the classes
best: each half of the shards also makes a network of its own, and judges the documents of the
other half, which it hasn't seen. A second set of cuts, one per language, is calibrated likewise;
the language never enters a score.

``score_toxicity`` leaves the labels of a fixed third of the documents out, so that its quality
can be measured there; ``drop_toxic`` learns from them as well.

Edge cases: null and empty texts get the score of a text without any signal; a
document without labels is scored like any other; repeated or conflicting labels
of a doc_id count as toxic if any says so; without labels of both classes every
score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.folds import held_out
from patitas.llm.words import LOWER, PUNCTUATION, Words, mix, slices

CUT = 0.7
#: Bytes of text in a shard, about.
SHARD = 32 << 20
#: Steps of a logit that the cuts tell apart, and of a parameter when shards are added up.
LEVELS = 256
UNIT = 1 << 20
BUCKETS = 1 << 17
TABLES = 4  # two for words, two for stems, so that chance collisions rarely meet
DIMS = 3
STEM = 5
WIDTHS = (1, 2, 3)
FILTERS = 6
_PARTS = [f"part_{i}" for i in range(DIMS)]


def buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word, and the number of words of each text."""
    words = Words(column, PUNCTUATION)
    lower = LOWER[words.data]
    whole = words.hashes(lower)
    words.end = np.minimum(words.end, words.start + STEM)
    stem = mix(words.hashes(lower) + np.uint64(1))
    keys = [whole, whole >> np.uint64(32), stem, stem >> np.uint64(32)]
    rows = [(k & np.uint64(BUCKETS - 1)).astype(np.int32) + i * BUCKETS for i, k in enumerate(keys)]
    return np.stack(rows, 1) if len(whole) else np.zeros((0, TABLES), np.int32), words.counts


@dataclass
class TextCNN:
    """Hashed embeddings, filters of several widths, max pooling and a logistic layer."""

    table: np.ndarray = field(default_factory=lambda: np.zeros((TABLES * BUCKETS, DIMS), np.float32))
    filters: list[np.ndarray] = field(default_factory=list)
    shift: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    out: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def responses(self, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter responses at every word, with room behind each text for the widest filter."""
        room = WIDTHS[-1] - 1
        first = np.concatenate(([0], np.cumsum(counts + room)))
        place = np.arange(len(rows)) + np.repeat(np.arange(len(counts)) * room, counts)
        x = np.zeros((first[-1] + room, TABLES * DIMS), np.float32)
        x[place] = self.table[rows].reshape(len(rows), -1)
        size = int(first[-1])
        parts = [sum(x[j : j + size] @ w[j] for j in range(len(w))) for w in self.filters]
        return np.concatenate(parts, 1) + self.shift, first, x

    def logits(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(counts), len(self.out)), np.float32)
        if len(rows):
            response, first, _ = self.responses(rows, counts)
            # Places behind a text's end hold no word; they count as silent.
            pooled = np.maximum(np.maximum.reduceat(response, first[:-1], axis=0), 0)
            pooled[counts == 0] = 0
        return pooled @ self.out + self.bias

    def scores(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = np.clip(self.slope * self.logits(rows, counts) + self.offset, -50, 50)
        return 1 / (1 + np.exp(-z.astype(np.float64)))

    def parameters(self) -> np.ndarray:
        """All that is learned, in rows of ``DIMS`` numbers; those of the table come first."""
        dense = np.concatenate([*(w.ravel() for w in self.filters), self.shift, self.out, [self.bias]])
        return np.concatenate((self.table, np.pad(dense, (0, -len(dense) % DIMS)).reshape(-1, DIMS)))

    def set_parameters(self, rows: np.ndarray) -> None:
        self.table, dense = rows[: len(self.table)].astype(np.float32), rows[len(self.table) :].ravel()
        shapes = [*((w, TABLES * DIMS, FILTERS) for w in WIDTHS), self.shift.shape, self.out.shape, (1,)]
        ends = np.cumsum([0, *map(np.prod, shapes)])
        *self.filters, self.shift, self.out, bias = (
            dense[i:j].reshape(shape).astype(np.float32) for i, j, shape in zip(ends, ends[1:], shapes)
        )
        self.bias = float(bias[0])

    def start(self) -> np.random.Generator:
        """Set the parameters that every training starts from."""
        rng = np.random.default_rng(11)
        self.table = rng.normal(0, 0.05, self.table.shape).astype(np.float32)
        self.table[:, 0] = 0
        self.filters = [rng.normal(0, 0.2, (w, TABLES * DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for w in self.filters:
            w[:, ::DIMS, : FILTERS // 2] += 0.3
        self.out = rng.normal(0.2, 0.1, self.out.shape).astype(np.float32)
        return rng

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 8, batch: int = 32) -> np.ndarray:
        """Learn from texts; returns how many of them hold each row of the table."""
        rng = self.start()
        seen = np.zeros((2, len(self.table)), np.float32)
        for rows, y in zip(texts, toxic):
            seen[y, np.unique(rows)] += 1
        share = seen / np.maximum(np.bincount(toxic, minlength=2), 1)[:, None]
        prior = 1 / len(texts)
        # One dimension starts as the log odds of a toxic text, the others at random.
        self.table[:, 0] = np.log((share[1] + 2 * prior) / (share[0] + 2 * prior)) / 4 * (seen.sum(0) > 0)
        dense = [*self.filters, self.shift, self.out]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in dense]
        slopes = np.full(len(self.table), 1e-2, np.float32)
        weight = len(toxic) / (2 * np.maximum(np.bincount(toxic, minlength=2), 1))
        order = np.argsort([len(t) for t in texts], kind="stable")
        step = 0
        for _ in range(epochs):
            groups = [order[i : i + batch] for i in range(0, len(order), batch)]
            for g in rng.permutation(len(groups)):
                part = [k for k in groups[g] if len(texts[k])]
                if not part:
                    continue
                step += 1
                counts = np.array([len(texts[k]) for k in part])
                rows = np.concatenate([texts[k] for k in part])
                response, first, x = self.responses(rows, counts)
                top = np.stack([first[d] + response[first[d] : first[d] + n].argmax(0) for d, n in enumerate(counts)])
                value = np.take_along_axis(response, top, 0)
                pooled = np.maximum(value, 0)
                y = toxic[part]
                z = np.clip(pooled @ self.out + self.bias, -30, 30)
                error = ((1 / (1 + np.exp(-z)) - y) * weight[y] / len(part)).astype(np.float32)
                back = error[:, None] * self.out * (value > 0)
                grads = []
                word_of = np.full(len(x), -1)
                word_of[np.arange(len(rows)) + np.repeat(np.arange(len(counts)) * (WIDTHS[-1] - 1), counts)] = np.arange(len(rows))
                for i, w in enumerate(self.filters):
                    f = slice(i * FILTERS, (i + 1) * FILTERS)
                    grad = np.empty_like(w)
                    for j in range(len(w)):
                        at = top[:, f] + j
                        grad[j] = np.einsum("df,dfe->ef", back[:, f], x[at])
                        word = word_of[at]
                        own = word >= 0
                        change = (back[:, f, None] * w[j].T[None])[own].reshape(-1, DIMS)
                        slot = rows[word[own]].reshape(-1)
                        np.add.at(slopes, slot, (change**2).mean(1))
                        np.add.at(self.table, slot, -0.02 * change / np.sqrt(slopes[slot])[:, None])
                    grads.append(grad + 1e-4 * w)
                grads += [back.sum(0), error @ pooled + 1e-4 * self.out]
                for p, g_, (m, v) in zip(dense, grads, moments):
                    m += 0.1 * (g_ - m)
                    v += 0.01 * (g_ * g_ - v)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                self.bias -= 0.05 * float(error.sum())
        return seen.sum(0)


def best_cut(level: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the gap that gives the best F1 when higher levels count as toxic; ``rows`` and ``toxic`` are counts by level."""
    level, place = np.unique(-level, return_inverse=True)
    said, hits = (np.cumsum(np.bincount(place, n)) for n in (rows, toxic))
    k = int((2 * hits / (said + max(1, hits[-1]))).argmax())
    return -float((level[k] + level[k + 1]) / 2 if k + 1 < len(level) else level[k] + 0.5)


def _learned(shard: pa.Table) -> pa.Table:
    """Parameters that one shard teaches, each multiplied by its weight, in whole ``UNIT`` steps so that sums don't depend on order."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = []
    for b in slices(shard.select(["text"]).to_batches()):
        rows, counts = buckets(b.column("text"))
        texts += np.split(rows, np.cumsum(counts)[:-1])
    model = TextCNN()
    seen = model.fit(texts, shard["toxic"].to_numpy().astype(np.int64))
    values = model.parameters()
    weight = np.concatenate((seen, np.full(len(values) - len(seen), len(texts)))).astype(np.int64)
    own = np.flatnonzero(weight)
    sums = np.rint(values[own].astype(np.float64) * UNIT).astype(np.int64) * weight[own, None]
    half = np.full(len(own), shard["half"][0].as_py(), np.int32)
    return pa.table([*map(pa.array, (half, own, weight[own], *sums.T))], names=["half", "place", "weight", *_PARTS])


def train(docs: DataFrame, labels: DataFrame) -> tuple[TextCNN | None, dict[str, float]]:
    """The classifier and its cuts by language; None without labels of both classes."""
    known = F.col("doc_id").isNotNull()
    labels = labels.filter(known & F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    docs = docs.filter(known).select("doc_id", "text", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
    size = F.sum(F.coalesce("size", F.lit(0))).alias("size")
    parts = docs.select("doc_id", "half", F.octet_length("text").alias("size")).join(labels, "doc_id").groupBy("toxic", "half").agg(size).collect()
    if len({p.toxic for p in parts}) < 2:
        return None, {}
    # Of so few documents that a half lacks a class, one network learns, and judges them itself.
    halves = (0, 1) if len(parts) == 4 else ()
    if not halves:
        docs = docs.withColumn("half", F.lit(0))
    shards = sum(p.size for p in parts) // (2 * SHARD) + 1
    mean = lambda part, rows: (F.sum(F.when(rows, F.col(part))) / F.sum(F.when(rows, F.col("weight"))) / UNIT).cast("float")
    means = (
        docs.hint("merge").join(labels, "doc_id")
        .select("doc_id", "text", "toxic", "half", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).alias("shard"))
        .groupBy("half", "shard").applyInArrow(_learned, f"half int, place bigint, weight bigint, {', '.join(f'{p} bigint' for p in _PARTS)}")
        .groupBy("place")
        .agg(*(mean(p, F.lit(True)).alias(p) for p in _PARTS), *(mean(p, F.col("half") == h).alias(f"{p}_{h}") for h in halves for p in _PARTS))
        .toArrow()  # as many rows as the network has, however many documents taught it
    )

    def network(columns: list[str]) -> TextCNN:
        model = TextCNN()
        model.start()
        values = model.parameters()
        own = np.stack([means[c].to_numpy() for c in columns], 1)
        taught = ~np.isnan(own[:, 0])
        values[means["place"].to_numpy()[taught]] = own[taught]
        model.set_parameters(values)
        return model

    model = network(_PARTS)
    judges = [network([f"{p}_{1 - h}" for p in _PARTS]) for h in halves] or [model]
    shared = docs.sparkSession.sparkContext.broadcast(judges)

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            for half, judge in enumerate(shared.value):
                own = b.filter(pc.equal(b.column("half"), half))
                level = np.rint(np.clip(judge.logits(*buckets(own.column("text"))), -100, 100) * LEVELS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("lang"), pa.array(level)], names=["doc_id", "lang", "level"])

    counts = (
        docs.select("doc_id", "text", "lang", "half").mapInArrow(levels, "doc_id bigint, lang string, level bigint").join(labels, "doc_id")
        .groupBy("lang", "level").agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic")).toArrow()
    )
    level, rows, toxic = (counts[c].to_numpy() for c in ("level", "rows", "toxic"))
    lang = np.array(counts["lang"].to_pylist(), object)
    cut = best_cut(level, rows, toxic)
    model.offset = float(np.log(CUT / (1 - CUT))) - model.slope * cut / LEVELS
    cuts = {}
    for name in {x for x in lang if x is not None}:
        own = lang == name
        # Few toxic examples of a language say little about its cut.
        if toxic[own].sum() >= 30:
            shifted = (best_cut(level[own], rows[own], toxic[own]) + cut) / 2 / LEVELS
            cuts[name] = float(1 / (1 + np.exp(-(model.slope * shifted + model.offset))))
    return model, cuts


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    model, cuts = train(docs, labels)
    schema = docs.drop("score", "toxic").schema.add("score", "double")
    columns = schema.names[:-1]
    if model is None:
        return docs.select(*columns).withColumn("score", F.lit(0.0)).withColumn("toxic", F.lit(False))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            score = shared.value.scores(*buckets(b.column("text")))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score)], names=[*b.schema.names, "score"])

    cut = F.lit(CUT)
    for name, value in sorted(cuts.items()):
        cut = F.when(F.col("lang") == name, value).otherwise(cut)
    return docs.select(*columns).mapInArrow(scored, schema).withColumn("toxic", F.col("score") >= cut)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic``, the decision by the language's own cut; labels of the held-out third aren't read."""
    return _judged(docs, labels.filter(~held_out()))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    own = {name: f"_own_{name}" for name in ("score", "toxic") if name in docs.columns}
    kept = _judged(docs.withColumnsRenamed(own), labels).filter(~F.col("toxic")).drop("score", "toxic")
    return kept.withColumnsRenamed({new: name for name, new in own.items()}).select(*docs.columns)


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document in ``documents``, learned from two thirds of ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    return score_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet")).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"),
        F.col("toxic").alias("rejected"),
    )
