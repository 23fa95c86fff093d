"""Language identification with string kernels.

A text is the set of its byte n-grams up to three long (blended spectrum,
presence only; ASCII letters in lower case). The kernel of two texts is the
cosine of their sets. Landmark texts span a Nystroem feature space in which
one-versus-rest ridge regressions are solved, so a text is scored by two matrix
products.

Edge cases: a text that is null or holds no letter is ``und`` with score 0, as is
every text when no document teaches a language; repeated rows are scored alike;
languages that share nothing with a text's n-grams are settled by the larger
score, then by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.folds import held_out, sample_per_class
from patitas.llm.words import LOWER, slices, text_bytes

UNKNOWN = "und"
#: Most documents of each language to learn from, and landmarks among them.
SAMPLE = 300
LANDMARKS = 40
GRAMS = 3
SIZE = 1 << 13
RIDGE = 1e-3


def spectrum(column: pa.Array) -> np.ndarray:
    """Unit vectors of the hashed n-grams present in each text."""
    data, at = text_bytes(column)
    code = LOWER[data].astype(np.uint32)
    base = np.repeat(np.arange(len(column), dtype=np.int64) * SIZE, np.diff(at))
    present = np.zeros(len(column) * SIZE, np.float32)
    gram = code
    for n in range(1, GRAMS + 1):
        if n > 1:
            gram = gram[:-1] * np.uint32(0x01000193) + code[n - 1 :]
        slot = ((gram * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - 13)).astype(np.int64)
        whole = slice(None)
        if n > 1:  # not across the border of two texts
            whole = base[: len(gram)] == base[n - 1 :]
        present[(base[: len(gram)] + slot)[whole]] = 1
    present = present.reshape(len(column), SIZE)
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        bits = np.packbits(spectrum(b.column("text")) > 0, axis=1)
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("lang"), pa.array([x.tobytes() for x in bits], pa.binary())],
            names=["doc_id", "lang", "bits"],
        )


@dataclass
class KernelRidge:
    """Landmark texts and the weight of each for each language."""

    names: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: np.ndarray, langs: np.ndarray, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> KernelRidge:
        names = sorted(set(langs))
        chosen = np.concatenate([np.flatnonzero(langs == name)[:landmarks] for name in names])
        marks = texts[chosen]
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        solid = values > 1e-6 * values[-1]
        root = vectors[:, solid] / np.sqrt(values[solid])
        features = (texts @ marks.T) @ root
        # Every language weighs the same, however many documents taught it.
        weight = 1 / np.array([(langs == name).sum() for name in langs])
        target = (langs[:, None] == np.array(names)[None]).astype(np.float64)
        gram = (features * weight[:, None]).T @ features
        solved = np.linalg.solve(gram + ridge * np.eye(len(gram)), (features * weight[:, None]).T @ target)
        return cls(names, marks.T.copy(), (root @ solved).astype(np.float32))

    def scores(self, texts: np.ndarray) -> np.ndarray:
        return (texts @ self.landmarks) @ self.weights


def train(docs: DataFrame, sample: int = SAMPLE) -> KernelRidge | None:
    """Learn from a bounded sample of documents outside the held-out third."""
    chosen = F.broadcast(sample_per_class(docs.select("doc_id", "lang"), "lang", sample))
    rows = (
        docs.select("doc_id", "lang", "text").filter(F.col("text").rlike(r"\p{L}"))
        .join(chosen, ["doc_id", "lang"], "left_semi")
        .mapInArrow(_sampled, "doc_id bigint, lang string, bits binary")
        .toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("bits", "ascending")])
    )
    if not len(rows):
        return None
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(len(rows), -1)
    texts = np.unpackbits(bits, axis=1).astype(np.float32)
    texts /= np.sqrt(np.maximum(texts.sum(1, keepdims=True), 1))
    return KernelRidge.fit(texts, np.array(rows["lang"].to_pylist(), object))


def identify_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` (0 to 1) for every document."""
    model = train(docs, sample)
    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = pa.array([*m.names, UNKNOWN])
        for piece in slices(batches, limit=1 << 20):
            for i in range(0, piece.num_rows, 512):
                b = piece.slice(i, 512)
                score = m.scores(spectrum(b.column("text")))
                letters = b.column("letters").to_numpy(zero_copy_only=False)
                best = np.where(letters, score.argmax(1), len(m.names))
                top = np.where(letters, np.clip(score.max(1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id"), names.take(pa.array(best)), pa.array(top.astype(np.float64))],
                    names=["doc_id", "lang_pred", "score"],
                )

    return texts.mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document in ``documents``."""
    found = identify_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
