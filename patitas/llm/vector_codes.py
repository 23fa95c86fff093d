"""Compresses vectors to short codes by product quantisation in whole numbers.

Each component x becomes floor(256 x), and each vector is cut into equal parts. A
codebook for each part starts from the vectors with the smallest ids and moves to
the means of what it encodes for a few rounds; a part's code is its nearest entry.

Distances are searched after an integer Walsh-Hadamard transform of the zero-padded
parts and entries. It keeps squared distances up to a known factor and gathers most of
them in the first coefficients, those with few sign changes. Squared differences are
summed in that order, and an entry is given up as soon as its sum exceeds the full
distance of a likely one. All of this is exact, so the codes don't depend on how the
rows are spread.

Only partial sums per entry leave the tasks, so each round costs one pass over the
vectors and moves no more than a codebook per task.

Edge cases: vectors that are null or hold a null or non-finite component are left out;
vectors of other lengths than the longest, and lengths that the parts don't divide, are
filled with zeros at the end; components so large that a distance could pass 64 bits
(half a million for 64 components) count as the largest that can't; fewer vectors than entries give a shorter codebook; repeated
rows count each, a null id sorts last, and ties of ids are broken by the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.store import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256


def _natural(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, a power of two long, by sums and differences."""
    half = 1
    while half < x.shape[-1]:
        pairs = x.reshape(*x.shape[:-1], -1, 2, half)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(x.shape)
        half *= 2
    return x


def transformed(x: np.ndarray) -> np.ndarray:
    """Coefficients of the zero-padded last axis, by number of sign changes.

    Squared distances grow by a factor of the padded length.
    """
    width = 1 << max(x.shape[-1] - 1, 0).bit_length()
    padded = np.zeros((*x.shape[:-1], width), np.int64)
    padded[..., : x.shape[-1]] = x
    waves = _natural(np.eye(width, dtype=np.int64))
    changes = (waves[:, 1:] != waves[:, :-1]).sum(1)
    return _natural(padded)[..., np.argsort(changes)]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row of coefficients, the first of equals, and its squared distance."""
    summed = (rows[:, :1] - entries[:, 0]) ** 2
    likely = summed.argmin(1)
    bound = ((rows - entries[likely]) ** 2).sum(1)
    row, entry = np.nonzero(summed <= bound[:, None])
    summed, done = summed[row, entry], 1
    while done < rows.shape[1]:
        step = slice(done, 2 * done)
        summed = summed + ((rows[row, step] - entries[entry, step]) ** 2).sum(1)
        open_ = summed <= bound[row]
        row, entry, summed, done = row[open_], entry[open_], summed[open_], 2 * done
    # Every row still has its likely entry at least.
    best = np.minimum.reduceat(summed, np.searchsorted(row, np.arange(len(rows)))) if len(rows) else summed
    hit = summed == best[row]
    return entry[hit][np.searchsorted(row[hit], np.arange(len(rows)))], best


def _largest(parts: int, size: int) -> int:
    """Greatest size of a scaled component for which no distance passes 64 bits."""
    part = size // parts
    return 1 << (60 - (max(2 * part, parts) * part).bit_length()) // 2


def _whole(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Rows with sound vectors, and these as whole numbers."""
    for b in batches:
        column = b.column("embedding")
        at = column.offsets.to_numpy()
        x = column.values.to_numpy(zero_copy_only=False)  # null is NaN
        unsound = np.concatenate(([0], np.cumsum(~np.isfinite(x))))
        sound = column.is_valid().to_numpy(zero_copy_only=False) & (unsound[at[1:]] == unsound[at[:-1]])
        b = b.filter(pa.array(sound))
        column = b.column("embedding")
        x = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        ends = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int32)
        whole = pa.ListArray.from_arrays(ends, np.clip(x, -(1 << 31) + 1, (1 << 31) - 1).astype(np.int32))
        yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("label"), whole], names=["vec_id", "label", "whole"])


def _parts(column: pa.Array, parts: int, size: int) -> np.ndarray:
    """Vectors filled with zeros up to ``size`` and cut: one matrix of rows per part."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    largest = _largest(parts, size)
    return np.clip(out, -largest, largest).reshape(len(out), parts, -1).swapaxes(0, 1)


def _assigned(column: pa.Array, books: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, parts, codes and squared distances of a few thousand vectors at a time."""
    parts, _, width = books.shape
    entries = transformed(books)
    for i in range(0, len(column), 4096):
        x = _parts(column.slice(i, 4096), parts, parts * width)
        found = [nearest(rows, book) for rows, book in zip(transformed(x), entries)]
        yield i, x, np.stack([f[0] for f in found]), np.stack([f[1] for f in found]) // entries.shape[2]


def _totals(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts that this task's vectors assign to each entry."""
    sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for b in batches:
        for _, x, codes, _ in _assigned(b.column("whole"), books):
            for part, (rows, code) in enumerate(zip(x, codes)):
                np.add.at(sums[part], code, rows)
                counts[part] += np.bincount(code, minlength=len(counts[part]))
    part, entry = np.nonzero(counts)
    if len(part):
        ends = np.arange(len(part) + 1, dtype=np.int32) * books.shape[2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.ListArray.from_arrays(ends, sums[part, entry].ravel())],
            names=["part", "entry", "n", "sums"],
        )


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, by part, entry and position, for column ``whole`` of the vectors' components as whole numbers."""
    longest = whole.agg(F.max(F.size("whole"))).first()[0] or 0
    size = -(-max(longest, 1) // parts) * parts
    first = whole.select("vec_id", "whole").orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).toArrow()
    books = _parts(first["whole"].combine_chunks(), parts, size) if len(first) else np.zeros((parts, 0, size // parts), np.int64)
    for _ in range(rounds if len(first) else 0):
        found = (
            whole.select("whole")
            .mapInArrow(lambda it, books=books: _totals(it, books), "part bigint, entry bigint, n bigint, sums array<bigint>")
            .select("part", "entry", "n", F.posexplode("sums").alias("place", "sum"))
            .groupBy("part", "entry", "place").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
            .toArrow()  # at most one row per number of the codebooks
        )
        books = books.copy()
        part, entry, place, total, n = (found[c].to_numpy() for c in ("part", "entry", "place", "sum", "n"))
        books[part, entry, place] = total // n
    return books


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i, _, codes, errors in _assigned(b.column("whole"), books):
            rows = b.slice(i, codes.shape[1])
            text = codes.T.astype(np.uint8).tobytes().hex()
            width = 2 * len(codes)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("vec_id"),
                    rows.column("label"),
                    pa.array([text[j : j + width] for j in range(0, len(text), width)], pa.string()),
                    pa.array(errors.sum(0)),
                ],
                names=["vec_id", "label", "code", "error"],
            )


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and squared ``error`` of every sound row of ``vec_id``, ``embedding``, ``label``.

    A code has two hex digits per part, so ``entries`` may be 256 at most. The
    second result is the codebooks, which ``restored`` needs.
    """
    if not 0 < entries <= 256:
        raise ValueError("a part's code has two hex digits: entries must be 1 to 256")
    kinds = dict(vectors.dtypes)
    columns = f"vec_id {kinds['vec_id']}, label {kinds['label']}"
    rows = vectors.select("vec_id", "label", "embedding")
    whole = stored(rows.mapInArrow(lambda it: _whole(it, scale), f"{columns}, whole array<int>"), "whole-vectors")
    books = fit_codebooks(whole, parts, entries, rounds)
    return whole.mapInArrow(lambda it: _coded(it, books), f"{columns}, code string, error bigint"), books


def restored(code: str, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[i] for book, i in zip(books, bytes.fromhex(code))]) / scale


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of every sound vector of ``embeddings``, with the total error of its label."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    coded = stored(coded, "vector-codes")
    # An error total beyond 64 bits is null. Stored, so that the join goes by the true number of labels.
    labels = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
