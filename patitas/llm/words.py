"""Words of Arrow text columns as arrays, without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the UTF-8 bytes of a whole
slice of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Separators for words of letters and digits only: all other ASCII bytes.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: ASCII letters in lower case, other bytes unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 0xD6E8FEB86659FD93
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, one document at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


class Words:
    """Words of a text column.

    ``start`` and ``end`` are byte offsets into ``data``, ``first[d]`` is the
    number of the first word of document ``d`` (``first[-1]`` the word count).
    ``space`` tells which bytes separate words.
    """

    def __init__(self, column: pa.Array, space: np.ndarray = SPACE):
        self.data, self.offsets = text_bytes(column)
        data, at = self.data, self.offsets
        if not len(data):
            self.start = self.end = np.zeros(0, np.int64)
            self.first = np.zeros(len(at), np.int64)
            return
        solid = ~space[data]
        filled = at[1:] > at[:-1]
        before = np.zeros(len(data), bool)
        before[1:] = solid[:-1]
        before[at[:-1][filled]] = False
        after = np.zeros(len(data), bool)
        after[:-1] = solid[1:]
        after[at[1:][filled] - 1] = False
        self.start = np.flatnonzero(solid & ~before)
        self.end = np.flatnonzero(solid & ~after) + 1
        self.first = np.searchsorted(self.start, at)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each document."""
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """Document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each word; ``data`` may give other bytes, such as lower-cased ones."""
        data = self.data if data is None else data
        power, inverse = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])


def gram_hashes(word: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, regardless of document ends."""
    size = len(word) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = word[:size].copy()
    for j in range(1, n):
        out *= np.uint64(_STEP)
        out += word[j : j + size]
    return mix(out)


def gram_starts(words: Words, n: int) -> np.ndarray:
    """Numbers of the words from which ``n`` words of the same document follow."""
    counts = np.maximum(words.counts - n + 1, 0)
    total = int(counts.sum())
    skipped = words.first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1]))
    return np.arange(total) + np.repeat(skipped, counts)


def shingles(words: Words, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed ``n``-word shingles in document order, and the number per document.

    A text of fewer than ``n`` words has one shingle, all its words; one without
    words has none.
    """
    word = words.hashes() if hashes is None else hashes
    counts = words.counts
    number = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    out = np.empty(int(number.sum()), np.uint64)
    at = np.concatenate(([0], np.cumsum(number)))
    short = (counts > 0) & (counts < n)
    own = np.ones(len(out), bool)
    own[at[:-1][short]] = False
    out[own] = gram_hashes(word, n)[gram_starts(words, n)] if own.any() else 0
    if short.any():
        first, size = words.first[:-1][short], counts[short]
        whole = word[first].copy()
        for j in range(1, n):
            more = size > j
            whole[more] = whole[more] * np.uint64(_STEP) + word[first[more] + j]
        out[at[:-1][short]] = mix(whole + size.astype(np.uint64))
    return out, number


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each run of equal ``key`` (whole numbers), in input order, over batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        k = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(k[1:] != k[:-1]) + 1).tolist(), len(k)]
        for i, j in zip(cuts, cuts[1:]):
            if held and k[i] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(i, j - i))
            last = k[i]
    if held:
        yield pa.Table.from_batches(held)


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes by the links ``a`` - ``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        while (new[new] != new).any():
            new = new[new]
        new = new[root]
        if (new == root).all():
            break
        root = new
    return root
