"""Token ids of a corpus in Parquet files from which parts can be read selectively.

Texts are encoded once and written in ascending doc_id order: one row per document
with its ids as a list column, over many files. A file row says where its document
starts within its *part* of the corpus, and a small table beside the files says
where each part starts, so every document has a place in one long row of ids
without a second pass over them.

The files have small row groups with a page index, and ids are delta or dictionary
encoded. Spark therefore reads ids only when asked for them, and of those only the
pages that hold the documents or places wanted.

Encoding is done by distinct word: a byte-level tokenizer never joins characters
across a single space between two visible ones, so each word behind such a space is
encoded once per slice of texts and looked up for all others.

Edge cases: a null or empty text has the end id alone; a text may be of any length
up to Spark's limit of 2 GB a row; rows of equal doc_id are ordered by a hash of
their text, a null doc_id comes last; strings of special tokens inside a text are
ordinary text; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.words import slices, text_bytes
from patitas.session import work_dir

END = 2
#: Bytes of a row group and of a page; a reader fetches whole pages.
ROW_GROUP = 32 << 20
PAGE = 256 << 10
#: Distinct words that a task remembers from one slice of texts to the next.
REMEMBERED = 1 << 20


_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words start for sure: flags of bytes that no token joins with the byte before.

    These are single spaces between two visible characters, and borders between
    ASCII letters or digits and ASCII marks, but for what follows an apostrophe.
    """
    start = np.zeros(len(data), bool)
    if len(data) < 3:
        return start
    plain, mark = _ALNUM[data], _MARK[data]
    start[1:] = (plain[:-1] & mark[1:]) | (mark[:-1] & (data[:-1] != ord("'")) & plain[1:])
    # Some characters of more than one byte are white space; theirs begin with C2 or E1 to E3.
    doubtful = np.zeros(256, bool)
    doubtful[[*range(33), 127, 0xC2, 0xE1, 0xE2, 0xE3]] = True
    at = np.flatnonzero(data[1:-1] == 32) + 1
    before = data[at - 1]
    wide = (data[np.maximum(at - 2, 0)] == 0xC2) | np.isin(data[np.maximum(at - 3, 0)], (0xE1, 0xE2, 0xE3))
    start[at[~doubtful[data[at + 1]] & (before > 32) & (before != 127) & ((before < 128) | ~wide)]] = True
    return start


class Encoder:
    """Encodes text columns with a tokenizer file of the tokenizers library."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Number of each word among the remembered ones, after encoding the new ones."""
        if len(self.words) > REMEMBERED:
            self.words, self.ids, self.ends = self.words[:0], self.ids[:0], self.ends[:1]
        known = pa.compute.index_in(words, self.words)
        place, new = known.fill_null(-1).to_numpy().copy(), words.filter(known.is_null())
        if len(new):
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
            place[place < 0] = np.arange(len(new)) + len(self.words)
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(c) for c in coded])])
        return place

    def encode(self, column: pa.Array, end: int = END) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by ``end``, and the offsets of the texts."""
        data, texts = text_bytes(column)
        start = word_starts(data)
        start[texts[:-1][texts[1:] > texts[:-1]]] = True
        cuts = np.flatnonzero(start)
        spans = pa.LargeStringArray.from_buffers(
            len(cuts), pa.py_buffer(np.append(cuts, len(data)).astype(np.int64)), pa.py_buffer(data)
        )
        coded = spans.dictionary_encode()
        word = self._learn(coded.dictionary)[coded.indices.to_numpy()] if len(cuts) else np.zeros(0, np.int64)
        size = (self.ends[1:] - self.ends[:-1])[word]
        before = np.concatenate(([0], np.cumsum(size)))
        starts = before[np.searchsorted(cuts, texts)] + np.arange(len(texts))  # one end id per text so far
        ids = np.full(int(starts[-1]), end, np.int32)
        own = np.ones(len(ids), bool)
        own[starts[1:] - 1] = False
        ids[own] = self.ids[np.arange(before[-1]) + np.repeat(self.ends[word] - before[:-1], size)]
        return ids, starts


@lru_cache(1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder per worker process, so that tasks share the words it remembers."""
    return Encoder(tokenizer)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Ids of each text, and where they start and end among those of this task."""
    done = 0
    for b in slices(batches, limit=4 << 20):
        ids, at = _encoder(tokenizer).encode(b.column("text"), end)
        yield pa.RecordBatch.from_arrays(
            [
                b.column("part"),
                b.column("doc_id"),
                pa.array(at[:-1] + done),
                pa.array(at[1:] + done),
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)),
            ],
            names=["part", "doc_id", "first", "until", "ids"],
        )
        done += int(at[-1])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = END, dictionary: bool = True) -> None:
    """Encode column ``text`` with a tokenizer file and write the ids below ``path``, in order of ``doc_id``.

    ``dictionary`` chooses dictionary encoding of the ids, which suits ordinary text; delta
    encoding suits ids that climb slowly.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    order = F.col("doc_id").asc_nulls_last(), F.col("tie")
    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(
            lambda it: _encoded(it, shared.value, end),
            "part int, doc_id bigint, first bigint, until bigint, ids array<int>",
        )
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", str(dictionary).lower())
        .option("parquet.block.size", ROW_GROUP)
        .option("parquet.page.size", PAGE)
        .parquet(f"{path}/documents")
    )
    # One row per task that wrote, in the order of their documents.
    sizes = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.max("until").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r.n for r in sizes)]).tolist()
    rows = [(r.part, start) for r, start in zip(sizes, starts)]
    spark.createDataFrame(rows, "part int, start bigint").coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    Columns that are not selected are not read, and a filter on ``doc_id`` reads only pages that may hold it.
    """
    parts = spark.read.parquet(f"{path}/parts").withColumnRenamed("start", "before")
    return (
        spark.read.parquet(f"{path}/documents")
        .join(F.broadcast(parts), "part")  # a row per written file
        .select("doc_id", (F.col("before") + F.col("first")).alias("start"), (F.col("until") - F.col("first")).alias("n_tokens"), "ids")
    )


def read_span(spark: SparkSession, path: str, low: int, high: int) -> DataFrame:
    """``start`` and ``ids`` of the pieces of documents that make up places ``low`` to ``high`` (exclusive) of the corpus."""
    parts = [(r.part, r.start) for r in spark.read.parquet(f"{path}/parts").filter(F.col("start") < high).orderBy("part").collect()]
    if not parts or low >= high:
        return read_tokens(spark, path).select("start", "ids").limit(0)
    begin = max((p for p in parts if p[1] <= low), default=parts[0])
    last = parts[-1]
    wanted = (F.col("part") >= begin[0]) & (F.col("part") <= last[0])
    wanted &= (F.col("part") > begin[0]) | (F.col("until") > low - begin[1])
    wanted &= (F.col("part") < last[0]) | (F.col("first") < high - last[1])
    before = F.broadcast(spark.createDataFrame(parts, "part int, before bigint"))
    place = F.col("before") + F.col("first")
    skip = F.greatest(F.lit(low) - place, F.lit(0))
    take = F.least(F.lit(high), F.col("before") + F.col("until")) - place - skip
    return (
        spark.read.parquet(f"{path}/documents").filter(wanted).join(before, "part")
        .select((place + skip).alias("start"), F.slice("ids", (skip + 1).cast("int"), take.cast("int")).alias("ids"))
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        lists = b.column("ids")
        at = lists.offsets.to_numpy()
        raw = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(raw[4 * i : 4 * j]) for i, j in zip(at.tolist(), at[1:].tolist())]
        columns = [b.column(c) for c in ("doc_id", "start", "n_tokens")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digest(tokens: DataFrame) -> DataFrame:
    """Each document's place and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_report(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the ids of all ``documents`` to files and reports what those hold of each."""
    path = f"{work_dir(spark)}/patitas-llm/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer)
    return token_digest(read_tokens(spark, path))
