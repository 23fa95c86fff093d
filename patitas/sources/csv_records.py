"""Records of CSV files of any size, found by many tasks at once.

Where a record ends depends on all quotes before it, so a file can't simply be cut
into ranges. Instead it is cut behind line feeds into pieces, and each piece is read
twice without knowing what came before it: as if it started between records, and as
if it started within quotes. A running composition of these answers, two flags a
piece, tells how each piece really starts; then all pieces are split into records side
by side, and records that reach over pieces are put together.

Rules: fields end at commas, records at LF or CRLF. A field that starts with a quote
runs to its closing quote, may hold commas and line breaks, and doubles inner quotes;
a quote elsewhere is an ordinary character. Empty lines are no records. The first
record is the header. A later record is rejected when a quote never closes, so that it
runs to the end of the file (``open_quote``), or when it has ``too_few_fields`` or
``too_many_fields`` against the header of its own file. An empty field is NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters of a piece, about. A header must end within the first piece of a file on disk.
PIECE = 1 << 20

# A quoted field, or the line feed that ends a record. Group 1 is set if the quote never closes.
_TOKEN = re.compile(r'(?<=[,\n])"(?:[^"]++|"")*+(?:"|(\Z))|\n')
_FIELD = re.compile(r',(?:"((?:[^"]++|"")*+)"?([^,]*)|([^,]*))')

PIECES = "file_path string, block bigint, at bigint, header string, text string"


def _ends(text: str) -> tuple[list[int], bool]:
    """Positions of the line feeds that end records, and whether ``text`` ends within quotes; it starts behind a separator."""
    ends, open_ = [], False
    for m in _TOKEN.finditer(text):
        if m[0] == "\n":
            ends.append(m.start())
        else:
            open_ = m[1] is not None
    return ends, open_


def fields(record: str) -> list[str | None]:
    """Field values without enclosing quotes; an empty one is None."""
    found = []
    for m in _FIELD.finditer("," + record):
        value = m[3] if m[1] is None else m[1].replace('""', '"') + m[2]
        found.append(value or None)
    return found


def _header(text: str) -> tuple[str | None, int]:
    """The first record of a file and where the next one starts."""
    at = 0
    while at < len(text) and text.startswith(("\n", "\r\n"), at):
        at = text.index("\n", at) + 1
    for m in _TOKEN.finditer("\n" + text, at + 1):
        if m[0] == "\n":
            return text[at : m.start() - 1].removesuffix("\r"), m.start()
    return text[at:] or None, len(text)


def _cut(path: str, block: int, at: int, text: str, first: bool, size: int) -> Iterator[tuple]:
    """Pieces of a text, each but the last behind a line feed."""
    header, done = _header(text) if first else (None, 0)
    while True:
        end = text.find("\n", done + size) + 1 or len(text)
        yield path, block, at + done, header, text[done:end]
        header, done = None, end
        if done >= len(text):
            return


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def _piece_batches(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names, types = ["file_path", "block", "at", "header", "text"], [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    rows, size = [], 0
    for piece in pieces:
        rows.append(piece)
        size += len(piece[4])
        if size >= 8 * PIECE:
            yield _batch(rows, names, types)
            rows, size = [], 0
    if rows:
        yield _batch(rows, names, types)


def pieces_of_texts(files: DataFrame, size: int = PIECE) -> DataFrame:
    """Pieces of files given as rows of ``file_path`` (unique) and ``content``; a large file's are spread over tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path, text) for b in batches for path, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        yield from _piece_batches(p for path, text in rows for p in _cut(path, 0, 0, text or "", True, size))

    return files.select("file_path", "content").mapInArrow(cut, PIECES).repartition("file_path", "at")


def pieces_of_files(spark: SparkSession, paths: list[str], size: int = PIECE) -> DataFrame:
    """Pieces of files on disk; each range of a large file is read by a task of its own."""
    lines = spark.read.option("lineSep", "\n").text(paths).select("_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), "value")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Join the lines of each range to texts of some length."""
        key, held, length, at = None, [], 0, 0
        for b in batches:
            for path, block, line in zip(*(b.column(i).to_pylist() for i in range(3))):
                if held and ((path, block) != key or length >= size):
                    yield *key, at, "".join(held), at == 0 == key[1]
                    at, held, length = at + length, [], 0
                if (path, block) != key:
                    key, at = (path, block), 0
                held.append(line + "\n")
                length += len(line) + 1
        if held:
            yield *key, at, "".join(held), at == 0 == key[1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _piece_batches(p for r in ranges(batches) for p in _cut(*r, size))

    return lines.mapInArrow(cut, PIECES)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One piece at a time: its records take many times its size as Python values, and a batch may hold any number of pieces."""
    for b in batches:
        for i in range(b.num_rows):
            yield b.slice(i, 1)


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each piece ends if it starts between records (``plain``) or within quotes (``quoted``), and if it then stays one record."""
    names = ["file_path", "block", "at", "header", "plain", "quoted", "stays"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()]
    for b in _each(batches):
        rows = []
        for *key, text in zip(*(c.to_pylist() for c in b.columns)):
            _, plain = _ends("\n" + text)
            ends, quoted = _ends('\n"' + text)
            rows.append((*key, plain, quoted, quoted and len(ends) == 1))
        yield _batch(rows, names, types)


def _starts(answers: DataFrame) -> DataFrame:
    """How each piece really starts: ``within`` quotes or not, and the number of records that reached over pieces so far."""
    order = Window.partitionBy("file_path").orderBy("block", "at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    count = lambda c, w: F.coalesce(F.sum(c.cast("int")).over(w), F.lit(0))
    # A piece either ends the same way however it starts, or keeps or turns the state it got.
    turns = F.col("plain") & ~F.col("quoted")
    sure = F.when(F.col("plain") == F.col("quoted"), F.struct(F.col("plain").alias("open"), F.col("turned").alias("turned")))
    known = answers.withColumn("turned", count(turns, order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.last(sure, ignorenulls=True).over(before)
    odd = (count(turns, before) - F.coalesce(last["turned"], F.lit(0))) % 2 == 1
    known = known.withColumn("within", F.coalesce(last["open"], F.lit(False)) != odd)
    leaves = F.when(F.col("within"), F.col("quoted") & ~F.col("stays")).otherwise(F.col("plain"))
    head = F.max("header").over(Window.partitionBy("file_path"))
    return known.select("file_path", "block", "at", "within", count(leaves, before).alias("reached"), head.alias("head"))


_RECORDS = "file_path string, names array<string>, record string, fields array<string>, part_of bigint, block bigint, at bigint, closed boolean"


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each piece, and the parts of those that reach over its ends."""
    names = ["file_path", "names", "record", "fields", "part_of", "block", "at", "closed"]
    texts = pa.list_(pa.string())
    types = [pa.string(), texts, pa.string(), texts, pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    for b in _each(batches):
        rows = []
        for path, head, block, at, within, reached, text in zip(*(c.to_pylist() for c in b.columns)):
            columns = [(name or "").strip("\ufeff \t").lower() for name in fields(head or "")]
            place = block, at
            lead = '\n"' if within else "\n"
            ends, open_ = _ends(lead + text)
            begin = 0
            for end in [*(e - len(lead) for e in ends[1:]), None]:
                record, whole = text[begin:end], end is not None or not open_
                if end is not None:
                    record = record.removesuffix("\r")
                if within and begin == 0:
                    rows.append((path, columns, record, None, reached, *place, whole))
                elif not whole:
                    rows.append((path, columns, record, None, reached + 1, *place, False))
                elif record:
                    rows.append((path, columns, record, fields(record), None, *place, True))
                begin = len(text) if end is None else end + 1
        yield _batch(rows, names, types)


def _field_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = pa.array([fields(r) for r in b.column("record").to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*b.columns, found], names=[*b.schema.names, "fields"])


def csv_records(pieces: DataFrame) -> DataFrame:
    """All records behind the headers: ``file_path``, ``names`` of the header in lower case, ``record`` as written, ``fields`` and ``problem``.

    ``problem`` is NULL for a good record.
    """
    answers = "file_path string, block bigint, at bigint, header string, plain boolean, quoted boolean, stays boolean"
    split = (
        pieces.join(_starts(pieces.mapInArrow(_answers, answers)), ["file_path", "block", "at"])
        .select("file_path", "head", "block", "at", "within", "reached", "text")
        .mapInArrow(_split, _RECORDS)
    )
    parts = (
        split.filter("part_of is not null").groupBy("file_path", "names", "part_of")
        .agg(F.sort_array(F.collect_list(F.struct("block", "at", "record", "closed"))).alias("parts"))
    )
    open_ = ~F.element_at("parts", -1)["closed"]
    text = F.array_join("parts.record", "")
    text = F.when(open_, F.regexp_replace(text, r"\r?\n\z", "")).otherwise(text)
    joined = parts.select("file_path", "names", text.alias("record"), open_.alias("open")).mapInArrow(
        _field_lists, "file_path string, names array<string>, record string, open boolean, fields array<string>"
    )
    columns = "file_path", "names", "record", "fields", "open"
    whole = split.filter("part_of is null").withColumn("open", F.lit(False))
    return whole.select(*columns).unionByName(joined).select(
        *columns[:-1],
        F.when(F.col("open"), "open_quote")
        .when(F.size("fields") < F.size("names"), "too_few_fields")
        .when(F.size("fields") > F.size("names"), "too_many_fields")
        .alias("problem"),
    )


def field(name: str) -> Column:
    """The field of a record below the first header of this name, ignoring case; NULL if there is none."""
    place = F.array_position("names", name.lower())
    return F.when(place > 0, F.try_element_at("fields", place.cast("int"))).alias(name)
