"""Records found piece by piece against reading a file character by character; all files are made up for the test."""

import random
from collections import Counter

import pytest

from patitas.sources.csv_records import csv_records as parsed
from patitas.sources.csv_records import field, pieces_of_files, pieces_of_texts

PROBLEMS = {"open_quote", "too_few_fields", "too_many_fields"}


def one_by_one(text):
    """(record, fields, whether a quote stays open) of all records, by a plain state machine."""
    out, record, values, value, state = [], "", [], "", "start"

    def end(open_=False):
        nonlocal record, values, value
        if record:
            raw = record
            if open_:
                raw = raw.removesuffix("\n").removesuffix("\r") if raw.endswith("\n") else raw
            out.append((raw, [*values, value or None], open_))
        record, values, value = "", [], ""

    i = 0
    while i < len(text):
        c = text[i]
        if state == "quoted":
            if text.startswith('""', i):
                record, value, i = record + '""', value + '"', i + 2
                continue
            state = "plain" if c == '"' else state
            record, value, i = record + c, value + ("" if c == '"' else c), i + 1
            continue
        if c == "\n" or text.startswith("\r\n", i):
            end()
            state, i = "start", i + (1 if c == "\n" else 2)
            continue
        record += c
        if c == ",":
            values, value, state = [*values, value or None], "", "start"
        elif c == '"' and state == "start":
            state = "quoted"
        else:
            value, state = value + c, "plain"
        i += 1
    end(state == "quoted")
    return out


def expected(text):
    records = one_by_one(text)
    if not records:
        return Counter()
    width = len(records[0][1])
    problem = lambda n, open_: "open_quote" if open_ else "too_few_fields" if n < width else "too_many_fields" if n > width else None
    return Counter((r, () if o else tuple(f), problem(len(f), o)) for r, f, o in records[1:])


def found(rows):
    out = {}
    for r in rows:
        out.setdefault(r.file_path, Counter())[(r.record, () if r.problem == "open_quote" else tuple(r.fields), r.problem)] += 1
    return out


@pytest.fixture()
def texts():
    draw = random.Random(11)
    parts = ["a", "b1", ",", ",", '"', '""', "\n", "\r\n", ',"', '",', '"\n', "é", " ", "\r", '"x,\ny"', "\n\n"]
    made = {f"f{i}": "h,i\n" * (i % 3 > 0) + "".join(draw.choices(parts, k=draw.randint(0, 60))) for i in range(300)}
    return made | {"empty": "", "lines": "\n\r\n\n", "open": 'a,b\n1,2\n3,"x\n\ny,"",\n', "header": '"a\nb",c', "long": "a,b\n" + '1,"\n"\n' * 500}


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_pieces_give_the_records_of_whole_files(spark, texts, piece):
    files = spark.createDataFrame(list(texts.items()), "file_path string, content string")
    got = found(parsed(pieces_of_texts(files, piece)).collect())
    wrong = {f: t for f, t in texts.items() if got.get(f, Counter()) != expected(t)}
    assert not wrong
    assert {problem for rows in got.values() for *_, problem in rows} == PROBLEMS | {None}


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    draw = random.Random(2)
    text = "id,Note\n" + "".join(f'{i},"{"line, " * draw.randint(0, 9)}\n""{i}"""\n' if i % 7 else f"{i}\n" for i in range(5000))
    (tmp_path / "notes.csv").write_text(text)
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        pieces = pieces_of_files(spark, [str(tmp_path / "notes.csv")], 1000)
        assert pieces.rdd.getNumPartitions() > 5
        rows = parsed(pieces).select("*", field("NOTE"), field("other")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert list(found(rows).values()) == [expected(text)]
    assert all(r.NOTE == r.fields[1] for r in rows if r.problem is None) and not any(r.other for r in rows)


def test_memory_does_not_grow_with_the_pieces_of_a_batch():
    import tracemalloc

    import pyarrow as pa

    from patitas.sources import csv_records as c

    text = "a,b,c,d\n" * 20_000
    names = ["file_path", "head", "block", "at", "within", "reached", "text"]

    def peak(pieces):
        batch = pa.RecordBatch.from_pylist([dict(zip(names, ("f", "w,x,y,z", 0, i, False, 0, text))) for i in range(pieces)])
        tracemalloc.start()
        rows = sum(b.num_rows for b in c._split(iter([batch])))
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows >= pieces * 20_000
        return top

    assert peak(8) < 1.5 * peak(1)
