"""Token files against encoding each text on its own."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from patitas.llm.token_files import Encoder, read_span, read_tokens, token_digest, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


def test_words_encode_like_whole_texts(tokenizer):
    pieces = [*"a b1 '!.é漢…\t\n#I", "  ", "'s", "ll", "　", " ", "\u0085", "\x7f", "<|endoftext|>"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 14))) for _ in range(5000)]
    with open(FILE, encoding="utf-8") as file:
        ids, at = Encoder(file.read()).encode(pa.array([*texts, None]))
    expected = [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in [*texts, ""]]
    assert [ids[i:j].tolist() for i, j in zip(at, at[1:])] == expected


def test_documents_lie_in_id_order_and_read_back_whole(documents, spark, scratch, tokenizer):
    texts = ["one two", None, "", "word " * 30_000, "one two", "x" * 5000, "last"]
    ids = [7, 3, 5, 1, 7, None, -2]  # a repeated row, a null id
    write_tokens(documents(texts, ids).repartition(3), f"{scratch}/tokens", FILE)
    rows = read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [-2, 1, 3, 5, 7, 7, None]
    by_id = dict(zip(ids, texts))
    assert [r.ids for r in rows] == [tokenizer.encode(by_id[r.doc_id] or "").ids + [2] for r in rows]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    sums = {r.start: r.ids_crc32 for r in token_digest(read_tokens(spark, f"{scratch}/tokens")).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}


def test_spans_cross_documents_and_files(documents, spark, scratch):
    write_tokens(documents([f"text {i} " * (i % 5) for i in range(200)]), f"{scratch}/tokens", FILE)
    everything = [t for r in read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect() for t in r.ids]
    n = len(everything)
    for low, high in ((0, n), (0, 1), (n // 3, 2 * n // 3), (n - 4, n + 9), (50, 50), (n, n + 5)):
        pieces = sorted(read_span(spark, f"{scratch}/tokens", low, high).collect(), key=lambda r: r.start)
        assert [t for r in pieces for t in r.ids] == everything[low:high]


def test_files_are_encoded_and_indexed_for_selective_reads(documents, spark, scratch):
    docs = documents([f"some words {i}" for i in range(50)])
    for dictionary, expected in ((True, "RLE_DICTIONARY"), (False, "DELTA_BINARY_PACKED")):
        path = f"{scratch}/{expected}"
        write_tokens(docs, path, FILE, dictionary=dictionary)
        group = pq.read_metadata(glob.glob(f"{path}/documents/*.parquet")[0]).row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert expected in columns["ids.list.element"].encodings
        assert all(c.has_offset_index for c in columns.values())
    plan = read_tokens(spark, path).filter("doc_id = 4").select("doc_id", "n_tokens")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,4)" in plan and "array<int>" not in plan.split("ReadSchema")[1]


def test_empty_table_gives_no_rows(documents, spark, scratch):
    write_tokens(documents([]), f"{scratch}/tokens", FILE)
    assert read_tokens(spark, f"{scratch}/tokens").count() == 0
    assert read_span(spark, f"{scratch}/tokens", 0, 10).count() == 0
