"""Edited copies of benchmark items are found, and common phrases don't pair everything; all texts are made up."""

import random

import numpy as np

from patitas.llm import decontamination
from patitas.llm.decontamination import align, contaminated, drop_contaminated

ITEM = "item_id bigint, text string"


def words(draw, n):
    return ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(n)]


def edited(draw, item, share, kinds):
    out = []
    for word in item:
        kind = draw.choice(kinds) if draw.random() < share else "keep"
        out += {"keep": [word], "change": words(draw, 1), "drop": [], "add": [word, *words(draw, 1)]}[kind]
    return out


def test_edited_copies_are_found_as_by_aligning_everything(spark, documents):
    draw = random.Random(4)
    items = [words(draw, n) for n in (8, 16, 40, 40, 120)]
    texts = []
    for item in items:
        for share in (0.0, 0.1, 0.2, 0.25):
            for kinds in (["change"], ["drop"], ["change", "drop"], ["add"], ["change", "drop", "add"]):
                texts.append([*words(draw, 30), *edited(draw, item, share, kinds), *words(draw, 30)])
    codes = {w: k for k, w in enumerate({w for t in [*items, *texts] for w in t})}
    code = lambda t: np.array([codes[w] for w in t], np.int32)
    expected = {
        (d, i) for i, item in enumerate(items) for d, text in enumerate(texts)
        if align([code(item)], [code(text)])[0] >= 0.5 * len(item)
    }
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEM)
    got = {(r.doc_id, r.item_id) for r in contaminated(documents([" ".join(t) for t in texts]), benchmark).collect()}
    assert got == expected and len(expected) > 70


def test_copies_with_words_added_everywhere_are_found(spark, documents):
    draw = random.Random(6)
    items = [words(draw, n) for n in (4, 5, 6, 7, 9, 10, 12, 15, 24, 60)]
    texts = []
    for item in items:
        spread = [w for i, word in enumerate(item) for w in ([word, *words(draw, 1)] if i % 2 and i < len(item) - 1 else [word])]
        texts.append(" ".join([*words(draw, 9), *spread, *words(draw, 9)]))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEM)
    # Each item also occurs unchanged, so that the n-grams which the added words broke are the rare ones.
    docs = documents([*texts, *(" ".join(t) for t in items)])
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert got == {(d, i) for i in range(len(items)) for d in (i, i + len(items))}


def test_common_phrases_alone_are_not_aligned(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "RARE", 20)
    draw = random.Random(5)
    phrases = [words(draw, 4) for _ in range(3)]
    mixed = lambda: [w for p in phrases for w in [*words(draw, 9), *p]]
    items = [mixed() for _ in range(60)]
    texts = [mixed() for _ in range(60)] + [[*words(draw, 5), *items[7]]]
    original = decontamination._score
    counted = spark.sparkContext.accumulator(0)

    def counting(batches):
        for b in batches:
            counted.add(b.num_rows)
            yield from original(iter([b]))

    monkeypatch.setattr(decontamination, "_score", counting)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEM)
    got = [(r.doc_id, r.item_id) for r in contaminated(documents([" ".join(t) for t in texts]), benchmark).collect()]
    assert got == [(60, 7)] and counted.value < 60


def test_any_column_and_odd_items(spark, documents):
    docs = documents(["the answer is 42 my friend", "漢字仮名交じり文です", None, "", "short one", "nothing here"])
    docs = docs.withColumn("_digest", docs.doc_id).withColumn("digest", docs.doc_id).withColumn("row", docs.doc_id)
    benchmark = spark.createDataFrame([(1, "The answer is: 42!"), (2, "字仮名交"), (3, None), (4, ""), (5, "short"), (5, "short")], ITEM)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r._digest for r in kept.collect()) == [2, 3, 5]
    none = spark.createDataFrame([], ITEM)
    assert drop_contaminated(docs, none).count() == 6 and contaminated(docs.limit(0), benchmark).count() == 0
