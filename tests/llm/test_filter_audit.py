"""The filter audit against applying the filters one after the other."""

import random
import re
from collections import Counter
from itertools import permutations

from patitas.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text):
    words = WORD.findall(text)
    return {
        name
        for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
        }.items()
        if fails
    }


def one_by_one(rows, good, toxic):
    """Apply every order of the filters to ``rows`` of (doc_id, text, part)."""
    first = {}
    for i, text, _ in rows:
        first[text] = min(first.get(text, i), i)
    fails = {row: failed(row[1]) | ({"E"} if row[0] > first[row[1]] else set()) for row in rows}
    out, removals = {}, Counter()
    for part in {p for *_, p in rows}:
        own = [r for r in rows if r[2] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in fails[r]], [r for r in left if name not in fails[r]]
                removals[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in fails[r] for r in own) - len(gone),
                    sum(fails[r] == {name} for r in own),
                    sum(r[0] in good for r in gone),
                    sum(r[0] in toxic for r in gone),
                )
    return {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_audit_matches_filtering(spark, documents):
    draw = random.Random(5)
    texts = []
    for _ in range(120):
        words = [draw.choice("abcdefgh") * draw.randint(1, 40) for _ in range(draw.choice([5, 199, 200, 260]))]
        text = draw.choice([" ", "\n", "\x0b "]).join(words)
        texts.append(text + draw.choice(["", "", " $", " " + "X" * 300]))
    texts += [None, "", *draw.choices(texts, k=80)]
    langs = [draw.choice(["en", "de", None]) for _ in texts]
    ids = list(range(len(texts)))
    draw.shuffle(ids)
    rows = [(i, t, p, i % 2, i % 3) for i, t, p in zip(ids, texts, langs)]
    # Columns named like intermediate ones are ignored.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, fails int, digest int")
    labels = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in ids[::2]], "doc_id bigint, quality int, toxic int")
    good = {i for i in ids[::2] if i % 2 == 1}
    toxic = {i for i in ids[::2] if i % 3 == 2}
    expected = one_by_one([(i, t or "", p or "") for i, t, p, *_ in rows], good, toxic)
    got = {
        (r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
        for r in audit_filters(docs, labels).collect()
    }
    assert got == expected


def test_repeated_rows_are_not_copies_of_each_other(spark, documents):
    docs = documents(["same", "same", "same"], [4, 4, 9])
    labels = spark.createDataFrame([(4, 1, None), (4, None, 1)], "doc_id bigint, quality int, toxic int")
    step = audit_filters(docs, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (step.kept, step.removed, step.good_lost, step.toxic_lost) == (2, 1, 0, 0)
    step = audit_filters(docs, labels).filter("filter_order = 'ABCDE' and step = 1").first()
    assert (step.kept, step.removed, step.good_lost, step.toxic_lost) == (0, 3, 2, 2)


def test_empty_tables(spark, documents):
    assert audit_filters(documents([]), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
