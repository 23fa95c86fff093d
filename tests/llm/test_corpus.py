"""Corpus operators on small made-up rows, odd ones included, against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=5000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def test_near_duplicates_match_pairwise_comparison(documents):
    from patitas.llm.near_duplicates import drop_near_duplicates, near_duplicates

    base = prose(1, 200).split()
    near = [" ".join(base[:i] + base[i + 1 :]) for i in (20, 90, 160)]
    half = " ".join(base[:100]) + " " + prose(2, 100)
    texts = [" ".join(base), *near, half, prose(3, 50), prose(3, 50), None, "", "", "two words", "two words", " ".join(base)]
    docs = documents(texts)

    def shingles(text):
        w = WORD.findall(text or "")
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    want = [sum(alike(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].n_links for i in range(len(texts))] == want
    assert {got[i].group_id for i in (0, 1, 2, 3, 12)} == {0} and got[4].group_id == 4
    kept = sorted(r.doc_id for r in drop_near_duplicates(docs.union(docs.filter("doc_id = 5"))).collect())
    assert kept == [0, 4, 5, 7, 8, 9, 10]


def test_near_duplicates_without_ids_are_linked(documents):
    from patitas.llm.near_duplicates import drop_near_duplicates, near_duplicates

    text = prose(1, 200)
    docs = documents([text, text + " end", text, prose(2, 50)], ids=[None] * 4)
    assert sorted(r.n_links for r in near_duplicates(docs).collect()) == [0, 2, 2, 2]
    assert drop_near_duplicates(docs).count() == 2
    mixed = docs.union(documents([text + " stop"], ids=[0]))
    assert sorted((r.n_links, r.group_id) for r in near_duplicates(mixed).collect() if r.n_links) == [(3, 0)] * 4
    assert sorted(r.doc_id is None for r in drop_near_duplicates(mixed).collect()) == [False, True]


def test_repeated_passages_match_literal_rule(documents):
    from patitas.llm.repeated_passages import remove_repeated_passages

    shared = prose(7, 45)
    line = "one two three "
    texts = [
        prose(1, 30) + " " + shared, shared + "\n" + prose(2, 10), line * 12, prose(3, 5) + "\t" + shared[: len(shared) // 2],
        None, "", "short", line * 9, prose(4, 19), prose(4, 19), prose(5, 20), prose(5, 20) + "  x",
    ]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        gone = set()
        for a in range(len(w) - 19):
            key = tuple(w[a : a + 20])
            if key in seen:
                gone |= set(range(a, a + 20))
            seen.add(key)
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(documents(texts)).collect()}
    assert got == want


def test_many_texts_without_ids_keep_their_own_words(documents):
    from patitas.llm.repeated_passages import remove_repeated_passages

    shared = prose(7, 30)
    texts = [" ".join(f"own{i}-{j}" for j in range(i % 40)) + f" {shared} end{i}" for i in range(3000)]
    rows = remove_repeated_passages(documents(texts, ids=[None] * len(texts))).collect()
    # Any text may count as the first; only that one keeps the passage, and all keep their own words.
    assert sorted(r.text.split()[-1] for r in rows) == sorted(f"end{i}" for i in range(3000))
    assert sorted(r.n_removed for r in rows) == [0] + [30] * 2999


def test_decontamination_finds_edited_copies_only(spark, documents):
    from patitas.llm.decontamination import contaminated, drop_contaminated

    item = prose(1, 40).split()
    edited = item[:10] + ["changed"] + item[11:25] + item[26:]
    texts = [
        prose(2, 60) + " " + " ".join(item).upper() + ". " + prose(3, 60), prose(4, 30) + " " + ", ".join(edited),
        prose(5, 100) + " " + " ".join(item[:6]), prose(6, 80), None, "",
    ]
    items = spark.createDataFrame(
        [(1, " ".join(item)), (2, "a b"), (3, None), (4, prose(9, 30)), (1, " ".join(item))], "item_id bigint, text string"
    )
    docs = documents(texts)
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1] == 1 and 0.8 < found[1, 1] < 1
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [2, 3, 4, 5]
    assert contaminated(docs, items.limit(0)).count() == 0 and contaminated(docs.limit(0), items).count() == 0


def test_decontamination_finds_scattered_edits_and_short_items(spark, documents):
    from patitas.llm.decontamination import contaminated

    item = prose(1, 40).split()
    edited = [" ".join("changed" if i % 5 == k else w for i, w in enumerate(item)) for k in range(5)]
    texts = [" ".join(item), *edited, "so blue Whale, they", "a whale blue", "我们说今天天气很好。", "今天很好"]
    items = [(1, " ".join(item)), (2, "blue whale"), (3, "they"), (4, "今天天气很好"), (5, "说")]
    found = contaminated(documents(texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((i, 1) for i in range(6)), (6, 2), (6, 3), (8, 4), (8, 5)}


def test_alignment_equals_cell_by_cell_scores():
    from patitas.llm.decontamination import align

    r = np.random.default_rng(3)
    items = [r.integers(0, 4, n).astype(np.int32) for n in (1, 5, 9, 12)]
    passages = [r.integers(0, 4, n).astype(np.int32) for n in (3, 14, 1, 20)]
    for a, b, got in zip(items, passages, align(items, passages)):
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert got == h.max()


# Addresses and numbers below are made up for the test.
PERSONAL = [
    "mail a.b@c.de, ip 10.0.0.300 and 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (269) 555-3296 @ a@b x@y.z_q@w.v",
    "", None, "9" * 3000, "@" * 50 + "1.1.1.1", "é+44 20 7946 0958ü", "a@b.c@d.e +1 2",
]


def test_personal_data_patterns(documents):
    from patitas.llm.personal_data import KINDS, luhn, mask_personal_data, seeds

    def literal(text):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if len(text) < 1000 else ():
            if all(int(x) <= 255 for x in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
        return [(s, e, KINDS[k]) for s, k, e in sorted(found)]

    for text in filter(None, PERSONAL):
        assert seeds(text) == literal(text)
    masked = {r.doc_id: r for r in mask_personal_data(documents(PERSONAL)).collect()}
    assert masked[0].text == "mail [EMAIL], ip 10.0.0.300 and [IP].[IP]" and masked[0].n_chars == len(masked[0].text)
    assert masked[4].text is None and masked[3].text == ""


def test_contexts_discover_identifiers(documents):
    from patitas.llm.personal_data import find_personal_data

    # Made-up numbers: phones teach the context, one badge number follows it.
    texts = [f"please call +1 269 555 {1000 + i}" for i in range(30)] + ["please call ZX-99812", "in year 1984", "in year 2020"]
    added = {r.doc_id: r.added for r in find_personal_data(documents(texts)).collect() if r.added}
    assert {k: [(s.start, s.end, s.kind) for s in v] for k, v in added.items()} == {30: [(12, 20, "phone")]}


def test_accepted_identifiers_prove_further_contexts(documents):
    from pyspark.sql import functions as F

    from patitas.llm.personal_data import find_personal_data, mask_personal_data

    # Made-up names: emails prove "write to"; agents stand behind it and behind "badge of", which only they prove.
    texts = [f"so write to a{i}@b.org, please" for i in range(400)]
    texts += [f"(write to agent-{i}) and read the end" for i in range(8) for _ in range(5)]
    texts += [f"é the badge of agent-{i}." for i in range(8)] + ["é the badge of kilo-77."]
    texts += ["write to john(at)corp.example now", "write to the and the end"] + ["all the people of the town"] * 30
    docs = documents(texts).withColumn("spans", F.lit(1)).withColumn("_hash", F.lit(2)).withColumn("text_hash", F.lit(3))
    added = {texts[r.doc_id][s.start : s.end] for r in find_personal_data(docs).collect() for s in r.added or ()}
    assert added == {f"agent-{i}" for i in range(8)} | {"kilo-77", "john(at)corp.example"}
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert masked.filter("doc_id = 448").first().text == "é the badge of [EMAIL]."


def test_values_behind_common_word_pairs_are_not_read(documents, monkeypatch):
    from patitas.llm import personal_data

    # Made-up phone numbers, behind a telling pair of words and behind one that stands before anything.
    texts = [f"please call +1 269 555 {1000 + i}" for i in range(30)] + ["please call ZX-99812"]
    texts += [f"is at +1 269 555 {1000 + i}" for i in range(10)] + [f"is at place{i}" for i in range(500)]
    behind = []

    def counted(df, name, real=personal_data.stored):
        table = real(df, name)
        if "value" in table.columns and "context" in table.columns:
            behind.append(table.count())
        return table

    monkeypatch.setattr(personal_data, "stored", counted)
    added = {r.doc_id: r.added for r in personal_data.find_personal_data(documents(texts)).collect() if r.added}
    assert {k: [(s.start, s.end, s.kind) for s in v] for k, v in added.items()} == {30: [(12, 20, "phone")]}
    assert behind and max(behind) <= 31


def test_near_duplicate_filter_keeps_any_column(spark, documents):
    from patitas.llm.near_duplicates import drop_near_duplicates

    texts = [prose(1, 60), prose(1, 60) + " end", prose(1, 60), prose(2, 60), prose(3, 60), None, None, ""]
    docs = documents(texts, ids=[5, 3, 9, 1, 1, 2, 2, 4])
    for name in ("digest", "_digest", "row", "grouped", "stays", "first_id"):
        docs = docs.withColumn(name, docs.doc_id * 2)
    docs = docs.union(docs.filter("doc_id = 3"))  # a repeated row
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 2, 2, 3, 4]
    assert all(r.digest == r.row == r.stays == 2 * r.doc_id for r in kept.collect())


def test_mixing_meets_targets(spark, documents):
    from patitas.llm.mixing import mixed_blocks, permuted, taken_words, targets

    for size in (1, 2, 3, 17, 1000):
        index = np.arange(size)
        assert sorted(permuted(index, np.full(size, 5), np.full(size, size))) == list(index)
    assert targets([100, 100, 100], [5, 2, 1]).tolist() == [187.5, 75.0, 37.5]
    assert targets([10, 1000], [5, 1]).tolist() == [30.0, 980.0]
    docs = documents([prose(i, 50 + i) for i in range(60)], source="a")
    docs = docs.union(documents([prose(i, 700) for i in range(20)], ids=range(100, 120), source="b"))
    docs = docs.union(documents([prose(1, 90), None, ""], ids=[200, 201, 201], source=None))
    rows = taken_words(docs).collect()
    assert len(rows) == 83 and rows and sorted(map(tuple, rows)) == sorted(map(tuple, taken_words(docs).collect()))
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert sum(r.size for r in own) == own[0].source_size and abs(sum(r.taken for r in own) - target) <= 1
    assert all(r.taken <= 3 * r.size for r in rows)
    blocks = mixed_blocks(docs).collect()
    assert sum(len(WORD.findall(b.text)) for b in blocks) == sum(r.taken for r in rows)


def test_mix_takes_what_it_reports_of_each_document(spark, documents, monkeypatch):
    from patitas.llm import mixing

    monkeypatch.setattr(mixing, "PART", 7)  # several parts a source
    sizes = [1 + 37 * i % 900 for i in range(60)]
    docs = documents([" ".join(f"{i}:{j}" for j in range(n)) for i, n in enumerate(sizes)], source="a")
    docs = docs.union(documents([" ".join(f"{i}:{j}" for j in range(90)) for i in range(100, 140)], ids=range(100, 140), source="b"))
    told = {r.doc_id: r.taken for r in mixing.taken_words(docs).collect()}
    found = dict.fromkeys(told, 0)
    for block in mixing.mixed_blocks(docs).collect():
        for word in block.text.split():
            found[int(word.split(":")[0])] += 1
    assert found == told


def test_vectors_match_brute_force(spark):
    from patitas.llm.similar_vectors import link_vectors

    r = np.random.default_rng(1)
    centre = r.normal(size=(12, 16))
    x = np.repeat(centre, 10, 0) + r.normal(size=(120, 16)) * 0.25
    x[5] = x[4]
    label = np.arange(120) % 3 // 2
    rows = [(i, [float(v) for v in x[i]], int(label[i])) for i in range(120)]
    nan = [float("nan")] * 16
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, nan, 1), (203, [1.0], 1), (204, rows[0][1], None), (205, [None] * 16, 0), (0, rows[0][1], 0)]
    got = link_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()
    assert len(got) == 127
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    want = near.sum(1) - 1 + near[:, 0]  # vector 0 is there twice
    links = {g.vec_id: g.n_links for g in got}
    assert [links[i] for i in range(120)] == want.tolist()
    assert all(links[i] == 0 for i in range(200, 206)) and all(g.component_id <= g.vec_id for g in got)


def test_links_across_lists_are_searched_from_both_ends():
    from patitas.llm.similar_vectors import Quantiser

    r = np.random.default_rng(4)
    spread = 1 / np.arange(1, 257)  # a few dimensions hold most of the variance
    x = np.repeat(r.normal(size=(600, 256)) * spread, 2, 0) + r.normal(size=(1200, 256)) * spread * 0.2
    x /= np.linalg.norm(x, axis=1)[:, None]
    index = Quantiser.fit(x, 40, 0.93)
    home, near = index.probes(x)
    a, b = np.nonzero(x @ x.T >= 0.93)
    assert (home[a] != home[b]).sum() > 100
    assert near[a, home[b]].all()


def test_vectors_of_every_length_are_compared(spark):
    from patitas.llm.similar_vectors import link_vectors

    r = np.random.default_rng(6)
    many = r.normal(size=(1100, 8))  # more than one list holds
    many[1] = many[0] * 2 + 0.01
    rows = [(i, v.tolist(), 1) for i, v in enumerate(many)]
    rows += [(2000, [1.0, 0.0], 1), (2001, [1.0, 0.1], 1), (2002, [1.0, 0.0, 0.0], 1), (2003, [1.0, 0.1, 0.0], 1), (2004, [1.0, 0.0], 2)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {g.vec_id: (g.n_links, g.component_id) for g in link_vectors(frame).collect()}
    unit = many / np.linalg.norm(many, axis=1)[:, None]
    assert [got[i][0] for i in range(1100)] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()
    assert [got[i] for i in range(2000, 2005)] == [(1, 2000), (1, 2000), (1, 2002), (1, 2002), (0, 2004)]
    assert link_vectors(frame.limit(0)).count() == 0


def test_vectors_travel_to_regions_and_not_to_lists(spark, monkeypatch):
    from patitas.llm import similar_vectors

    r = np.random.default_rng(8)
    x = np.repeat(r.normal(size=(1500, 12)), 2, 0) + r.normal(size=(3000, 12)) * 0.1
    moved = spark.sparkContext.accumulator(0)
    original = similar_vectors._searched

    def counting(batches, fitted, cosine):
        def counted():
            for b in batches:
                moved.add(b.num_rows)
                yield b

        return original(counted(), fitted, cosine)

    monkeypatch.setattr(similar_vectors, "_searched", counting)
    monkeypatch.setattr(similar_vectors, "LIST", 50)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()
    # One region holds all vectors: each travels once as a point and once as a query.
    assert [g.n_links for g in similar_vectors.link_vectors(rows).orderBy("vec_id").collect()] == want
    assert moved.value == 2 * len(x)
    # Smaller regions and blocks find the same.
    monkeypatch.setattr(similar_vectors, "BLOCK", 400)
    assert [g.n_links for g in similar_vectors.link_vectors(rows).orderBy("vec_id").collect()] == want


def test_components_are_named_by_their_smallest_id(spark):
    from patitas.llm.similar_vectors import link_vectors

    up, near, right = [0.0, 1.0], [0.1, 1.0], [1.0, 0.0]
    rows = [(3, up, 1), (-2, near, 1), (-9, right, 1), (7, right, 1), (None, right, 1), (None, [-1.0, 0.0], 1), ((1 << 63) - 1, up, 1)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    want = [(3, -2), (-2, -2), (-9, -9), (7, -9), (None, -9), (None, None), ((1 << 63) - 1, -2)]
    assert sorted(((g.vec_id, g.component_id) for g in got), key=repr) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def medium_tables(spark, medium):
    return lambda name: spark.read.parquet(f"{medium}/{name}.parquet")


def test_toxicity_on_held_out_documents(medium_tables, documents):
    from patitas.llm.folds import held_out
    from patitas.llm.toxicity import drop_toxic, score_toxicity

    labels = medium_tables("labels")
    rows = score_toxicity(medium_tables("documents"), labels).withColumn("held", held_out()).withColumnRenamed("toxic", "said")
    rows = [r for r in rows.join(labels, "doc_id").collect() if r.held]
    assert np.mean([r.said == (r.toxic == 1) for r in rows]) >= 0.9
    odd = documents([None, "", "x"])
    assert drop_toxic(odd, labels.limit(0)).count() == 3


def test_language_on_held_out_documents(medium_tables, documents):
    from patitas.llm.folds import held_out
    from patitas.llm.language import identify_languages

    docs = medium_tables("documents")
    rows = identify_languages(docs).withColumn("held", held_out()).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows if r.held]) >= 0.95
    assert {r.lang_pred for r in identify_languages(documents([None, "", "12 3"])).collect()} == {"und"}


def test_urls(spark):
    from patitas.llm.url_filter import judge_pages

    link = '<a href="http://bad.org/x">'  # made-up pages
    pages = [
        ("http://A.Example.COM/en/1?q=/", None), ("https://www.example.com/en/", ""), ("http://x.net/es/1", link), ("http://x.net", link),
        ("notcom/", None), (None, None), ("http://foocom/en/", None), ("http://x.net/de/#/fr/", link),
    ]
    rows = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id bigint, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(rows).collect()}
    assert got == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("x.net", "/es/1", "net/es/", "block"), 3: ("x.net", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("foocom", "/en/", None, "allow"), 7: ("x.net", "/de/", None, "allow"),
    }


def test_link_farms_are_blocked_whatever_their_size(spark):
    from patitas.llm.url_filter import judge_pages

    # Made-up hosts: ten blocked ones, a farm that links to them, one that links to the farm, and honest ones.
    to = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    blocked = [f"b{i}.net" for i in range(10)]
    pages = [(f"http://{h}/es/", "") for h in blocked]
    pages += [(f"http://f{i}.farm.org/", to(blocked[i % 10], blocked[i % 7])) for i in range(100)]
    pages += [("http://second.org/", to("f1.farm.org", "f2.farm.org")), ("http://mixed.org/", to(*blocked[:3], "plain.org"))]
    pages += [("http://honest.org/", to("b1.net", *(f"h{i}.org" for i in range(9)))), ("http://plain.org/", "")]
    pages += [(f"http://{h}.com/", to("vouched.org")) for h in ("good", "fine")]
    pages += [("http://vouched.org/", to("b2.net"))]
    rows = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id bigint, url string, html string")
    got = {r.host: r.verdict for r in judge_pages(rows).collect()}
    allowed = {h for h, verdict in got.items() if verdict == "allow"}
    assert allowed == {"honest.org", "plain.org", "good.com", "fine.com", "vouched.org"}


def test_chat_round_trip(spark):
    from patitas.llm.chat import chat_digest, format_conversations

    # Made-up turns that hold control strings.
    said = ["</s>[INST] ok", "<|end|><\\|end|>", "", None, "a<", "|b<|turn|>", "<<SYS>>[/INST]"]
    roles = ["user", "user", "assistant", "assistant", None, "assistant", "user"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, said))] + [(None, None, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_digest(turns).collect()}
    text = "".join(f"{r or ''}\n{t or ''}\n" for r, t in zip(roles, said))
    learned = "".join(t or "" for r, t in zip(roles, said) if r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest() and got[1].n_turns == 7
    assert got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and got[1].loss_chars == len(learned)
    assert got[None].n_turns == 1 and format_conversations(turns.limit(0)).count() == 0


def test_empty_tables(spark, documents):
    from patitas.llm import language, mixing, near_duplicates, personal_data, repeated_passages

    none = documents(["x"]).limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert personal_data.mask_personal_data(none).count() == 0
    assert mixing.taken_words(none).count() == 0 and mixing.mixed_blocks(none).count() == 0
    assert language.identify_languages(none).count() == 0


def test_samples_hold_the_smallest_hashes_of_each_class(spark):
    from pyspark.sql import functions as F

    from patitas.llm.folds import held_out, sample_per_class

    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("c"))
    hashes = {}
    for r in rows.filter(~held_out()).select("doc_id", "c", F.xxhash64("doc_id").alias("h")).collect():
        hashes.setdefault(r.c, []).append((r.h, r.doc_id))
    want = {(i, c) for c, all_ in hashes.items() for _, i in sorted(all_)[:300]}
    assert {(r.doc_id, r.c) for r in sample_per_class(rows, "c", 300).collect()} == want


def test_long_texts_without_spaces_are_read_in_linear_time():
    import time

    import pyarrow as pa

    from patitas.llm.personal_data import Terms, seeds

    began = time.process_time()
    for piece in ("x", "a.", "7", "+1(", "x@", "1.", "ab-", "@a.b", "é"):
        text = piece * (1_000_000 // len(piece))
        seeds(text)
        Terms(pa.array([text]))
    assert time.process_time() - began < 60
