"""Personal data in texts: fixed patterns, then identifiers learned from their context.

1. Emails, IPv4 addresses, payment cards and phone numbers are found by pattern.
2. These seeds prove *contexts*, the two words in front of them. A context needs
   ``SUPPORT`` different ones, and they must make up a fair share of what it encloses.
3. Any word behind a proven context is a candidate. Contexts and candidates form a graph
   that is scored in turn: a context by the share of known and credible values among all
   that it encloses, a candidate by the trust in its contexts over all of its occurrences
   anywhere, so that common words drop out.
4. Candidates with a score of ``CONFIDENCE`` are accepted. The other contexts they stand in
   are proven by them, and step 3 is repeated with those.

Between passes over the texts only hashes and counts are kept. Each pass looks for what a
filter of fixed size lets through, and is skipped when there is nothing to look for.

Edge cases: a null text is empty and holds nothing; positions count code points,
the end exclusive; repeated rows get the same spans each; texts may be very long, with or
without spaces; other columns of any name stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patitas.llm.sieve import Sieve
from patitas.llm.store import stored
from patitas.llm.words import LOWER, SPACE, Words, gram_hashes, mix, slices

KINDS = ("email", "ip", "card", "phone")
#: Times that contexts are looked up, and that the graph of one time is scored.
ROUNDS = 2
STEPS = 4
#: Different values that a context must enclose, and the score from which a candidate counts.
SUPPORT = 5
#: Share of known values that a context must have among all it encloses when it is first looked up.
SHARE = 0.5
CONFIDENCE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Bytes between words of a context, and those that belong to no word at its ends.
_BETWEEN = SPACE | np.isin(np.arange(256), list(b",;:=<>\"'|!?[]{}*"))
_EDGE = np.isin(np.arange(256), list(b".()-/"))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping emails, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """IPv4 addresses; longer chains of numbers are read four at a time."""
    for chain in _DOTTED.finditer(text):
        if "." not in chain[0]:
            continue
        parts, at = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield m.span()


def seeds(text: str) -> list[tuple[int, int, str]]:
    """All spans found by pattern, by start, then in the order of ``KINDS``."""
    found = [
        (start, KINDS.index(kind), end)
        for kind, find in zip(KINDS, (emails, addresses, cards, phones))
        for start, end in find(text)
    ]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


class Terms:
    """Hashed words of a text column, and the hash of the two words before each (its context; 0 if there are fewer)."""

    def __init__(self, column: pa.Array):
        self.words = words = Words(column, _BETWEEN)
        for _ in range(3):
            words.end = words.end - (_EDGE[words.data[words.end - 1]] & (words.end > words.start + 1))
            words.start = words.start + (_EDGE[words.data[words.start]] & (words.end > words.start + 1))
        value = words.hashes(LOWER[words.data])
        context = np.zeros(len(value), np.uint64)
        context[2:] = gram_hashes(value, 2)[: max(len(value) - 2, 0)]
        context[np.arange(len(value)) - np.repeat(words.first[:-1], words.counts) < 2] = 0
        self.value, self.context = value.view(np.int64), context.view(np.int64)


def _seed_terms(column: pa.Array, known: list[list[tuple[int, int, str]]]) -> list[list[dict]]:
    """Context, whole value and first word of every seed."""
    out: list[list[dict]] = [[] for _ in known]
    if not any(known):
        return out
    terms = Terms(column)
    for doc, spans in enumerate(known):
        text = column[doc].as_py() if spans else ""
        at, done = terms.words.offsets[doc], 0
        for start, end, kind in spans:
            at, done = at + len(text[done:start].encode()) if start >= done else at - len(text[start:done].encode()), start
            i = int(np.searchsorted(terms.words.end, at, side="right"))
            if i < len(terms.words) and terms.context[i]:
                seed = int.from_bytes(md5(text[start:end].encode()).digest()[:8], "little", signed=True)
                out[doc].append({"context": int(terms.context[i]), "seed": seed, "word": int(terms.value[i]), "kind": kind})
    return out


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    term = pa.struct([("context", pa.int64()), ("seed", pa.int64()), ("word", pa.int64()), ("kind", pa.string())])
    for b in slices(batches):
        known = [seeds(text) if text else [] for text in b.column("text").to_pylist()]
        base = [[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in known]
        terms = _seed_terms(b.column("text"), known)
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), b.column("text_hash"), pa.array(base, pa.list_(span)), pa.array(terms, pa.list_(term))],
            names=["doc_id", "text_hash", "base", "terms"],
        )


def _counted(*keys: np.ndarray) -> list[np.ndarray]:
    """Distinct combinations of the keys and how often each occurs."""
    code = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        code = mix(code * np.uint64(31) + key.view(np.uint64))
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    return [*(key[first] for key in keys), n]


def _pairs(batches: Iterator[pa.RecordBatch], known: Sieve, side: str) -> Iterator[pa.RecordBatch]:
    """Words with their contexts where one ``side`` of the pair may be known."""
    for b in slices(batches):
        terms = Terms(b.column("text"))
        hit = (terms.context != 0) & known.may_hold(getattr(terms, side))
        yield pa.RecordBatch.from_arrays([*map(pa.array, _counted(terms.context[hit], terms.value[hit]))], names=["context", "value", "n"])


def _occurrences(batches: Iterator[pa.RecordBatch], known: Sieve, side: str) -> Iterator[pa.RecordBatch]:
    """How often words, or contexts with a word behind them, occur that may be known."""
    for b in slices(batches):
        keys = getattr(Terms(b.column("text")), side)
        yield pa.RecordBatch.from_arrays([*map(pa.array, _counted(keys[known.may_hold(keys)]))], names=[side, "n"])


def _places(batches: Iterator[pa.RecordBatch], known: Sieve) -> Iterator[pa.RecordBatch]:
    """Where words that may be known stand, in code points."""
    for b in slices(batches):
        terms = Terms(b.column("text"))
        words, hit = terms.words, np.flatnonzero(known.may_hold(terms.value))
        points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        doc = np.searchsorted(words.first, hit, side="right") - 1
        zero = points[words.offsets[doc]]
        places = [(points[x[hit]] - zero).astype(np.int32) for x in (words.start, words.end)]
        yield pa.RecordBatch.from_arrays(
            [b.column("text_hash").take(pa.array(doc)), *map(pa.array, (*places, terms.value[hit]))], names=["text_hash", "start", "end", "value"]
        )


def score_values(edges: DataFrame, contexts: DataFrame, totals: DataFrame) -> DataFrame:
    """``value``, ``kind`` and ``score`` of candidates.

    ``edges`` has how often (``n``) a ``value`` stands in a ``context``, ``contexts`` the ``kind`` of
    each and how many of its values are ``known``, ``totals`` how often a candidate occurs anywhere.
    """
    size = edges.groupBy("context").agg(F.sum("n").alias("size"))
    contexts = stored(contexts.join(size, "context"), "sized-contexts")
    edges = stored(edges.join(totals.withColumnRenamed("n", "total"), "value"), "candidate-edges")
    values = None
    for _ in range(STEPS):
        if values is None:
            trust = contexts.withColumn("trust", F.least(F.col("known") / F.col("size"), F.lit(1.0)))
        else:
            more = edges.join(values.select("value", "score"), "value").groupBy("context").agg(F.sum(F.col("n") * F.col("score")).alias("more"))
            credible = F.col("known") + F.coalesce("more", F.lit(0.0))
            trust = contexts.join(more, "context", "left").withColumn("trust", F.least(credible / F.col("size"), F.lit(1.0)))
        values = stored(
            edges.join(trust.select("context", "kind", "trust"), "context").groupBy("value")
            .agg((F.sum(F.col("n") * F.col("trust")) / F.any_value("total")).alias("score"), F.max(F.struct("trust", "kind"))["kind"].alias("kind")),
            "value-scores",
        )
    return values


def learned_values(texts: DataFrame, terms: DataFrame, confidence: float = CONFIDENCE) -> DataFrame | None:
    """``value`` and ``kind`` of words accepted by their contexts, from the ``terms`` of seeds; None if there are none."""
    scan = lambda function, known, schema, *more: texts.mapInArrow(lambda it: function(it, known, *more), schema)
    pair = "context bigint, value bigint, n bigint"
    # Whose first word is a seed's is no candidate.
    seeds_ = stored(terms.groupBy("context", "kind", "seed", "word").agg(F.count("*").alias("n")), "seed-contexts")

    def proven(found: DataFrame, by: str) -> DataFrame:
        """Contexts with enough different values of their main kind."""
        kinds = found.groupBy("context", "kind").agg(F.count_distinct(by).alias("different"), F.sum("n").alias("known"))
        best = kinds.groupBy("context").agg(F.max(F.struct("known", "different", "kind")).alias("best"))
        return best.filter(F.col("best.different") >= SUPPORT).select("context", "best.kind", "best.known")

    contexts, edges, accepted = stored(proven(seeds_, "seed"), "proven-contexts"), None, None
    new = contexts
    for turn in range(ROUNDS):
        if new.isEmpty():
            break
        # Common word pairs stand before anything, a few seeds included, and tell nothing. They are
        # told by their number alone, before what stands behind them is read.
        sizes = scan(_occurrences, Sieve(new, "context"), "context bigint, n bigint", "context").groupBy("context").agg(F.sum("n").alias("size"))
        telling = stored(sizes.join(new, "context").filter(F.col("known") >= SHARE * F.col("size")).select("context"), "telling-contexts")
        if telling.isEmpty():
            break
        behind = scan(_pairs, Sieve(telling, "context"), pair, "context").groupBy("context", "value").agg(F.sum("n").alias("n"))
        behind = behind.join(telling, "context")
        edges = stored(behind if edges is None else behind.unionByName(edges), "telling-values")
        candidates = stored(edges.select("value").distinct().join(seeds_.select(F.col("word").alias("value")), "value", "left_anti"), "candidates")
        if candidates.isEmpty():
            break
        totals = scan(_occurrences, Sieve(candidates, "value"), "value bigint, n bigint", "value").groupBy("value").agg(F.sum("n").alias("n"))
        scores = score_values(edges, contexts, totals.join(candidates, "value"))
        accepted = stored(scores.filter(F.col("score") >= confidence), "accepted-values")
        if accepted.isEmpty() or turn == ROUNDS - 1:
            break
        elsewhere = scan(_pairs, Sieve(accepted, "value"), pair, "value").join(accepted, "value")
        new = stored(proven(elsewhere, "value").join(contexts, "context", "left_anti"), "new-contexts")
        # Their values are candidates still; what they prove is counted by the scores.
        contexts = stored(contexts.unionByName(new.withColumn("known", F.lit(0).cast("bigint"))), "proven-contexts")
    return accepted


def find_personal_data(docs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """``doc_id``, ``text_hash`` and the spans ``base`` (by pattern) and ``added`` (by context) of every document."""
    schema = (
        "doc_id bigint, text_hash bigint, base array<struct<start:int,end:int,kind:string>>, "
        "terms array<struct<context:bigint,seed:bigint,word:bigint,kind:string>>"
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = stored(texts.mapInArrow(_found, schema), "mentions")
    texts = texts.select("text_hash", "text")
    values = learned_values(texts, found.select(F.inline("terms")), confidence)
    found = found.drop("terms")
    if values is None or values.isEmpty():
        return found.withColumn("added", F.lit(None).cast("array<struct<start:int,end:int,kind:string>>"))
    known = Sieve(values, "value")
    added = (
        texts.mapInArrow(lambda it: _places(it, known), "text_hash bigint, start int, end int, value bigint").join(values, "value")
        .groupBy("text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("added"))
    )
    apart = lambda a: ~F.exists("base", lambda s: (s["start"] < a["end"]) & (s["end"] > a["start"]))
    joined = found.join(stored(added, "added"), "text_hash", "left").withColumn("added", F.filter("added", apart))
    return joined.withColumn("added", F.when(F.size("added") > 0, F.col("added")))


def _order(span: Column) -> Column:
    place = F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])
    return F.struct(span["start"].alias("start"), place.alias("place"), span["end"].alias("end"), span["kind"].alias("kind"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by start and then in the order of ``KINDS``."""
    write = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(F.transform(spans, _order)), write), ",")


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    for b in slices(batches):
        out = []
        for text, spans in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
            if text and spans:
                parts, done = [], 0
                for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= done:
                        parts += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
                    done = max(done, s["end"])
                text = "".join(parts) + text[done:]
            out.append(text)
        yield pa.RecordBatch.from_arrays([b.column("rest"), pa.array(out, pa.string())], names=["rest", "text"])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars`` brought up to date."""
    found = find_personal_data(docs).filter("size(base) > 0 or added is not null")
    spans = F.concat("base", F.coalesce("added", F.expr("array()").cast("array<struct<start:int,end:int,kind:string>>")))
    # Equal texts have equal spans, so one row per text is enough.
    found = found.groupBy("text_hash").agg(F.any_value(spans).alias("spans"))
    # Other columns may have any name, so they travel in one.
    rest = docs.select(F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("rest"), "text", F.xxhash64("text").alias("text_hash"))
    rows = rest.hint("merge").join(stored(found, "spans"), "text_hash", "left").select("rest", "text", "spans")
    masked = rows.mapInArrow(_masked, T.StructType([rest.schema["rest"], T.StructField("text", T.StringType())]))
    columns = []
    for c in docs.columns:
        length = F.length("text").cast(docs.schema[c].dataType) if c == "n_chars" else F.col("rest").getField(c)
        columns.append(F.col("text") if c == "text" else length.alias(c))
    return masked.select(*columns)


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document of ``documents``: counts by kind and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    none = F.expr("array()").cast("array<struct<start:int,end:int,kind:string>>")
    return find_personal_data(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.concat("base", F.coalesce("added", none))).alias("spans"),
    )
