"""Allows or blocks web pages by URL rules and by how their hosts are linked.

A rule names a host, with all its subdomains, and the start of a path; the
longest rule that fits decides. Pages without a rule are judged by their host:
trust spreads along links from hosts whose pages a rule allows (personalised
PageRank), distrust against the links from hosts with blocked pages, since a host
answers for what it links to. It takes over the mean distrust of its links'
targets, however many others link there, so a large link farm fares no better than
a single host. Hosts also link with their parent domain, which vouches for them;
distrust among them is a mean of its own, so it isn't thinned out either. A host is
blocked where distrust outweighs both trust and ``LIMIT``.

Only DataFrame expressions run on the data.

Edge cases: a null URL or one without ``://`` has an empty host and path, fits no
rule and is allowed; null HTML has no links; repeated pages are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.llm.store import stored

#: Rules as (verdict, host and path).
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.7
#: Share of its targets' distrust that a linking host takes over. With ``LIMIT``, this blocks
#: hosts with three in five links to blocked hosts, and farms that link there over four steps.
BLAME = 0.85
ROUNDS = 12
#: Distrust from which a host is blocked; 1 is a host of blocked pages only.
LIMIT = 0.5
_URL = r"://([^/?#]*)([^?#]*)"
_LINK = r"(?i)(?:href|src)\s*=\s*[\"']?\s*[a-z][a-z0-9+.-]*://([^/?#\"'\s<>]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL, both empty where there is no ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _UPPER, _LOWER), F.regexp_extract(text, _URL, 2)


def first_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``src``, ``dst``, whether one is the other's ``parent``, and their number ``n``."""
    linked = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    links = pages.select(F.col("host").alias("src"), linked.alias("dst"))
    links = links.withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    links = links.groupBy("src", "dst").agg(F.count("*").alias("n"))
    parent = F.regexp_extract("src", r"^[^.]+\.([^.]+\..+)$", 1)
    family = pages.select(F.col("host").alias("src")).distinct().select("src", parent.alias("dst"), F.lit(1).alias("n"))
    family = family.union(family.select("dst", "src", "n"))
    both = links.withColumn("parent", F.lit(False)).unionByName(family.distinct().withColumn("parent", F.lit(True)))
    return both.filter((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != ""))


def host_trust(pages: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING, blame: float = BLAME) -> DataFrame:
    """``trust`` and ``distrust`` per host, from pages with ``host``, ``html`` and the rules' ``ruled`` verdict."""
    part = lambda verdict: F.avg((F.coalesce("ruled", F.lit("")) == verdict).cast("double"))
    seeds = stored(pages.groupBy("host").agg(part("allow").alias("good"), part("block").alias("bad")), "host-seeds")
    links = stored(host_links(pages), "host-links")
    zero = F.lit(0.0)
    total = links.groupBy("src").agg(F.sum("n").alias("total"), F.sum(F.when(F.col("parent"), F.col("n"))).alias("kin"))
    links = links.join(total, "src")
    others = F.col("total") - F.coalesce("kin", F.lit(0))
    # Trust follows a link and is shared out; distrust goes back along it as part of the linking host's mean.
    forth = links.select(
        F.col("src").alias("at"), F.col("dst").alias("to"), (F.col("n") / F.col("total")).alias("forth"),
        zero.alias("linked"), zero.alias("akin"),
    )
    back = links.select(
        F.col("dst").alias("at"), F.col("src").alias("to"), zero.alias("forth"),
        F.when(~F.col("parent"), F.col("n") / others).otherwise(zero).alias("linked"),
        F.when(F.col("parent"), F.col("n") / F.col("kin")).otherwise(zero).alias("akin"),
    )
    steps = stored(
        forth.union(back).groupBy("at", "to").agg(*(F.sum(c).alias(c) for c in ("forth", "linked", "akin"))), "steps"
    )
    everyone = steps.select(F.col("to").alias("host"), zero.alias("good"), zero.alias("bad")).distinct()
    seeds = stored(seeds.union(everyone).groupBy("host").agg(F.max("good").alias("good"), F.max("bad").alias("bad")), "seeds")
    scores = seeds.select("host", F.col("good").alias("trust"), F.col("bad").alias("distrust"))
    for i in range(rounds):
        moved = (
            steps.join(scores, F.col("at") == F.col("host"))
            .groupBy("to")
            .agg(
                F.sum(F.col("trust") * F.col("forth")).alias("t"),
                F.greatest(*(F.sum(F.col("distrust") * F.col(c)) for c in ("linked", "akin"))).alias("d"),
            )
        )
        scores = seeds.join(moved, F.col("host") == F.col("to"), "left").select(
            "host",
            ((1 - damping) * F.col("good") + damping * F.coalesce("t", zero)).alias("trust"),
            F.greatest("bad", blame * F.coalesce("d", zero)).alias("distrust"),
        )
        if i % 4 == 3 or i == rounds - 1:
            scores = stored(scores, "host-scores")
    # An unlinked host keeps its own share of allowed pages.
    return scores.select("host", (F.col("trust") / (1 - damping)).alias("trust"), "distrust")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, limit: float = LIMIT) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits (or null), ``verdict``, and the host's scores."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, ruled = first_rule(rules, F.col("host"), F.col("path"))
    pages = pages.select("*", rule.alias("rule"), ruled.alias("ruled"))
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > limit)
    return pages.drop("html").join(host_trust(pages), "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )


def url_report(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every URL in ``pages``."""
    return judge_pages(spark.read.parquet(f"{tables}/pages.parquet"))
