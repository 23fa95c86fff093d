"""Formats conversations as training text with a loss mask, in Spark expressions only.

A conversation becomes one string. Adjacent turns of one role share a block:

    <|turn|>user<|text|>first text<|next|>second text<|end|><|turn|>assistant<|text|>...<|end|>

Control strings inside roles and texts, those of other common templates
included, get a backslash behind their first character, and one more where they
have some, so every text can be read back unchanged.

``segments`` holds the same string in pieces, each with its loss flag: only
texts of the assistant are learned.

Edge cases: turns are ordered by ``turn`` (null first), ties by role and text;
repeated rows stay as turns of their own; a null role or text is empty; a null
``conv_id`` is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED = "assistant"
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], <<SYS>>.
_REST = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Guard control strings, so that none is left in the text."""
    guarded = F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")
    return F.when(F.contains(text, F.lit("<")) | F.contains(text, F.lit("[")), guarded).otherwise(text)


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    plain = F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")
    return F.when(F.contains(text, F.lit("\\")), plain).otherwise(text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` (``text``, ``loss``) of each conversation."""
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    talks = (
        turns.select("conv_id", F.struct("turn", text("role"), text("text")).alias("t"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )

    def pieces(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        head = F.when((i > 0) & (before == turn["role"]), NEXT).otherwise(opening)
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == LEARNED).alias("loss")),
        )

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), last)
    return talks.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_back(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds."""
    quoted = lambda mark: mark.replace("|", r"\|")
    blocks = F.slice(F.split(formatted, quoted(TURN)), 2, 1 << 30)

    def turns(block: Column) -> Column:
        parts = F.split(block, quoted(TEXT))
        body = F.element_at(parts, 2)
        texts = F.split(F.substr(body, F.lit(1), F.length(body) - len(END)), quoted(NEXT))
        return F.transform(texts, lambda t: F.struct(unescape(F.element_at(parts, 1)).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digest(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from each formatted conversation and from its loss mask."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
            .alias("turns_sha256"),
            F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
