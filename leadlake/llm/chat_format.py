"""Conversations as training texts with a loss mask, made by Spark expressions alone.

The turns of a conversation are collected and sorted; neighbouring turns of one role
become one block with several texts. Every block is written as

    <|im_start|>role<|im_sep|>text<|im_join|>text<|im_end|>

and a new line. The output of a conversation is an array of ``segments`` (text, loss):
joined they are the formatted text, and ``loss`` marks the pieces a model is trained
on, which are the texts of the assistant without anything between them.

Control strings of this and other common templates lose their meaning inside a text or
a role by a backslash after their first character; one that already has backslashes
gets one more, so that ``read_turns`` restores every text exactly.

A null text or role is empty. Repeated rows are turns of their own; rows of equal
``turn`` are ordered by role and text, a null ``turn`` comes first, and a null
``conv_id`` is a conversation like any other. Further columns are ignored, an empty
table gives an empty one. A conversation is one row of the result, so it must fit into
the memory of a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, JOIN, END = "<|im_start|>", "<|im_sep|>", "<|im_join|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Control strings by first character, backslashes already put in, and rest.
CONTROL = r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in each control string."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def merge_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``blocks`` of a role and the texts of its neighbouring turns."""
    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A block starts at each turn whose role differs from the one before it.
    starts = sorted_turns.select("conv_id", "turns", F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: (k == 1) | (F.get("turns", k - 1)["role"] != F.get("turns", k - 2)["role"])).alias("starts"))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns") + 1))
    return starts.select("conv_id", F.zip_with("starts", ends, lambda start, end: F.struct(
        F.get("turns", start - 1)["role"].alias("role"),
        F.slice("turns", start, end - start)["text"].alias("texts"))).alias("blocks"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments`` of each conversation of ``turns`` (conv_id, turn, role, text)."""

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(block: Column) -> Column:
        opening = F.concat(F.lit(START), escape(block["role"]), F.lit(SEP))
        texts = F.transform(block["texts"], lambda text, k: F.array(
            segment(F.when(k == 0, opening).otherwise(F.lit(JOIN)), F.lit(False)),
            segment(escape(text), block["role"] == TRAINED_ROLE)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    return merge_turns(turns).select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.col(segments)["text"], "")


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before it was formatted."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in order, read back from a formatted text."""

    def quoted(mark: str) -> str:
        return mark.replace("|", r"\|")

    def turns_of(block: Column) -> Column:
        parts = F.split(block, quoted(SEP))
        role = unescape(F.substring(F.get(parts, F.lit(0)), len(START) + 1, 2**31 - 1))
        return F.transform(F.split(F.get(parts, F.lit(1)), quoted(JOIN)),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, quoted(END)), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns_of))
