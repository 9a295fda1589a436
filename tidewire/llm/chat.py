"""Conversations as training texts with a loss mask, in Spark expressions only.

Turns of a conversation are collected and sorted, neighbours with the same role share one header,
and everything is joined into one text::

    <turn user>First question.<next>And another.<end>
    <turn assistant>The answer.<end>

Marks begin with ``<``.  Inside texts and roles ``\\``, ``<`` and ``>`` become ``\\b``, ``\\l`` and
``\\g``, so no text can forge a mark and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What replaces the characters with a meaning, in the order of writing; reading goes backwards.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


def escape(text: Column) -> Column:
    """Text that holds no mark."""
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``turns`` needs ``conv_id, turn, role`` and ``text``; other columns are ignored.  Turns are
    sorted by ``turn``, ties by role and text, nulls first; repeated rows are turns of their own.  A
    null role or text is an empty one, and rows without ``conv_id`` form one conversation.
    ``loss_spans`` lists ``start`` (from 0) and ``length``, in characters of ``formatted``, of each
    text with the learned role.
    """
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        header = F.concat(F.lit("<turn "), escape(turn["role"]), F.lit(">"))
        mark = F.when(i == 0, header).when(
            F.get("turns", i - 1)["role"] == turn["role"], F.lit("<next>")).otherwise(F.concat(F.lit("<end>\n"), header))
        return F.struct(mark.alias("mark"), escape(turn["text"]).alias("body"), (turn["role"] == learned_role).alias("learned"))

    pieces = whole.select("conv_id", F.transform("turns", piece).alias("pieces"))
    state = "struct<at:int,spans:array<struct<start:int,length:int>>>"

    def add(state_: Column, p: Column) -> Column:
        start, length = state_["at"] + F.length(p["mark"]), F.length(p["body"])
        spans = F.when(p["learned"], F.concat(state_["spans"], F.array(F.struct(start.alias("start"), length.alias("length")))))
        return F.struct((start + length).alias("at"), spans.otherwise(state_["spans"]).alias("spans"))

    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["body"])), ""), F.lit("<end>")).alias("formatted"),
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state), add)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``struct<role, text>``."""
    def run(block: Column) -> Column:
        head = F.substring_index(block, ">", 1)
        role = unescape(F.substr(head, F.lit(len("<turn ") + 1)))
        texts = F.split(F.substr(block, F.length(head) + 2), "<next>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, "<end>\n?"), lambda b: b != "")
    return F.flatten(F.transform(blocks, run))


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
