"""Rows that can't match a set of keys, told apart before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits, a power of two, in which all keys are marked: 8 MB at most, for any number of keys.
SLOTS = 1 << 19


def _place(key: Column) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a key."""
    hashed = F.xxhash64(key)
    return hashed.bitwiseAND(F.lit(SLOTS - 1)), F.shiftrightunsigned(hashed, 58).cast("int")


def possible_matches(rows: DataFrame, key: str, keys: DataFrame, others: bool = False) -> DataFrame:
    """The ``rows`` whose ``key`` may be in column ``key`` of ``keys``; with ``others``, all the others.

    No match is missed, but a few rows without one stay, more of them beyond some ten million keys,
    so a join must follow.  It then shuffles few wide rows where few have a match.
    """
    slot, bit = _place(F.col(key))
    marks = keys.groupBy(slot.alias("slot_of_keys")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits_of_keys"))
    slot, bit = _place(rows[key])
    found = (slot == marks["slot_of_keys"]) & (F.getbit(marks["bits_of_keys"], bit) == 1)
    return rows.join(F.broadcast(marks), found, "left_anti" if others else "left_semi")
