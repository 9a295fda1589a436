"""Generic plan helpers shared by the operators.

* ``consecutive_index`` numbers rows 0..N-1 in a total order without a single-partition
  window: a range-partitioned sort, per-partition counts, and offsets from a small table.
* ``pick_one`` and ``top_per_group`` rank within groups; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group sends only its top rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import checkpoint_root


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def consecutive_index(df: DataFrame, order: Sequence[Column | str], name: str,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (within ``group_cols``).

    The sorted rows are tagged with ``monotonically_increasing_id`` (partition id in the high
    bits, position in the low bits) and checkpointed, so the ids are computed once and survive
    executor loss.  A table with one row per (partition, group) turns them into consecutive
    positions; its size grows with the number of partitions, not with the data.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + _cols(order)
    tagged = (df.orderBy(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
              .withColumn("_loc", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
              .drop("_mid")
              .checkpoint(eager=True))
    stats = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_loc").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    cond = [tagged["_pid"] == stats["_pid"]] + [tagged[g].eqNullSafe(stats[g]) for g in group_cols]
    out = tagged.join(stats, cond, "inner").select(
        tagged["*"], (stats["_off"] + tagged["_loc"] - stats["_first"]).alias(name))
    return out.drop("_pid", "_loc")


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int,
                  rank_col: str = "rank", first: int = 1) -> DataFrame:
    """Rows ranked ``first`` .. ``first + n - 1`` within each group, with a 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where((F.col(rank_col) >= first) & (F.col(rank_col) < first + n))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total ``order`` with a 1-based rank.

    ``orderBy().limit()`` becomes a partial top-k per partition (TakeOrderedAndProject); the
    rank is then assigned over at most ``k`` rows.
    """
    top = df.orderBy(*_cols(order)).limit(k)
    w = Window.orderBy(*_cols(order))
    return top.withColumn(rank_col, F.row_number().over(w))
