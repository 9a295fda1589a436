"""Streaming counts: windowed word counts, running token totals, hashtag boards, de-duplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import text as T
from tidewire.functions.timefmt import floor_time
from tidewire.operators.common import top_k, top_per_group


def windowed_word_counts(messages: DataFrame, text_col: str = "text", time_col: str = "timestamp",
                         seconds: int = 15, by: Sequence[str] = ("topic",), split=T.words) -> DataFrame:
    """Words (by default single-space split, empty pieces dropped) per ``by`` and window of ``time_col``.

    Without a watermark every record counts, however late; run in ``update`` mode so each
    trigger emits only the windows it changed.
    """
    rows = messages.select(*by, floor_time(time_col, seconds).alias("window_start"),
                           F.explode(split(text_col)).alias("word"))
    return rows.groupBy(*by, "window_start", "word").agg(F.count(F.lit(1)).alias("n"))


def window_previews(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each topic and window, ties by word, with ``preview_rank``."""
    return top_per_group(counts, ["topic", "window_start"], [F.col("n").desc(), F.col("word").asc()], k, "preview_rank")


def preview_candidates(changed: DataFrame, previews: DataFrame | None = None) -> DataFrame:
    """``topic, window_start, word, n`` of the words that may now be among a window's most frequent.

    ``changed`` holds new counts, once for each word, and ``previews`` those of earlier ones.  As counts
    only rise, a word whose count didn't change is among the highest only if it was so in the last preview.
    """
    window = ["topic", "window_start"]
    if previews is None:
        return changed.select(*window, "word", "n")
    earlier = previews.join(changed.select(window).distinct(), window, "left_semi")
    counts = window_previews(changed).select(*window, "word", "n").union(earlier.select(*window, "word", "n"))
    return counts.groupBy(*window, "word").agg(F.max("n").alias("n"))


def event_time_word_counts(posts: DataFrame, seconds: int = 15, delay: str = "30 seconds") -> DataFrame:
    """Cleaned-word counts in event-time windows behind a watermark (append mode).

    Re-deliveries within the watermark are dropped first; windows are emitted once closed and
    posts behind the watermark are dropped, so state stays bounded.
    """
    wm = posts.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["post_id"])
    rows = wm.where(F.col("text").isNotNull()).select(
        "ts", F.explode(T.words(T.clean_text("text"))).alias("word"))
    counts = rows.groupBy(F.window("ts", f"{seconds} seconds"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "n")


def running_token_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Cumulative occurrences of every token (single-space split, empty pieces dropped)."""
    return lines.select(F.explode(T.words(value_col)).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"))


def running_hashtag_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Cumulative occurrences of tokens containing ``#`` anywhere."""
    tags = lines.select(F.explode(T.words(value_col)).alias("hashtag")).where(F.col("hashtag").contains("#"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))


def board_of(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags of a full-state snapshot, ties by hashtag."""
    return top_k(counts, [F.col("hashtag_count").desc(), F.col("hashtag").asc()], k).select(
        "rank", "hashtag", "hashtag_count")


def with_trigger_time(df: DataFrame, batch_id: int, when: dt.datetime | None = None) -> DataFrame:
    """Tag a micro-batch with its id and the time it was handed over."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return df.withColumn("trigger_time", F.lit(when)).withColumn("snapshot_id", F.lit(batch_id))


def snapshot_consumer(consumer: Callable[[DataFrame, int, dt.datetime], None]):
    """Adapt ``consumer(df, batch_id, trigger_time)`` to ``foreachBatch``."""
    def handle(df: DataFrame, batch_id: int) -> None:
        consumer(df, batch_id, dt.datetime.now(dt.timezone.utc))
    return handle


def dedupe_stream(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """Emit each key the first time it is seen (state keeps every key seen, across restarts)."""
    return posts.dropDuplicates([key])
