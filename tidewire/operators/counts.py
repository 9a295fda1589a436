"""Word and hashtag counting, top-k boards and approximate dashboards over posts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import text as T
from tidewire.functions.timefmt import floor_time
from tidewire.operators.common import top_k, top_per_group
from tidewire.operators.posts import dedupe_posts


def count_words(df: DataFrame, words_col, by=(), name: str = "word", count_name: str = "n") -> DataFrame:
    """Occurrences of each element of an array column, optionally per ``by`` columns.

    Exploding and grouping gives a partial (map-side) and a final hash aggregate, so a very
    frequent word costs one row per partition in the shuffle.
    """
    exploded = df.select(*by, F.explode(words_col).alias(name))
    return exploded.groupBy(*by, name).agg(F.count(F.lit(1)).alias(count_name))


def word_counts(posts: DataFrame) -> DataFrame:
    """Cleaned words over distinct posts (case-sensitive, empty pieces dropped): ``word, n``."""
    uniq = dedupe_posts(posts.where(F.col("text").isNotNull()), ["post_id", "text"])
    return count_words(uniq, T.words(T.clean_text("text")))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Raw single-space pieces containing ``#`` over distinct posts: ``hashtag, hashtag_count``."""
    uniq = dedupe_posts(posts.where(F.col("text").isNotNull()), ["post_id", "text"])
    return count_words(uniq, T.extract_hashtags("text"), name="hashtag", count_name="hashtag_count")


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest counts, ties by hashtag (binary order): ``rank, hashtag, hashtag_count``."""
    top = top_k(counts, [F.col("hashtag_count").desc(), F.col("hashtag").asc()], k)
    return top.select("rank", "hashtag", "hashtag_count")


def related_hashtags(posts: DataFrame) -> DataFrame:
    """Hashtags used together: ``tag_a, tag_b, n_both, n_a, n_b, lift``, ``tag_a`` before ``tag_b``.

    ``lift`` compares the posts with both to what chance would give among posts with a hashtag.
    Pairs are formed within a post only, and counted before the shuffle.
    """
    uniq = dedupe_posts(posts.where(F.col("text").isNotNull()), ["post_id", "text"])
    tagged = uniq.select(F.array_sort(F.array_distinct(T.extract_hashtags("text"))).alias("tags")).where(F.size("tags") > 0)
    each = count_words(tagged, F.col("tags"), name="tag")
    later = lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))
    pairs = tagged.select(F.explode(F.flatten(F.transform("tags", later))).alias("pair")).groupBy("pair.tag_a", "pair.tag_b").agg(
        F.count(F.lit(1)).alias("n_both"))
    total = tagged.agg(F.count(F.lit(1))).scalar()
    return (pairs.join(each.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(each.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
            .select("tag_a", "tag_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def preview_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """A repeatable preview of word counts: ``rank, word, n`` by ``n`` desc then word."""
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def leaderboard_payload(top: DataFrame, label: str = "hashtag", value: str = "hashtag_count") -> DataFrame:
    """Fold a ranked board into one row of two aligned lists: ``labels, data``."""
    board = top.agg(F.array_sort(F.collect_list(F.struct("rank", label, value))).alias("_b"))
    return board.select(F.transform("_b", lambda x: x[label]).alias("labels"),
                        F.transform("_b", lambda x: x[value]).alias("data"))


def top_words_per_window(posts: DataFrame, lang: str = "en", seconds: int = 15, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cleaned words in each ``seconds`` window of creation time."""
    sel = posts.where((F.col("lang") == lang) & F.col("text").isNotNull())
    uniq = dedupe_posts(sel, ["post_id", "ts", "text"])
    windowed = uniq.select(floor_time("ts", seconds).alias("window_start"),
                           T.words(T.clean_text("text")).alias("_w"))
    counts = count_words(windowed, F.col("_w"), by=["window_start"])
    top = top_per_group(counts, ["window_start"], [F.col("n").desc(), F.col("word").asc()], k)
    return top.select("window_start", "rank", "word", "n")


def approx_top_hashtags(posts: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter hashtags with counts within ``eps`` times all hashtag occurrences.

    Each partition keeps a frequent-items sketch, so the shuffle carries one sketch per partition
    however long-tailed the hashtags are.  A sketch that tracks m items errs by at most 3.5 / m of
    all occurrences; with fewer distinct hashtags than that it counts exactly.
    """
    tracked = max(10_000, math.ceil(3.5 / eps))
    uniq = dedupe_posts(posts.where(F.col("text").isNotNull()), ["post_id", "text"])
    tags = uniq.select(F.explode(T.extract_hashtags("text")).alias("hashtag"))
    found = tags.agg(F.expr(f"approx_top_k(hashtag, {k}, {tracked})").alias("_top"))
    items = found.select(F.inline("_top").alias("hashtag", "est"))
    top = top_k(items, [F.col("est").desc(), F.col("hashtag").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "hashtag", "est")


def author_sketches(posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """A mergeable sketch of the distinct authors of each UTC hour: ``hour, sketch``.

    HLL sketches of 2^lg_k buckets err by about 0.8% at ``lg_k=14``, and count few authors
    exactly, so the estimate holds for quiet hours as well as bursts.
    """
    hourly = posts.select(floor_time("ts", 3600).alias("hour"), "author")
    return hourly.groupBy("hour").agg(F.hll_sketch_agg("author", lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """One sketch per ``by`` that covers all authors of its ``sketches``."""
    return sketches.groupBy(*by).agg(F.hll_union_agg("sketch").alias("sketch"))


def trailing_authors(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Distinct authors of each hour (``est``) and of the ``hours`` ending with it (``est_24h``),
    read from the stored sketches alone."""
    later = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_later")
    spread = sketches.select("hour", "sketch", later).select(
        F.timestamp_seconds(F.unix_seconds("hour") + F.col("_later") * 3600).alias("hour"), "sketch")
    ranges = merge_sketches(spread, ["hour"]).select("hour", F.hll_sketch_estimate("sketch").alias("est_24h"))
    return sketches.join(ranges, "hour").select("hour", "sketch", F.hll_sketch_estimate("sketch").alias("est"), "est_24h")


def approx_distinct_authors(posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct authors per UTC hour: ``hour, est``."""
    return author_sketches(posts, lg_k).select("hour", F.hll_sketch_estimate("sketch").cast("long").alias("est"))
