"""Approximate dashboards stay within their stated error against exact answers."""

import os

from pyspark.sql import functions as F

from tidewire.functions.timefmt import floor_time
from tidewire.operators import counts as C
from tidewire.sources.tables import read_table


def test_heavy_hitters_within_bound(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.01"), "feed_posts").repartition(16)
    exact = {r["hashtag"]: r["hashtag_count"] for r in C.hashtag_counts(feed).collect()}
    total = sum(exact.values())
    eps = 0.001
    approx = C.approx_top_hashtags(feed, 10, eps).orderBy("rank").collect()
    assert [r["rank"] for r in approx] == list(range(1, len(approx) + 1))
    for r in approx:
        assert exact[r["hashtag"]] - eps * total <= r["est"] <= exact[r["hashtag"]] + eps * total
    c10 = sorted(exact.values(), reverse=True)[9]
    must = {h for h, c in exact.items() if c > c10 + 2 * eps * total}
    assert must <= {r["hashtag"] for r in approx}


def test_tight_summary_still_bounded(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.01"), "feed_posts").repartition(16)
    exact = {r["hashtag"]: r["hashtag_count"] for r in C.hashtag_counts(feed).collect()}
    total = sum(exact.values())
    for r in C.approx_top_hashtags(feed, 10, eps=0.05).collect():
        assert exact[r["hashtag"]] - 0.05 * total <= r["est"] <= exact[r["hashtag"]]


def test_distinct_authors_within_five_percent(spark, data_root):
    feed = read_table(spark, os.path.join(data_root, "sf0.01"), "feed_posts")
    exact = feed.groupBy(floor_time("ts", 3600).alias("hour")).agg(F.count_distinct("author").alias("n"))
    est = C.approx_distinct_authors(feed)
    joined = exact.join(est, "hour").collect()
    assert len(joined) == exact.count() == est.count()
    assert all(abs(r["est"] - r["n"]) <= 0.05 * r["n"] and r["est"] >= 1 for r in joined)
