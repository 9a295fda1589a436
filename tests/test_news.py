"""Archive merges, upserts and file round trips."""

import os

from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.operators import news as N
from tidewire.sources import files
from tidewire.sources.tables import read_table
from tidewire.streaming.archive import UrlArchive


def _articles(spark, data_root):
    return N.flatten_articles(read_table(spark, os.path.join(data_root, "sf0.01"), "news_polls"))


def _stored(path):
    return sorted(os.path.relpath(os.path.join(d, f), path) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


def test_upsert_is_idempotent_and_order_free(spark, data_root, scratch):
    polls = read_table(spark, os.path.join(data_root, "sf0.01"), "news_polls")
    parts = [polls.where(F.col("polled_at") < "2024-03-08"), polls.where(F.col("polled_at") >= "2024-03-12"),
             polls.where((F.col("polled_at") >= "2024-03-08") & (F.col("polled_at") < "2024-03-12"))]
    at_once = N.url_versions(_articles(spark, data_root))
    for name, order in (("forward", parts), ("backward", parts[::-1])):
        archive = UrlArchive(f"{scratch}/{name}", parts=8)
        for i, batch in enumerate(order):
            archive(batch, i)
            # A batch that comes again, also to a job that has just started, changes nothing.
            archive(batch, i)
            UrlArchive(f"{scratch}/{name}", parts=8)(batch, i)
            current = archive.current(spark)
            assert current.count() == current.select("url").distinct().count()
        assert at_once.exceptAll(current).count() == 0 and current.exceptAll(at_once).count() == 0


def test_a_batch_rewrites_only_the_parts_it_touches(spark, data_root, scratch):
    polls = read_table(spark, os.path.join(data_root, "sf0.01"), "news_polls")
    archive = UrlArchive(scratch, parts=16)
    archive(polls, 0)
    before = _stored(scratch + "/versions")
    one = polls.where("size(articles) > 0").limit(1).withColumn("articles", F.slice("articles", 1, 1)).withColumn("polled_at", F.lit("2024-04-01").cast("timestamp"))
    for i in (1, 2, 3):
        archive(one, i)
    kept = _stored(scratch + "/versions")
    assert len(before) == 16 and len([f for f in kept if f in before]) == 15
    assert len({f.split("/")[1] for f in kept if f not in before}) == 1 and len(kept) == 17
    url = one.first().articles[0].url
    seen = {r.url: r.times_seen for r in N.url_versions(N.flatten_articles(polls)).collect()}
    assert archive.current(spark).where(F.col("url") == url).first().times_seen == seen[url] + 3
    assert archive.current(spark).count() == len(seen)


def test_an_archive_without_articles(spark, data_root, scratch):
    polls = read_table(spark, os.path.join(data_root, "sf0.001"), "news_polls")
    archive = UrlArchive(scratch)
    archive(polls.where("status = 'error'"), 0)
    assert archive.current(spark).count() == 0
    archive(polls, 1)
    assert archive.current(spark).count() == N.url_versions(N.flatten_articles(polls)).count()


def test_merge_puts_new_polls_first(spark, data_root):
    arts = _articles(spark, data_root)
    old = arts.where(F.col("polled_at") < "2024-03-10")
    new = arts.where(F.col("polled_at") >= "2024-03-10")
    merged = N.merge_archive(new, old)
    n = arts.count()
    pos = sorted(r["archive_pos"] for r in merged.collect())
    assert pos == list(range(n))
    last_new = merged.where(F.col("polled_at") >= "2024-03-10").agg(F.max("archive_pos")).first()[0]
    first_old = merged.where(F.col("polled_at") < "2024-03-10").agg(F.min("archive_pos")).first()[0]
    assert last_new < first_old


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    # made-up headline rows with nulls, empties, quotes, commas, breaks and blanks
    rows = [("u1", None, "s", "", "pt"), ("u2", "", None, "x", "pt"), ("u3", 'a "q", b', "s,t", "%", "en"),
            ("u4", "line\nbreak\r\nmore", " lead", "trail ", "en"), ("u4", "line\nbreak\r\nmore", " lead", "trail ", "en"),
            ("u5", "\\N", "\\\\N", "\\", "en")]
    df = spark.createDataFrame(rows, S.HEADLINE)
    files.write_csv(df, scratch + "/csv")
    back = files.read_csv_strings(spark, scratch + "/csv", [f.name for f in S.HEADLINE.fields])
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_json_archive_overwrites_only_rewritten_partitions(spark, data_root, scratch):
    arts = _articles(spark, data_root)
    out = scratch + "/archive"
    files.write_json(arts, out, partition_by=["poll_id"], mode="overwrite")
    files.write_json(arts.where(F.col("polled_at") >= "2024-03-10"), out, partition_by=["poll_id"], mode="overwrite")
    back = files.read_json(spark, out, S.ARCHIVE_ARTICLE).select(*arts.columns)
    assert back.exceptAll(arts).count() == 0 and arts.exceptAll(back).count() == 0


def test_publishing_nothing_gives_no_rows(spark, scratch, data_root):
    from tidewire.plans import news
    from tidewire.sources.tables import read_table
    source = f"{data_root}/sf0.001"
    read_table(spark, source, "news_polls").where("false").write.parquet(scratch + "/news_polls.parquet")
    read_table(spark, source, "topic_routes").write.parquet(scratch + "/topic_routes.parquet")
    published = news.publish_news(spark, scratch)
    assert published.columns == ["topic", "poll_id", "position", "value"] and published.count() == 0
