"""The news publisher writes each text once, whatever the order, the batches and the restarts."""

import datetime as dt

import pytest

from tidewire import schemas as S
from tidewire.plans import news
from tidewire.sources.tables import read_table

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _poll(i, lang, *articles):
    rows = [((None, "s"), None, "t", text, url, None, "2024-03-04T00:00:00Z", None) for url, text in articles]
    return (i, T0 + dt.timedelta(minutes=15 * i), lang, '"q"', "popularity", 1, "ok", 7, rows)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_texts_are_published_once(spark, scratch, order):
    # Made-up polls: a text that changes and changes back, one that differs in symbols only, a missing
    # one, a missing address and a language without a topic.
    polls = [[_poll(1, "pt", ("u", "a"), (None, "n"), ("v", None)), _poll(2, "fr", ("u", "a"))],
             [_poll(3, "pt", ("u", "b"), ("u", "(a)"), (None, "n"))], [_poll(4, "pt", ("u", "a"), ("w", "a")), _poll(5, "en", ("u", "a"))]]
    spark.createDataFrame([("pt", "news", "news_pt"), ("en", "news", "news_en"), ("fr", "post", "x")], "lang string, kind string, topic string") \
        .write.parquet(scratch + "/topic_routes.parquet")
    for i in order:
        spark.createDataFrame(polls[i], S.NEWS_POLL).coalesce(1).write.mode("append").parquet(scratch + "/news_polls.parquet")
        found = news.live_news_publisher(spark, scratch, scratch + "/work")
    want = [("news_en", "u", "a \n"), ("news_pt", "None", "n \n"), ("news_pt", "u", "a \n"), ("news_pt", "u", "b \n"), ("news_pt", "w", "a \n")]
    assert sorted((r.topic, str(r.url), r.text) for r in found.collect()) == want
    assert {r.value for r in spark.read.parquet(scratch + "/work/messages").collect()} == {'"a \\n"', '"b \\n"', '"n \\n"'}
    dead = spark.read.parquet(scratch + "/work/dead_letters").collect()
    assert [(r.poll_id, r.position, r.url) for r in dead] == [(1, 1 + 1, "v")]
    assert spark.read.parquet(scratch + "/work/totals").count() == 5


def test_a_live_run_publishes_what_has_landed(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    live = news.live_news_publisher(spark, data, scratch + "/work", live_s=25, every="1 second")
    want = news.live_news_publisher(spark, data)
    assert live.count() == want.count() > 0 and live.exceptAll(want).count() == 0
    assert spark.read.parquet(scratch + "/work/totals").count() == read_table(spark, data, "news_polls").count()
