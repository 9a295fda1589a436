"""Influence, sketches, alerts and subscriber counts on small made-up rows."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.operators import counts as C
from tidewire.operators import trends as R
from tidewire.operators.posts import late_posts
from tidewire.plans import news, streams, trends
from tidewire.sources.tables import read_table
from tidewire.streaming import counts as SC
from tidewire.streaming import sinks

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _post(i, author, text, minutes=0, lang="pt"):
    at = T0 + dt.timedelta(minutes=minutes)
    return (i, at, at, author, lang, None, None, text)


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_influence_equals_plain_iteration(spark):
    # made-up reposts: a repeats b twice and c once, b repeats c, d repeats only itself
    rows = [_post(1, "a", "RT @b: x"), _post(2, "a", "  RT @b: y"), _post(3, "a", "RT @c: x"), _post(4, "b", "RT @c: z"),
            _post(5, "d", "RT @d: x"), _post(6, "c", "rt @a: x"), _post(7, "c", "RT @a b: x"), _post(8, "c", None),
            _post(1, "a", "RT @b: x")]
    links = R.repost_links(spark.createDataFrame(rows, S.POST))
    sent = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}
    assert {(r["author"], r["handle"]): r["n"] for r in links.collect()} == sent
    score = dict.fromkeys("abc", 1 / 3)
    for _ in range(20):
        score = {b: .05 + .85 * (sum(score[x] * n / sum(m for (y, _), m in sent.items() if y == x)
                                     for (x, to), n in sent.items() if to == b) + score["c"] / 3) for b in "abc"}
    got = {r["account"]: r for r in R.influence(links).collect()}
    assert {k: r["score"] for k, r in got.items()} == pytest.approx(score)
    assert {k: r["n_reposts"] for k, r in got.items()} == {"a": 0, "b": 2, "c": 2}
    assert R.influence(links.where("false")).count() == 0


def test_sketches_merge_later_posts_and_cover_ranges(spark, scratch):
    _land(spark, scratch, "feed_posts", [_post(i, f"u{i}", "x", i) for i in range(120)], S.POST)
    trends.hourly_post_sketches(spark, scratch, scratch + "/work").count()
    # made-up late arrivals: one known author, one new one, and an hour two days later
    _land(spark, scratch, "feed_posts", [_post(200, "u0", "x", 1), _post(201, "new", "x", 1), _post(202, "u5", "x", 2880)], S.POST)
    got = {r["hour"]: (r["est"], r["est_24h"]) for r in trends.hourly_post_sketches(spark, scratch, scratch + "/work").collect()}
    assert [got[h] for h in sorted(got)] == [(61, 61), (60, 121), (1, 1)]
    stored = C.author_sketches(read_table(spark, scratch, "feed_posts"))
    assert C.merge_sketches(stored, []).select(F.hll_sketch_estimate("sketch")).first()[0] == 121


def test_each_term_and_language_alerts_once(spark, scratch):
    terms = spark.createDataFrame([(1, "phrase", "vale serena", None)], "term_id long, kind string, value string, lang string")
    terms.write.parquet(scratch + "/track_terms.parquet")
    _land(spark, scratch, "feed_posts", [_post(5, "a", "Vale Serena", 9), _post(6, "a", "serena vale", 9, None)], S.POST)
    trends.tracked_term_first_seen(spark, scratch, scratch + "/work").count()
    _land(spark, scratch, "feed_posts", [_post(7, "a", "vale serena", 1), _post(8, "a", "vale serena", 9, "en")], S.POST)
    first = trends.tracked_term_first_seen(spark, scratch, scratch + "/work").collect()
    assert {(r["lang"], r["post_id"]) for r in first} == {("pt", 7), (None, 6), ("en", 8)}
    alerts = spark.read.parquet(scratch + "/work/alerts").collect()
    assert sorted((r["batch_id"], str(r["lang"])) for r in alerts) == [(0, "None"), (0, "pt"), (1, "en")]


def test_subscribers_count_undecoded_words(spark, scratch):
    # made-up messages: JSON left in, doubled blanks, an empty value, a broken byte and a null
    values = [b'{"number": "ola mundo "}', b"a  a", b"", b"\xff", None]
    _land(spark, scratch, "topic_records", [("t", 0, i, None, v, T0) for i, v in enumerate(values)], S.TOPIC_RECORD)
    got = {r["word"]: (r["n"], r["preview_rank"]) for r in streams.subscriber_word_counts(spark, scratch).collect()}
    assert got == {"": (2, 1), "a": (2, 2), '"ola': (1, 3), '"}': (1, 4), "mundo": (1, 5), '{"number":': (1, 6), "�": (1, 7)}


def test_previews_rank_a_window_over_all_its_triggers(spark, scratch):
    # made-up messages of one window that land one after another
    landings = ["a a a c c", "b", " ".join(f"w{i}" for i in range(9)) + " b b b"]
    for i, text in enumerate(landings):
        _land(spark, scratch, "topic_records", [("t", 0, i, None, text.encode(), T0)], S.TOPIC_RECORD)
        streams.subscriber_word_counts(spark, scratch, scratch + "/work").count()
    shown = spark.read.parquet(scratch + "/work/previews").orderBy("batch_id", "preview_rank").collect()
    words = [[(r.word, r.n) for r in shown if r.batch_id == i] for i in range(3)]
    assert words[:2] == [[("a", 3), ("c", 2)], [("a", 3), ("c", 2), ("b", 1)]]
    assert words[2] == [("b", 4), ("a", 3), ("c", 2)] + [(f"w{i}", 1) for i in range(7)]


def test_ranks_are_those_of_the_last_previews(spark, scratch):
    # made-up messages of three windows, one without a time; the second landing pushes words out of the first window's preview
    later = T0 + dt.timedelta(seconds=15)
    landings = [[("a a b " + " ".join(f"w{i}" for i in range(9)), T0), ("a b", later), ("x", None)],
                [("c c w8 w8", T0), ("", later), ("y", None)]]
    for landing in landings:
        _land(spark, scratch, "topic_records", [("t", 0, i, None, v.encode(), at) for i, (v, at) in enumerate(landing)], S.TOPIC_RECORD)
        found = streams.subscriber_word_counts(spark, scratch, scratch + "/work")
    key = ["topic", "window_start", "word"]
    want = found.drop("preview_rank").join(SC.window_previews(found.drop("preview_rank")).drop("n"), key, "left")
    rows = lambda df: sorted(map(repr, df.select(*key, "n", "preview_rank").collect()))
    assert rows(found) == rows(want)
    assert {r.word for r in found.collect() if r.preview_rank is None} == {"w6", "w7", "x", "y"}
    # Counts are shuffled once to find the latest, and not again to rank them.
    assert found.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2

    # What a run leaves that is stopped between the counts of a batch and their preview.
    sinks.write_batch(spark.createDataFrame([("t", T0, "z", 9)], found.drop("preview_rank").schema), scratch + "/work/changes", 2)
    first = streams.subscriber_word_counts(spark, scratch, scratch + "/work").where("preview_rank <= 2 and n > 2").collect()
    assert {(r.word, r.preview_rank) for r in first} == {("z", 1), ("w8", 2)}


def test_previews_shuffle_counts_by_window_only(spark):
    counts = spark.createDataFrame([("t", T0, "a", 2), ("t", T0, "b", 1)], "topic string, window_start timestamp, word string, n long")
    with_rank = SC.window_previews(counts)
    for previews in (None, with_rank):
        plan = SC.window_previews(SC.preview_candidates(counts, previews))._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "word" in line]


def test_articles_that_land_during_a_run_are_found(spark, scratch):
    def poll(i, minutes, *published):
        # made-up polls whose articles are named after their time of publication
        articles = [((None, "s"), None, "Vale Serena", None, f"u{m}", None, f"2024-03-04T00:{m:02}:00Z", None) for m in published]
        return (i, T0 + dt.timedelta(minutes=minutes), "pt", '"vale serena"', "popularity", 1, "ok", len(published), articles)

    _land(spark, scratch, "news_polls", [poll(1, 15, 3, 20)], S.NEWS_POLL)
    later = threading.Timer(12, lambda: _land(spark, scratch, "news_polls", [poll(2, 30, 16, 31)], S.NEWS_POLL))
    later.start()
    found = news.scheduled_news_search(spark, scratch, scratch + "/work", live_s=45, every="1 second")
    later.join()
    assert sorted((r.poll_id, r.rank, r.url, r.total_results) for r in found.collect()) == [(1, 1, "u3", 1), (2, 1, "u20", 2), (2, 2, "u16", 2)]


def test_relay_goes_on_where_it_ended(spark, scratch):
    _land(spark, scratch, "feed_posts", [_post(1, "a", "x\r y\n\nx"), _post(2, "a", None)], S.POST)
    streams.relay_post_counts(spark, scratch, scratch + "/work").count()
    _land(spark, scratch, "feed_posts", [_post(1, "a", "x\r y\n\nx"), _post(3, "a", "y")], S.POST)
    got = streams.relay_post_counts(spark, scratch, scratch + "/work", live_s=8, every="1 second")
    assert {r["token"]: r["n"] for r in got.collect()} == {"x\r": 1, "x": 1, "y": 2}


def test_searches_record_polls_without_matches(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    found = news.scheduled_news_search(spark, data, scratch + "/work").count()
    again = news.scheduled_news_search(spark, data, scratch + "/work").count()
    totals = spark.read.parquet(scratch + "/work/totals")
    assert found == again and totals.count() == read_table(spark, data, "news_polls").count()


def test_event_time_counts_leave_out_late_posts_only(spark, data_root):
    data = f"{data_root}/sf0.01"
    feed = read_table(spark, data, "feed_posts")
    punctual = feed.join(late_posts(feed), "post_id", "left_anti")
    want = C.count_words(punctual.where("text is not null").dropDuplicates(["post_id"]).select(
        F.window("ts", "15 seconds").start.alias("window_start"), C.T.words(C.T.clean_text("text")).alias("w")),
        F.col("w"), by=["window_start"])
    got = streams.event_time_word_counts(spark, data).select("window_start", "word", "n")
    closed = got.agg(F.max("window_start")).first()[0]
    assert got.exceptAll(want).count() == 0
    assert want.where(F.col("window_start") <= closed).exceptAll(got).count() == 0


def test_event_time_counts_go_on_with_new_posts(spark, scratch):
    # made-up posts, the second landing with a copy of an earlier one and a late one
    landings = [[_post(i, "a", f"w{i} x", i) for i in range(3)],
                [_post(2, "a", "w2 x", 2), _post(3, "a", "w3 x", 3), _post(5, "a", "w5 x", 5),
                 (6, T0, T0 + dt.timedelta(minutes=5, seconds=1), "a", "pt", None, None, "late")], []]
    for rows, closed in zip(landings, [(0, 1), (0, 1, 2, 3), (0, 1, 2, 3)], strict=True):
        _land(spark, scratch, "feed_posts", rows, S.POST)
        got = streams.event_time_word_counts(spark, scratch, scratch + "/work").collect()
        assert sorted((r["word"], r["n"]) for r in got) == sorted([(f"w{i}", 1) for i in closed] + [("x", 1) for _ in closed])
