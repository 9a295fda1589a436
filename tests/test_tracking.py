"""Tracked terms are looked up by their rarest token."""

from pyspark.sql import functions as F

from tidewire.operators.posts import phrase_index, token_frequencies, track_matches, track_posts

TERM = "term_id long, kind string, value string, lang string"


def test_a_very_common_word_is_not_looked_up(spark, monkeypatch):
    # Made-up posts, all of which hold the longest word of the phrases.
    posts = spark.range(2_000).select(
        F.col("id").alias("post_id"), F.lit("pt").alias("lang"),
        F.concat(F.lit("universally w"), F.col("id") % 100, F.when(F.col("id") % 2 == 0, " even").otherwise("")).alias("text"))
    terms = spark.createDataFrame([(i, "phrase", f"universally W{i}", None) for i in range(50)]
                                  + [(100, "phrase", "universally", "pt"), (101, "phrase", "even universally w2", None),
                                     (102, "phrase", "universally w3", "en"), (103, "phrase", " - ", None)], TERM)
    index = {r.term_id: r.token for r in phrase_index(terms, token_frequencies(posts)).collect()}
    assert index == {i: f"w{i}" for i in range(50)} | {100: "universally", 101: "w2", 102: "w3"}
    want = {(i, i % 100) for i in range(2_000) if i % 100 < 50} | {(i, 100) for i in range(2_000)} | {(i, 101) for i in range(2, 2_000, 100)}
    assert sorted(map(tuple, track_posts(posts, terms).collect())) == sorted(want)
    # Terms too large to broadcast.
    monkeypatch.setattr("tidewire.operators.posts.BROADCAST_TEXT", 10)
    plan = track_matches(posts, terms)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [token" in plan
    # Which token a term is looked up by makes no difference to the matches.
    assert sorted(map(tuple, track_matches(posts, terms).collect())) == sorted(want)


def test_posts_are_not_shuffled(spark, data_root):
    from tidewire.sources.tables import read_table
    posts, terms = (read_table(spark, f"{data_root}/sf0.001", t) for t in ("feed_posts", "track_terms"))
    plan = track_matches(posts, terms)._jdf.queryExecution().executedPlan().toString()
    main = plan[:plan.index("BroadcastExchange")]
    assert main.count("Exchange hashpartitioning") == 1 and "collect_set" not in plan
