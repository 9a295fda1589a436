"""Searches through the trigram index find what a scan of all articles finds."""

import datetime as dt

import pytest

from tidewire import schemas as S
from tidewire.operators import news as N
from tidewire.operators import search
from tidewire.operators.search import candidates, covering_trigrams, index_articles, search_index, sorted_postings
from tidewire.plans import news
from tidewire.sources.tables import read_table

RANGE = dict(lang="pt", start="2024-03-05T06:00:00Z", end="2024-03-09T00:00:00Z")
KEY = ["poll_id", "position", "url", "publishedAt"]


@pytest.fixture(scope="module")
def articles(spark, sf):
    return N.flatten_articles(read_table(spark, sf, "news_polls")).persist()


@pytest.fixture(scope="module")
def index(spark, articles, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    for i, part in enumerate(articles.randomSplit([0.5, 0.5], 1)):
        index_articles(part, path, i)
        index_articles(part, path, i)
    return path


@pytest.mark.parametrize("phrase", ["vale serena", "Vale", "ÁGUA", "é", "a ", "…", "", "\n", "+12", " chars]", "zzzz", "x\0", "ção da", "aaa"])
def test_same_rows_as_a_scan(spark, articles, index, phrase):
    rows = lambda df: sorted(map(tuple, df.select(KEY).collect()), key=repr)
    assert rows(search_index(spark, index, phrase, **RANGE)) == rows(N.search_articles(articles, phrase, **RANGE))


def test_odd_texts(spark, scratch):
    # Made-up articles: short, empty and missing texts, characters of two code units, changed lengths in lower case.
    texts = ["", None, "a", "ab", "abc", "\U0001f600\U0001f601x", "İstanbul ΣΑΣ", "aaaa", "a\nb"]
    at = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    rows = [(i, at, "pt", 0, None, None, None, t, None, f"u{i}", None, "2024-03-06T00:00:00Z", None) for i, t in enumerate(texts)]
    articles = spark.createDataFrame(rows, S.ARCHIVE_ARTICLE)
    index_articles(articles, scratch, 0)
    for phrase in ["", "a", "b", "ab", "abc", "bc", "\U0001f601", "\U0001f601x", "\U0001f600\U0001f601x", "istan", "i̇s", "σας", "ΣΑΣ", "aaaaa", "a\nb"]:
        want = {r.poll_id for r in N.search_articles(articles, phrase, **RANGE).collect()}
        assert {r.poll_id for r in search_index(spark, scratch, phrase, **RANGE).collect()} == want, phrase


def test_few_trigrams_cover_a_phrase():
    assert covering_trigrams("vale serena") == sorted(["val", "e s", "ere", "ena"])
    assert covering_trigrams("abc") == ["abc"] and covering_trigrams("abcd") == ["abc", "bcd"]


def test_a_lookup_reads_matching_postings_only(spark, index):
    plan = candidates(spark, index, "serena", **RANGE)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(lang" in plan and "EqualTo(trigram,ser)" in plan and "EqualTo(trigram,ena)" in plan


def test_articles_of_one_day_are_shared_out_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "TASK_CHARACTERS", 2_000)
    # Made-up articles of a single day, some of them without texts.
    at = dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    rows = [(i, at, "pt", 0, None, None, None, f"vale {i} serena" * 10 if i % 5 else None, None, f"u{i}", None, "2024-03-06T00:00:00Z", None)
            for i in range(100)]
    articles = spark.createDataFrame(rows, S.ARCHIVE_ARTICLE).repartition(3)
    found = sorted_postings(articles.selectExpr("*", "19788 AS day"))
    parts = found.rdd.glom().map(lambda part: (len(part), part == sorted(part, key=lambda r: r.trigram.encode()))).collect()
    assert len(parts) == 6 and all(ordered for _, ordered in parts) and max(n for n, _ in parts) < sum(n for n, _ in parts) / 3
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate explode") < plan.index("RepartitionByExpression")
    index_articles(articles, scratch, 0)
    assert search_index(spark, scratch, "7 serena", **RANGE).count() == sum(i % 5 > 0 and i % 10 == 7 for i in range(100))
    index_articles(articles.limit(0), scratch, 1)
    assert search_index(spark, scratch, "serena", **RANGE).count() == 80


def test_later_polls_are_added_to_the_index(spark, sf, scratch):
    polls = read_table(spark, sf, "news_polls")
    for part in (polls.where("poll_id % 2 = 0"), polls.where("poll_id % 2 = 1")):
        part.coalesce(1).write.mode("append").parquet(scratch + "/news_polls.parquet")
        found = news.search_articles(spark, scratch, scratch + "/work", phrase="serena", lang="en")
    want = news.search_articles(spark, sf, phrase="serena", lang="en")
    assert found.count() == want.count() > 0 and found.exceptAll(want).count() == 0
