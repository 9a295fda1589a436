"""Phrase search in an article archive through an index of trigrams.

The index has two tables, both in folders by language and day of publication.  ``articles`` holds
the texts.  ``postings`` has a row for each article and distinct trigram in it.  Each of its files is
sorted by trigram, so that a lookup reads only the pages that hold the wanted ones.  A search intersects the
postings of a few trigrams that cover the phrase, and compares the phrase itself only with articles
that have all of them, in the days on which there are any.

Three marks follow each text before it is cut up.  That gives every character, and the end of the
text, a trigram of its own, so phrases of one or two characters are looked up by prefix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidewire import schemas as S
from tidewire.functions.timefmt import parse_published
from tidewire.operators.news import search_articles
from tidewire.session import checkpoint_root
from tidewire.streaming.sinks import write_batch

SEARCHED = ("title", "description", "content")
SIZE = 3
#: Characters of text, and so at most as many postings, that one task sorts into a file.
TASK_CHARACTERS = 1_000_000
_END = "\0" * SIZE
_PLACE = ["lang", "day"]
POSTING = StructType([StructField("trigram", StringType()), *(S.ARCHIVE_ARTICLE[c] for c in ("poll_id", "position", "lang")),
                      StructField("day", IntegerType())])
INDEXED_ARTICLE = StructType([*S.ARCHIVE_ARTICLE.fields, StructField("day", IntegerType())])


def _day(time: Column) -> Column:
    """Days since the epoch, in UTC."""
    return F.floor(F.unix_seconds(time) / 86_400).cast("int")


def trigrams(text: Column) -> Column:
    """The trigrams of a lower-cased text, one from each character and one from its end."""
    return F.regexp_extract_all(F.concat(F.lower(text), F.lit(_END)), F.lit(f"(?s)(?=(.{{{SIZE}}}))"), F.lit(1))


def covering_trigrams(phrase: str) -> list[str]:
    """The fewest trigrams that hold every character of a phrase of three or more."""
    starts = {*range(0, len(phrase) - SIZE + 1, SIZE), len(phrase) - SIZE}
    return sorted({phrase[i:i + SIZE] for i in starts})


def postings(articles: DataFrame) -> DataFrame:
    """``trigram, poll_id, position, lang, day`` of articles with a ``day``, once for each trigram."""
    texts = F.array(*(F.coalesce(trigrams(F.col(c)), F.array().cast("array<string>")) for c in SEARCHED))
    return articles.select(F.explode(F.array_distinct(F.flatten(texts))).alias("trigram"), "poll_id", "position", *_PLACE)


def sorted_postings(articles: DataFrame) -> DataFrame:
    """``postings`` with each partition sorted by language, day and trigram.

    Articles are shared out among the partitions before they are cut up, as postings take far more room.
    """
    texts = articles.select(*_PLACE, "poll_id", "position", *SEARCHED)
    characters = texts.agg(F.sum(sum(F.coalesce(F.length(c), F.lit(0)) for c in SEARCHED))).first()[0] or 0
    shared = texts.repartitionByRange(1 + characters // TASK_CHARACTERS, *_PLACE, "poll_id", "position")
    return postings(shared).sortWithinPartitions(*_PLACE, "trigram", "poll_id", "position")


def index_articles(articles: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch of flattened articles to the index in folder ``path``, once however often it is called.

    Articles without a time of publication, which no search by time finds, are left out.
    """
    dated = articles.withColumn("day", _day(parse_published("publishedAt"))).where("day is not null and lang is not null")
    write_batch(dated, f"{path}/articles", batch_id, partition_by=_PLACE)
    write_batch(sorted_postings(dated), f"{path}/postings", batch_id, partition_by=_PLACE)


def candidates(spark: SparkSession, path: str, phrase: str, lang: str, start: str, end: str) -> DataFrame:
    """``poll_id, position, day`` of the articles that may hold ``phrase``, which is in lower case."""
    between = F.col("day").between(*(_day(F.to_timestamp(F.lit(t))) for t in (start, end)))
    rows = spark.read.schema(POSTING).parquet(f"{path}/postings").where((F.col("lang") == lang) & between)
    key = ["poll_id", "position", "day"]
    if len(phrase) < SIZE:
        return rows.where(F.col("trigram").startswith(phrase)).select(key).distinct()
    wanted = covering_trigrams(phrase)
    same = reduce(Column.__or__, (F.col("trigram") == t for t in wanted))
    return rows.where(same).groupBy(key).agg(F.count_distinct("trigram").alias("n")).where(F.col("n") == len(wanted)).drop("n")


def search_index(spark: SparkSession, path: str, phrase: str, lang: str, start: str, end: str) -> DataFrame:
    """The indexed articles that ``search_articles`` finds among all of them, for any phrase."""
    checkpoint_root(spark)
    found = candidates(spark, path, phrase.lower(), lang, start, end).checkpoint()
    # At most as many rows as there are days between start and end.
    days = [r["day"] for r in found.select("day").distinct().collect()]
    articles = spark.read.schema(INDEXED_ARTICLE).parquet(f"{path}/articles").where(F.col("day").isin(days))
    return search_articles(articles, phrase, lang, start, end).join(found, ["poll_id", "position", "day"], "left_semi").drop("day")
