"""Explicit schemas for everything read from JSON, CSV or a stream (no inference)."""

from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

SOURCE = StructType([StructField("id", StringType()), StructField("name", StringType())])

ARTICLE = StructType([
    StructField("source", SOURCE),
    StructField("author", StringType()),
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("url", StringType()),
    StructField("urlToImage", StringType()),
    StructField("publishedAt", StringType()),
    StructField("content", StringType()),
])

# One news-search response per poll, with the request that produced it.
NEWS_POLL = StructType([
    StructField("poll_id", LongType()),
    StructField("polled_at", TimestampType()),
    StructField("lang", StringType()),
    StructField("query", StringType()),
    StructField("sort_by", StringType()),
    StructField("page", IntegerType()),
    StructField("status", StringType()),
    StructField("totalResults", LongType()),
    StructField("articles", ArrayType(ARTICLE)),
])

# Flattened article rows of the archive.
ARCHIVE_ARTICLE = StructType([
    StructField("poll_id", LongType()),
    StructField("polled_at", TimestampType()),
    StructField("lang", StringType()),
    StructField("position", IntegerType()),
    StructField("source_id", StringType()),
    StructField("source_name", StringType()),
    StructField("author", StringType()),
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("url", StringType()),
    StructField("urlToImage", StringType()),
    StructField("publishedAt", StringType()),
    StructField("content", StringType()),
])

# Fields of one landed post JSON object.  ts stays text: it arrives in two formats.
POST_JSON = StructType([
    StructField("post_id", LongType()),
    StructField("ts", StringType()),
    StructField("author", StringType()),
    StructField("lang", StringType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("text", StringType()),
])

POST = StructType([
    StructField("post_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("author", StringType()),
    StructField("lang", StringType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("text", StringType()),
])

# A message topic record, as a broker consumer exposes it.
TOPIC_RECORD = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("timestamp", TimestampType()),
])

# Where reading a partition of a topic begins.
TOPIC_POSITION = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("start", LongType()),
])

HEADLINE = StructType([StructField(c, StringType()) for c in
                       ("url", "title", "source_name", "published_at", "lang")])

RELAY_LINE = StructType([
    StructField("seq", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("value", StringType()),
])

# The current version of an article url, with what is known of all its polls.
URL_VERSION = StructType([
    StructField("url", StringType()),
    StructField("version", StructType([f for f in ARCHIVE_ARTICLE.fields if f.name != "url"])),
    StructField("first_seen", TimestampType()),
    StructField("times_seen", LongType()),
])
