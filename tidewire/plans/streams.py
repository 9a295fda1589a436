"""Streaming jobs over the landed tables, replayed as streams.

Each job runs its query with ``availableNow`` (process what has landed, then stop) and a
checkpoint folder under the session's checkpoint directory, then returns its output read back.
A job that is given the ``work_dir`` of an earlier run goes on where that run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.functions import messages as M
from tidewire.functions import text as T
from tidewire.plans.sqlparts import UNIQUE_POSTS, clean_sql
from tidewire.operators import landing as L
from tidewire.operators import news as N
from tidewire.operators.posts import dedupe_posts, late_posts
from tidewire.plans.news import FLAT_SQL
from tidewire.plans.posts import FRAME_LINES_SQL
from tidewire.session import job_dir
from tidewire.sources import files
from tidewire.sources.tables import read_table, read_table_stream, stream_lines, stream_parquet, table_path
from tidewire.sources.topics import read_topic as subscribe
from tidewire.streaming import counts as SC
from tidewire.streaming import sinks
from tidewire.streaming.publish import IngestNews, PublishPosts

POST_TOPICS = ("posts_pt", "posts_en")
NEWS_TOPICS = ("news_pt", "news_en")
# Slices of arrival time in which event-time counts replay the landed feed.
REPLAY_SLICES = 4


def read_topic(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Post topics subscribed from the earliest offset, key and value as text."""
    out = work_dir or job_dir(spark, "read_topic", data_dir)
    records = subscribe(spark, table_path(data_dir, "topic_records"), POST_TOPICS)
    sinks.run_stream(L.expose_records(records), out + "/checkpoint", path=out + "/records")
    return spark.read.parquet(out + "/records")


READ_TOPIC_SQL = """SELECT topic, partition, "offset", timestamp, TRY(decode(key)) AS key_text,
  TRY(decode(value)) AS value_text FROM topic_records WHERE topic IN ('posts_pt', 'posts_en')"""


def subscribe_from_newest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          first_start: str = "2024-03-11T00:00:00Z") -> DataFrame:
    """All topics from their newest record on, as of ``first_start``, read on through restarts.

    Where reading began is kept in ``work_dir``, so a later run goes on after the last record read.
    """
    out = work_dir or job_dir(spark, "subscribe_from_newest", data_dir)
    landed = read_table(spark, data_dir, "topic_records").where(F.col("timestamp") < F.to_timestamp(F.lit(first_start)))
    records = subscribe(spark, table_path(data_dir, "topic_records"), starting="latest", positions=out + "/positions", landed=landed)
    sinks.run_stream(L.expose_records(records).drop("key_text"), out + "/checkpoint", path=out + "/records")
    return spark.read.parquet(out + "/records")


SUBSCRIBE_FROM_NEWEST_SQL = """WITH s AS (
  SELECT topic, partition, max("offset") + 1 AS start FROM topic_records WHERE timestamp < '2024-03-11 00:00:00+00' GROUP BY ALL)
SELECT r.topic, r.partition, r."offset", r.timestamp, TRY(decode(value)) AS value_text
FROM topic_records r LEFT JOIN s USING (topic, partition) WHERE start IS NULL OR r."offset" >= start"""


def read_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The relayed lines read as a stream."""
    out = work_dir or job_dir(spark, "read_lines", data_dir)
    lines = read_table_stream(spark, data_dir, "relay_lines", S.RELAY_LINE)
    sinks.run_stream(lines, out + "/checkpoint", path=out + "/lines")
    return spark.read.parquet(out + "/lines").select("seq", "arrived_at", "value")


READ_LINES_SQL = "SELECT seq, arrived_at, value FROM relay_lines"


def _topic_counts(spark: SparkSession, data_dir: str, job: str, topics, decode,
                  work_dir: str | None) -> DataFrame:
    out = work_dir or job_dir(spark, job, data_dir)
    records = subscribe(spark, table_path(data_dir, "topic_records"), topics)
    texts = records.select("topic", "timestamp", decode("value").alias("text")).where(F.col("text").isNotNull())
    counts = SC.windowed_word_counts(texts)
    sinks.run_stream(counts, out + "/checkpoint", mode="update",
                     foreach_batch=sinks.BatchFolderSink(out + "/changes"))
    return sinks.latest_by_key(spark, out + "/changes", ["topic", "window_start", "word"]) \
        .select("topic", "window_start", "word", "n")


def live_word_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Words of post messages per topic and 15-second window, updated each trigger."""
    return _topic_counts(spark, data_dir, "live_word_counts", POST_TOPICS, M.decode_post, work_dir)


def news_word_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Words of news messages per topic and 15-second window."""
    return _topic_counts(spark, data_dir, "news_word_counts", NEWS_TOPICS, M.decode_news, work_dir)


def subscriber_word_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           live_s: float | None = None, every: str = "15 seconds") -> DataFrame:
    """Words of undecoded messages of all topics per 15-second window, ten of each window previewed.

    Counts what has landed, or, given ``live_s``, what lands in so many seconds, ``every`` interval.
    Each trigger writes the ten highest counts of every topic and window it changed to ``previews``.
    """
    out = work_dir or job_dir(spark, "subscriber_word_counts", data_dir)
    records = read_table_stream(spark, data_dir, "topic_records", S.TOPIC_RECORD).where(F.col("value").isNotNull())
    texts = records.select("topic", "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("text"))

    def show(changed: DataFrame, batch_id: int) -> None:
        known = None
        if batch_id:
            known = sinks.read_batches(spark, out + "/previews").where(F.col("batch_id") < batch_id)
        sinks.write_batch(SC.window_previews(SC.preview_candidates(changed, known)), out + "/previews", batch_id)

    def keep(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        sinks.write_batch(changed, out + "/changes", batch_id)
        show(changed, batch_id)
        changed.unpersist()

    sinks.run_stream(SC.windowed_word_counts(texts, split=T.split_words), out + "/checkpoint", mode="update",
                     foreach_batch=keep, live_s=live_s, every=every)
    # A stop may have come between the counts of a batch and their preview.
    shown = sinks.next_batch(spark, out + "/previews")
    if sinks.committed(spark, sinks.batch_folder(out + "/changes", shown)):
        show(sinks.read_batches(spark, out + "/changes").where(F.col("batch_id") == shown), shown)
    keys = ["topic", "window_start", "word"]
    counts = sinks.latest_by_key(spark, out + "/changes", keys)
    # A window's preview fills every rank that an earlier one had, so the latest word of each rank holds.
    ranks = sinks.latest_by_key(spark, out + "/previews", ["topic", "window_start", "preview_rank"])
    return counts.join(ranks.select(*keys, "preview_rank"), keys, "left").select(*keys, "n", "preview_rank")


def _topic_counts_sql(kind: str) -> str:
    from tidewire.plans.landing import DECODE_MESSAGES_SQL
    from tidewire.plans.sqlparts import floor_sql, words_sql
    return f"""WITH decoded AS ({DECODE_MESSAGES_SQL})
SELECT topic, window_start, word, count(*) AS n FROM (
  SELECT topic, {floor_sql('timestamp', 15)} AS window_start, unnest({words_sql('text')}) AS word
  FROM decoded WHERE starts_with(topic, '{kind}_')) GROUP BY ALL"""


LIVE_WORD_COUNTS_SQL = _topic_counts_sql("posts")
NEWS_WORD_COUNTS_SQL = _topic_counts_sql("news")


def _relay(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "relay_lines", S.RELAY_LINE)


def running_token_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cumulative token counts over the relayed lines, the full state emitted each trigger."""
    out = work_dir or job_dir(spark, "running_token_counts", data_dir)
    counts = SC.running_token_counts(_relay(spark, data_dir))
    sinks.run_stream(counts, out + "/checkpoint", mode="complete",
                     foreach_batch=sinks.BatchFolderSink(out + "/snapshots"))
    return sinks.last_batch(spark, out + "/snapshots", ["token"]).select("token", "n")


RUNNING_TOKEN_COUNTS_SQL = """SELECT token, count(*) AS n FROM (
  SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS token FROM relay_lines) GROUP BY token"""


def relay_post_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      live_s: float | None = None, every: str = "2 seconds") -> DataFrame:
    """Posts relayed once each as lines of text files, and running token totals over those lines.

    Counts what has landed, or, given ``live_s``, stays up so many seconds and updates the totals
    ``every`` interval.
    """
    out = work_dir or job_dir(spark, "relay_post_counts", data_dir)
    posts = SC.dedupe_stream(_feed_stream(spark, data_dir).where(F.col("text").isNotNull()))
    sinks.run_stream(posts.select(F.explode(T.frame_lines("text")).alias("value")), out + "/relay",
                     path=out + "/lines", fmt="text")
    sinks.run_stream(SC.running_token_counts(stream_lines(spark, out + "/lines")), out + "/checkpoint", mode="complete",
                     foreach_batch=sinks.BatchFolderSink(out + "/snapshots"), live_s=live_s, every=every)
    return sinks.last_batch(spark, out + "/snapshots", ["token"]).select("token", "n")


RELAY_POST_COUNTS_SQL = f"""SELECT token, count(*) AS n FROM (
  SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS token FROM ({FRAME_LINES_SQL})) GROUP BY token"""


def trending_hashtags(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running top-10 hashtag board over the relayed lines; each trigger's board is handed on."""
    out = work_dir or job_dir(spark, "trending_hashtags", data_dir)
    counts = SC.running_hashtag_counts(_relay(spark, data_dir))
    board = sinks.BatchFolderSink(out + "/boards",
                                  lambda df, bid: SC.with_trigger_time(SC.board_of(df), bid))
    sinks.run_stream(counts, out + "/checkpoint", mode="complete", foreach_batch=board)
    return sinks.last_batch(spark, out + "/boards", ["rank"]).select("rank", "hashtag", "hashtag_count")


TRENDING_HASHTAGS_SQL = """SELECT row_number() OVER (ORDER BY hashtag_count DESC, hashtag)::INTEGER AS rank,
  hashtag, hashtag_count FROM (
  SELECT hashtag, count(*) AS hashtag_count FROM (
    SELECT unnest(list_filter(string_split(value, ' '), lambda x: x <> '' AND contains(x, '#'))) AS hashtag
    FROM relay_lines) GROUP BY hashtag)
ORDER BY hashtag_count DESC, hashtag LIMIT 10"""


def write_snapshots(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each trigger's full running token counts with its trigger time, as handed to a consumer
    (here: a snapshot table)."""
    out = work_dir or job_dir(spark, "write_snapshots", data_dir)

    def to_table(df, batch_id, when):
        sinks.write_batch(SC.with_trigger_time(df, batch_id, when), out + "/snapshots", batch_id)

    counts = SC.running_token_counts(_relay(spark, data_dir))
    sinks.run_stream(counts, out + "/checkpoint", mode="complete",
                     foreach_batch=SC.snapshot_consumer(to_table))
    return sinks.read_batches(spark, out + "/snapshots").select("snapshot_id", "trigger_time", "token", "n")


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "feed_posts", S.POST)


def streaming_dedupe_posts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Posts emitted the first time their id is seen on the live stream."""
    out = work_dir or job_dir(spark, "streaming_dedupe_posts", data_dir)
    uniq = SC.dedupe_stream(_feed_stream(spark, data_dir)).select("post_id", "ts", "author", "lang", "text")
    sinks.run_stream(uniq, out + "/checkpoint", path=out + "/posts")
    return spark.read.parquet(out + "/posts")


STREAMING_DEDUPE_POSTS_SQL = """SELECT DISTINCT ON (post_id) post_id, ts, author, lang, text FROM feed_posts
ORDER BY post_id, received_at, text NULLS LAST"""


def event_time_word_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned-word counts in closed 15-second event-time windows behind a 30-second watermark.

    The landed feed is replayed in slices of arrival time.  A live stream moves its watermark with
    every few posts, a replay only with every slice, so posts that were late on arrival are taken out
    before.  A further run in the same ``work_dir`` replays the deliveries that no earlier one did.
    """
    out = work_dir or job_dir(spark, "event_time_word_counts", data_dir)
    feed = read_table(spark, data_dir, "feed_posts")
    fresh = feed.join(late_posts(feed).select("post_id"), "post_id", "left_anti").select(feed.columns)
    done = sinks.next_batch(spark, out + "/feed")
    if done:
        # A half-written batch has the next number and is replaced.
        replayed = sinks.read_batches(spark, out + "/feed").where(F.col("batch_id") < done).select(
            F.col("post_id").alias("_id"), F.col("received_at").alias("_at"))
        fresh = fresh.join(replayed, F.col("post_id").eqNullSafe(F.col("_id"))
                           & F.col("received_at").eqNullSafe(F.col("_at")), "left_anti")
    arrived = F.unix_micros("received_at")
    first, last = fresh.agg(F.min(arrived), F.max(arrived)).first()
    part = F.floor((arrived - F.lit(first or 0)) * REPLAY_SLICES / F.lit((last or 0) - (first or 0) + 1))
    for i in range(REPLAY_SLICES):
        sinks.write_batch(fresh.where(part == i), out + "/feed", done + i)
        landed = stream_parquet(spark, out + "/feed/*", S.POST)
        sinks.run_stream(SC.event_time_word_counts(landed), out + "/checkpoint", mode="append", path=out + "/counts")
    return spark.read.parquet(out + "/counts")


def _published(spark: SparkSession, data_dir: str, job: str, work_dir: str | None) -> DataFrame:
    out = work_dir or job_dir(spark, job, data_dir)
    lines = read_table_stream(spark, data_dir, "post_json")
    handler = PublishPosts(out, read_table(spark, data_dir, "track_terms"),
                           read_table(spark, data_dir, "topic_routes"))
    sinks.run_stream(lines, out + "/checkpoint", foreach_batch=handler)
    return sinks.read_batches(spark, out + "/messages").dropDuplicates(["file", "line_no"])


def publish_posts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Tracked, routed posts from the landed JSON stream, cleaned and published per topic;
    bad lines dead-lettered and cleaned text appended to a log."""
    return _published(spark, data_dir, "publish_posts", work_dir).select("topic", "post_id", "value")


def write_topic(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The published post messages read back from their topic folders: ``topic, value``."""
    return _published(spark, data_dir, "write_topic", work_dir).select("topic", "value")


def ingest_news(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """News polls streamed into an archive partitioned by poll, with per-poll totals."""
    out = work_dir or job_dir(spark, "ingest_news", data_dir)
    polls = read_table_stream(spark, data_dir, "news_polls", S.NEWS_POLL)
    sinks.run_stream(polls, out + "/checkpoint", foreach_batch=IngestNews(out))
    archive = files.read_json(spark, out + "/archive", S.ARCHIVE_ARTICLE)
    return archive.select(*[f.name for f in S.ARCHIVE_ARTICLE.fields])


INGEST_NEWS_SQL = f"""WITH {FLAT_SQL} SELECT poll_id, polled_at, lang, position, source_id, source_name, author, title,
  description, url, urlToImage, publishedAt, content FROM flat"""


def write_text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every distinct post appended to a text log, one line per post, read back."""
    out = job_dir(spark, "write_text_log", data_dir) + "/log"
    posts = dedupe_posts(read_table(spark, data_dir, "feed_posts").where(F.col("text").isNotNull()),
                         ["post_id", "text"])
    files.append_text_log(posts.select(T.clean_text("text").alias("value")), out)
    return files.read_text_log(spark, out)




WRITE_TEXT_LOG_SQL = f"""WITH {UNIQUE_POSTS}
SELECT {clean_sql('text')} AS value FROM posts WHERE text IS NOT NULL"""


def _published_sql(columns: str) -> str:
    from tidewire.plans.landing import CLASSIFIED_SQL
    from tidewire.plans.posts import _TRACK_TOKENS
    return f"""WITH {CLASSIFIED_SQL},
good AS (SELECT file, line_no, (raw ->> '$.post_id')::BIGINT AS post_id, raw ->> '$.lang' AS lang,
                raw ->> '$.text' AS text FROM c WHERE reason IS NULL),
pt AS (SELECT *, list_distinct({_TRACK_TOKENS.format(c='text')}) AS toks FROM good),
tt AS (SELECT term_id, lang, list_distinct({_TRACK_TOKENS.format(c='value')}) AS toks FROM track_terms),
m AS (SELECT DISTINCT pt.file, pt.line_no FROM pt JOIN tt
        ON (tt.lang IS NULL OR tt.lang = pt.lang) AND len(tt.toks) > 0 AND list_has_all(pt.toks, tt.toks)),
msg AS (SELECT r.topic, g.post_id, to_json({{'number': {clean_sql('g.text')}}}) AS value
        FROM good g JOIN m USING (file, line_no)
        JOIN (SELECT DISTINCT lang, topic FROM topic_routes WHERE kind = 'post') r ON g.lang = r.lang)
SELECT {columns} FROM msg"""


PUBLISH_POSTS_SQL = _published_sql("topic, post_id, value")
WRITE_TOPIC_SQL = _published_sql("topic, value")
