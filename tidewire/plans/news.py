"""Jobs over the news polls: flattening, paging, search, archive and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.operators import news as N
from tidewire.operators.search import index_articles, search_index
from tidewire.plans.sqlparts import clean_sql
from tidewire.session import job_dir
from tidewire.sources import files
from tidewire.sources.tables import read_table, read_table_stream
from tidewire.streaming import sinks
from tidewire.streaming.archive import UrlArchive
from tidewire.streaming.publish import KeepPolls, SearchNews, new_descriptions

POLLS = "news_polls"
FLAT_COLUMNS = ("poll_id", "position", "lang", "source_id", "source_name", "author", "title",
                "description", "url", "urlToImage", "publishedAt", "content")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POLLS)


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.flatten_articles(_polls(spark, data_dir))


FLAT_SQL = """
flat AS (
  SELECT poll_id, polled_at, lang, (i - 1)::INTEGER AS position,
         articles[i].source.id AS source_id, articles[i].source.name AS source_name,
         articles[i].author AS author, articles[i].title AS title, articles[i].description AS description,
         articles[i].url AS url, articles[i].urlToImage AS urlToImage,
         articles[i].publishedAt AS publishedAt, articles[i].content AS content
  FROM news_polls, range(1, len(articles) + 1) AS r(i)
  WHERE status = 'ok' AND articles IS NOT NULL
)"""


def flatten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article of every successful poll."""
    return _articles(spark, data_dir).select(*FLAT_COLUMNS)


FLATTEN_ARTICLES_SQL = f"WITH {FLAT_SQL} SELECT {', '.join(FLAT_COLUMNS)} FROM flat"


def poll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported matches and returned articles per poll."""
    return N.poll_totals(_polls(spark, data_dir))


POLL_TOTALS_SQL = """SELECT poll_id, polled_at, lang, totalResults AS total_results,
  coalesce(len(articles), 0)::INTEGER AS n_articles FROM news_polls"""


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All articles in archive order, newest poll first."""
    return N.merge_archive(_articles(spark, data_dir)).select("archive_pos", "poll_id", "position", "url")


MERGE_ARCHIVE_SQL = f"""WITH {FLAT_SQL}
SELECT (row_number() OVER (ORDER BY polled_at DESC, poll_id DESC, position) - 1) AS archive_pos,
       poll_id, position, url FROM flat"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page (100 per page) of each poll's ranking."""
    return N.page_articles(_articles(spark, data_dir)).select("poll_id", "rank", "position", "url")


PAGE_ARTICLES_SQL = f"""WITH {FLAT_SQL}
SELECT poll_id, rank, position, url FROM (
  SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY
           try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST, url ASC NULLS LAST, position)::INTEGER AS rank,
         position, url FROM flat) WHERE rank BETWEEN 1 AND 100"""


SEARCH_DEFAULTS = dict(phrase="vale serena", lang="pt",
                       start="2024-03-04T00:00:00Z", end="2024-03-11T00:00:00Z")


def search_articles(spark: SparkSession, data_dir: str, work_dir: str | None = None, **search: str) -> DataFrame:
    """Articles of one language and time range that mention a phrase, by default ``SEARCH_DEFAULTS``.

    Polls that have landed since the last search in ``work_dir`` are added to its index first.
    """
    out = work_dir or job_dir(spark, "search_articles", data_dir)
    sinks.run_stream(read_table_stream(spark, data_dir, POLLS, S.NEWS_POLL), out + "/checkpoint",
                     foreach_batch=lambda polls, i: index_articles(N.flatten_articles(polls), out + "/index", i))
    return search_index(spark, out + "/index", **{**SEARCH_DEFAULTS, **search}).select(
        "poll_id", "position", "url", "publishedAt")


SEARCH_ARTICLES_SQL = f"""WITH {FLAT_SQL}
SELECT poll_id, position, url, publishedAt FROM flat
WHERE lang = 'pt'
  AND try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ') >= TIMESTAMP '2024-03-04 00:00:00'
  AND try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ') < TIMESTAMP '2024-03-11 00:00:00'
  AND (coalesce(contains(lower(title), 'vale serena'), false)
       OR coalesce(contains(lower(description), 'vale serena'), false)
       OR coalesce(contains(lower(content), 'vale serena'), false))"""


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request strings of each poll time."""
    return N.format_poll_times(_polls(spark, data_dir))


FORMAT_TIMESTAMP_SQL = """SELECT poll_id, strftime(polled_at, '%Y-%m-%dT%H:%M:%S') AS at_text,
  strftime(polled_at, '%Y-%m-%d') AS day_text FROM news_polls"""


def lookback_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute look-back range of each poll."""
    return N.lookback_bounds(_polls(spark, data_dir))


LOOKBACK_BOUNDS_SQL = """SELECT poll_id, polled_at - INTERVAL 15 MINUTE AS range_start, polled_at AS range_end,
  strftime(polled_at - INTERVAL 15 MINUTE, '%Y-%m-%dT%H:%M:%S') AS from_text,
  strftime(polled_at, '%Y-%m-%dT%H:%M:%S') AS to_text FROM news_polls"""


UPSERT_COLUMNS = ("url", "poll_id", "polled_at", "first_seen", "times_seen", "lang", "title",
                  "description", "publishedAt", "content")


def _stored_archive(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The url archive in folder ``out``, after adding the polls that have landed since the last call."""
    archive = UrlArchive(out + "/archive")
    sinks.run_stream(read_table_stream(spark, data_dir, POLLS, S.NEWS_POLL), out + "/checkpoint", foreach_batch=archive)
    return N.archive_view(archive.current(spark))


def archive_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One current row per article url, from an archive into which each batch of polls is merged."""
    out = work_dir or job_dir(spark, "archive_upsert", data_dir)
    return _stored_archive(spark, data_dir, out).select(*UPSERT_COLUMNS)


ARCHIVE_UPSERT_SQL = f"""WITH {FLAT_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY polled_at DESC, poll_id DESC, position) AS rn,
         min(polled_at) OVER (PARTITION BY url) AS first_seen,
         count(*) OVER (PARTITION BY url) AS times_seen
  FROM flat WHERE url IS NOT NULL)
SELECT {', '.join(UPSERT_COLUMNS)} FROM ranked WHERE rn = 1"""


def archive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose description changed between polls, with both versions."""
    return N.description_changes(_articles(spark, data_dir))


ARCHIVE_CHANGES_SQL = f"""WITH {FLAT_SQL},
v AS (SELECT url, poll_id, polled_at, description FROM flat WHERE url IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY url, poll_id ORDER BY position) = 1),
c AS (SELECT url, polled_at AS changed_at, lag(poll_id) OVER w AS old_poll_id, poll_id AS new_poll_id,
             lag(description) OVER w AS old_description, description AS new_description
      FROM v WINDOW w AS (PARTITION BY url ORDER BY polled_at, poll_id))
SELECT * FROM c WHERE old_poll_id IS NOT NULL AND old_description IS DISTINCT FROM new_description"""


def rank_news_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matches of every search by relevance, popularity and time."""
    archive = N.archive_view(N.url_versions(_articles(spark, data_dir)))
    return N.rank_matches(_polls(spark, data_dir), archive)


def _occurrences(column: str) -> str:
    return f"coalesce((length({column}) - length(replace(lower({column}), phrase, ''))) // length(phrase), 0)"


RANK_NEWS_MATCHES_SQL = f"""WITH archive AS ({ARCHIVE_UPSERT_SQL}),
s AS (SELECT DISTINCT lang, query, lower(regexp_replace(query, '^"|"$', '', 'g')) AS phrase FROM news_polls),
m AS (SELECT lang, query, url, times_seen,
             {" + ".join(map(_occurrences, ("title", "description", "content")))} AS n,
             CASE WHEN regexp_full_match(publishedAt, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ')
                  THEN epoch(try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ'))::BIGINT END AS published
      FROM s JOIN archive USING (lang) WHERE phrase <> ''),
o AS (SELECT *, 'relevancy' AS sort_by, n AS score FROM m WHERE n > 0
      UNION ALL SELECT *, 'popularity', times_seen FROM m WHERE n > 0
      UNION ALL SELECT *, 'publishedAt', published FROM m WHERE n > 0)
SELECT lang, query, sort_by, row_number() OVER (PARTITION BY lang, query, sort_by
         ORDER BY score DESC NULLS LAST, published DESC NULLS LAST, url) AS rank, url, score::BIGINT AS score FROM o"""


def scheduled_news_search(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          live_s: float | None = None, every: str = "15 minutes") -> DataFrame:
    """Each poll's page of the articles published in the 15 minutes before it, archived once.

    Searches the polls that have landed, or, given ``live_s``, those that land in so many seconds,
    ``every`` interval.  Each batch is searched for in all articles that have landed by then.  The
    number of matches of every poll is kept beside the pages.
    """
    out = work_dir or job_dir(spark, "scheduled_news_search", data_dir)
    search = SearchNews(out, lambda: _stored_archive(spark, data_dir, out + "/urls"))
    sinks.run_stream(read_table_stream(spark, data_dir, POLLS, S.NEWS_POLL), out + "/checkpoint",
                     foreach_batch=search, live_s=live_s, every=every)
    return sinks.read_batches(spark, out + "/pages").drop("batch_id")


SCHEDULED_NEWS_SEARCH_SQL = f"""WITH archive AS ({ARCHIVE_UPSERT_SQL}),
a AS (SELECT *, try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ') AS published FROM archive
      WHERE regexp_full_match(publishedAt, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ')),
p AS (SELECT *, lower(regexp_replace(query, '^"|"$', '', 'g')) AS phrase FROM news_polls),
m AS (SELECT p.poll_id, p.page, a.url, a.publishedAt,
             row_number() OVER (PARTITION BY p.poll_id ORDER BY published DESC, a.url)::INTEGER AS rank,
             count(*) OVER (PARTITION BY p.poll_id) AS total_results
      FROM p JOIN a ON a.lang = p.lang AND published >= p.polled_at - INTERVAL 15 MINUTE AND published < p.polled_at
       AND (coalesce(contains(lower(a.title), phrase), false) OR coalesce(contains(lower(a.description), phrase), false)
            OR coalesce(contains(lower(a.content), phrase), false)))
SELECT poll_id, rank, url, publishedAt, total_results FROM m
WHERE rank > (page - 1) * 100 AND rank <= page * 100"""


def publish_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned descriptions published to the news topic of their language."""
    messages, dead = N.publish_news(_articles(spark, data_dir), read_table(spark, data_dir, "topic_routes"))
    out = job_dir(spark, "publish_news", data_dir)
    dead.write.parquet(out + "/dead_letters")
    messages.select("topic", F.lit(None).cast("binary").alias("key"),
                    F.encode("value", "UTF-8").alias("value"), "poll_id", "position") \
        .write.partitionBy("topic").parquet(out + "/topics")
    back = spark.read.schema("key binary, value binary, poll_id long, position int, topic string").parquet(out + "/topics")
    return back.select("topic", "poll_id", "position", F.col("value").cast("string").alias("value"))


PUBLISH_NEWS_SQL = f"""WITH {FLAT_SQL}
SELECT r.topic, f.poll_id, f.position, to_json({clean_sql('f.description')} || chr(10)) AS value
FROM flat f JOIN (SELECT DISTINCT lang, topic FROM topic_routes WHERE kind = 'news') r ON f.lang = r.lang
WHERE f.description IS NOT NULL"""


def live_news_publisher(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        live_s: float | None = None, every: str = "15 minutes") -> DataFrame:
    """Article descriptions published when they are new or have changed, each text once.

    Publishes what has landed, or, given ``live_s``, what lands in so many seconds, ``every`` interval.
    Beside the ``messages``, polls are archived with their totals, and articles without a description
    go to ``dead_letters``.
    """
    out = work_dir or job_dir(spark, "live_news_publisher", data_dir)
    polls = read_table_stream(spark, data_dir, POLLS, S.NEWS_POLL)
    messages = new_descriptions(polls, read_table(spark, data_dir, "topic_routes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out + "/messages", batch_id, partition_by=["topic"])

    live = live_s is not None
    sinks.finish([sinks.start_stream(messages, out + "/publishing", foreach_batch=publish, every=every, live=live),
                  sinks.start_stream(polls, out + "/keeping", foreach_batch=KeepPolls(out), every=every, live=live)], live_s)
    return spark.read.schema("url string, text string, topic string").parquet(out + "/messages").select("topic", "url", "text")


LIVE_NEWS_PUBLISHER_SQL = f"""WITH {FLAT_SQL}
SELECT DISTINCT r.topic, f.url, {clean_sql('f.description')} || chr(10) AS text
FROM flat f JOIN topic_routes r ON f.lang = r.lang AND r.kind = 'news' WHERE f.description IS NOT NULL"""


WRITE_COLUMNS = ("poll_id", "position", "url", "title", "description", "content")


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles written as JSON partitioned by poll and read back."""
    out = job_dir(spark, "write_archive", data_dir) + "/archive"
    articles = _articles(spark, data_dir)
    files.write_json(articles, out, partition_by=["poll_id"], mode="overwrite")
    return files.read_json(spark, out, S.ARCHIVE_ARTICLE).select(*WRITE_COLUMNS)


WRITE_ARCHIVE_SQL = f"WITH {FLAT_SQL} SELECT {', '.join(WRITE_COLUMNS)} FROM flat"


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """News responses written as JSON lines and read back with the explicit nested schema."""
    out = job_dir(spark, "read_news", data_dir) + "/responses"
    files.write_json(_polls(spark, data_dir), out)
    back = files.read_json(spark, out, S.NEWS_POLL)
    n = F.when(F.col("articles").isNotNull(), F.size("articles"))
    return back.select("poll_id", "status", "totalResults", n.cast("int").alias("n_articles"),
                       F.to_json("articles", {"ignoreNullFields": "false"}).alias("articles_json"))


EXPORT_COLUMNS = ("url", "title", "source_name", "published_at", "lang")


def archive_headlines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current archive titles exported as CSV with a header, one file set per language."""
    view = N.archive_view(N.url_versions(_articles(spark, data_dir)))
    rows = view.where(F.col("title").isNotNull()).select(
        "url", "title", "source_name", F.col("publishedAt").alias("published_at"), "lang")
    out = job_dir(spark, "archive_headlines_export", data_dir) + "/headlines"
    files.write_csv(rows, out, partition_by=["lang"])
    return files.read_csv_strings(spark, out, EXPORT_COLUMNS[:-1], ["lang"]).select(*EXPORT_COLUMNS)


ARCHIVE_HEADLINES_EXPORT_SQL = f"""WITH {FLAT_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY polled_at DESC, poll_id DESC, position) AS rn
           FROM flat WHERE url IS NOT NULL)
SELECT url, title, source_name, publishedAt AS published_at, lang FROM ranked WHERE rn = 1 AND title IS NOT NULL"""


def read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline export written as CSV with a header and read back as strings."""
    out = job_dir(spark, "read_headlines", data_dir) + "/headlines"
    files.write_csv(read_table(spark, data_dir, "headlines").select(*EXPORT_COLUMNS), out)
    return files.read_csv_strings(spark, out, EXPORT_COLUMNS)


READ_HEADLINES_SQL = f"SELECT {', '.join(EXPORT_COLUMNS)} FROM headlines"


def news_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that would fetch what the news poller missed."""
    return N.missed_requests(read_table(spark, data_dir, "news_polls"))


NEWS_BACKFILL_SQL = """WITH ok AS (
  SELECT lang, query, polled_at - INTERVAL 15 MINUTE AS a, polled_at AS b, max(page) AS page,
         max(coalesce(totalResults, 0)) AS total
  FROM news_polls WHERE status = 'ok' GROUP BY lang, query, polled_at),
ends AS (SELECT lang, query, min(polled_at) - INTERVAL 15 MINUTE AS lo, max(polled_at) AS hi FROM news_polls GROUP BY ALL),
starts AS (SELECT lang, query, lo AS s, hi FROM ends
           UNION SELECT lang, query, b, hi FROM ok JOIN ends USING (lang, query)),
gaps AS (SELECT * FROM starts WHERE s < hi AND NOT EXISTS (
           SELECT 1 FROM ok WHERE ok.lang = starts.lang AND ok.query = starts.query AND a <= s AND s < b))
SELECT lang, query, 'gap' AS kind, s AS from_at,
       coalesce((SELECT min(a) FROM ok WHERE ok.lang = gaps.lang AND ok.query = gaps.query AND a > s), hi) AS to_at,
       1::BIGINT AS first_page, NULL::BIGINT AS last_page FROM gaps
UNION ALL
SELECT lang, query, 'pages', a, b, page + 1, (total + 99) // 100 FROM ok WHERE (total + 99) // 100 > page"""
