"""Jobs on tracked terms over time, authors per hour and influential accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.operators import counts as C
from tidewire.operators import trends as R
from tidewire.operators.news import archive_view, flatten_articles, url_versions
from tidewire.operators import posts as P
from tidewire.plans.news import ARCHIVE_UPSERT_SQL
from tidewire.plans.posts import _TRACK_TOKENS, TRACK_POSTS_SQL
from tidewire.plans.posts import TRACKED_TERM_VOLUME_SQL as VOLUME_SQL
from tidewire.plans.sqlparts import UNIQUE_POSTS
from tidewire.session import checkpoint_root, job_dir
from tidewire.sources.tables import read_table, read_table_stream
from tidewire.streaming import sinks
from tidewire.streaming.alerts import AuthorSketches, FirstSeenAlerts


def tracked_term_first_seen(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """First post of each tracked term in each language, with one alert per new pair."""
    out = work_dir or job_dir(spark, "tracked_term_first_seen", data_dir)
    terms = read_table(spark, data_dir, "track_terms")
    sinks.run_stream(read_table_stream(spark, data_dir, "feed_posts", S.POST), out + "/checkpoint",
                     foreach_batch=FirstSeenAlerts(out, terms))
    first = R.earliest(sinks.read_batches(spark, out + "/first"))
    return first.join(terms.select("term_id", "value"), "term_id").select(
        "term_id", "value", "lang", "first_ts", "post_id")


TRACKED_TERM_FIRST_SEEN_SQL = f"""WITH {UNIQUE_POSTS},
m AS (SELECT t.term_id, p.lang, p.ts, p.post_id,
             row_number() OVER (PARTITION BY t.term_id, p.lang ORDER BY p.ts, p.post_id) AS rn
      FROM ({TRACK_POSTS_SQL}) t JOIN posts p USING (post_id))
SELECT term_id, value, m.lang, ts AS first_ts, post_id FROM m JOIN track_terms USING (term_id) WHERE rn = 1"""


def tracked_term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a tracked term is posted over three times as often as in the day before."""
    posts = read_table(spark, data_dir, "feed_posts")
    volume = P.tracked_term_volume(posts, read_table(spark, data_dir, "track_terms"))
    return R.term_bursts(volume, posts)


TRACKED_TERM_BURSTS_SQL = f"""WITH v AS ({VOLUME_SQL}),
h AS (SELECT term_id, hour, n_posts, coalesce((SELECT sum(w.n_posts) FROM v w WHERE w.term_id = v.term_id
        AND w.hour < v.hour AND w.hour >= v.hour - INTERVAL 24 HOUR), 0)::BIGINT AS prev_24h FROM v)
SELECT * FROM h WHERE n_posts >= 3 AND 8 * n_posts > prev_24h
  AND hour >= (SELECT date_trunc('hour', min(ts)) + INTERVAL 24 HOUR FROM feed_posts)"""


def term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts and news articles on each tracked term, and which came first."""
    articles = archive_view(url_versions(flatten_articles(read_table(spark, data_dir, "news_polls"))))
    return R.term_coverage(read_table(spark, data_dir, "feed_posts"), articles,
                           read_table(spark, data_dir, "track_terms"))


# Distinct posts, and the articles with a valid time that match a tracked term.
_COVERED = f"""{UNIQUE_POSTS},
texts AS (SELECT url, lang, try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ') AS published,
                 {_TRACK_TOKENS.format(c="concat_ws(' ', title, description, content)")} AS toks
          FROM ({ARCHIVE_UPSERT_SQL})
          WHERE regexp_full_match(publishedAt, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ')),
tt AS (SELECT term_id, lang, list_distinct({_TRACK_TOKENS.format(c='value')}) AS toks FROM track_terms),
covered AS (SELECT url, term_id, published FROM texts JOIN tt ON (tt.lang IS NULL OR tt.lang = texts.lang)
              AND len(tt.toks) > 0 AND list_has_all(texts.toks, tt.toks) WHERE published IS NOT NULL)"""

TERM_COVERAGE_SQL = f"""WITH {_COVERED},
p AS (SELECT t.term_id, ts::DATE AS day, count(*) AS n_posts, min(ts) AS first_post_at
      FROM ({TRACK_POSTS_SQL}) t JOIN posts USING (post_id) GROUP BY ALL),
a AS (SELECT term_id, published::DATE AS day, count(*) AS n_articles, min(published) AS first_article_at
      FROM covered GROUP BY ALL)
SELECT term_id, day, coalesce(n_posts, 0) AS n_posts, coalesce(n_articles, 0) AS n_articles,
       first_post_at, first_article_at FROM p FULL JOIN a USING (term_id, day)"""


def news_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """How posts on an article's tracked terms change from the hour before it to the hour after."""
    articles = archive_view(url_versions(flatten_articles(read_table(spark, data_dir, "news_polls"))))
    return R.news_echo(read_table(spark, data_dir, "feed_posts"), articles, read_table(spark, data_dir, "track_terms"))


NEWS_ECHO_SQL = f"""WITH {_COVERED},
p AS (SELECT term_id, ts FROM ({TRACK_POSTS_SQL}) t JOIN posts USING (post_id))
SELECT url, c.term_id, published AS published_at, count(ts) FILTER (WHERE ts < published) AS n_before,
       count(ts) FILTER (WHERE ts >= published) AS n_after
FROM covered c LEFT JOIN p ON p.term_id = c.term_id
 AND ts >= published - INTERVAL 1 HOUR AND ts < published + INTERVAL 1 HOUR GROUP BY ALL"""


def suggest_track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set posts on the tracked subject apart, as candidates for further terms."""
    return R.telling_words(read_table(spark, data_dir, "feed_posts"), read_table(spark, data_dir, "track_terms"))


SUGGEST_TRACK_TERMS_SQL = f"""WITH {UNIQUE_POSTS},
subject AS (SELECT DISTINCT post_id FROM ({TRACK_POSTS_SQL})),
marked AS (SELECT lang, post_id IN (FROM subject) AS is_on, list_distinct({_TRACK_TOKENS.format(
    c="array_to_string(list_filter(string_split(text, ' '), lambda x: x <> 'RT' AND NOT contains(x, 'http')), ' ')")}) AS words
  FROM posts WHERE text IS NOT NULL),
totals AS (SELECT lang AS l, count(*) FILTER (is_on) AS a, count(*) FILTER (NOT is_on) AS b FROM marked GROUP BY lang),
counts AS (SELECT lang, word, count(*) FILTER (is_on) AS n_on, count(*) FILTER (NOT is_on) AS n_off
  FROM (SELECT lang, is_on, unnest(words) AS word FROM marked) GROUP BY ALL),
shares AS (SELECT *, (n_on + 0.5::DOUBLE) / (a + 1) AS p, (n_off + 0.5::DOUBLE) / (b + 1) AS q
  FROM counts JOIN totals ON lang IS NOT DISTINCT FROM l WHERE n_on > 0 AND a > 0 AND b > 0
   AND word NOT IN (SELECT unnest({_TRACK_TOKENS.format(c='value')}) FROM track_terms))
SELECT lang, word, n_on, n_off, (ln(p / (1 - p)) - ln(q / (1 - q))) / sqrt(1 / (n_on + 0.5::DOUBLE)
  + 1 / (a - n_on + 0.5::DOUBLE) + 1 / (n_off + 0.5::DOUBLE) + 1 / (b - n_off + 0.5::DOUBLE)) AS score
FROM shares WHERE p > q"""


def repost_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts scored by who reposts them."""
    checkpoint_root(spark)
    return R.influence(R.repost_links(read_table(spark, data_dir, "feed_posts")))


def hourly_post_sketches(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stored sketches of each hour's authors, with estimates for the hour and the 24 hours it ends."""
    out = work_dir or job_dir(spark, "hourly_post_sketches", data_dir)
    sinks.run_stream(read_table_stream(spark, data_dir, "feed_posts", S.POST), out + "/checkpoint",
                     foreach_batch=AuthorSketches(out))
    return C.trailing_authors(sinks.last_batch(spark, out + "/hours"))
