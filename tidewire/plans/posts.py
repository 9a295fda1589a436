"""Jobs over the post feed: cleaning, selection, routing, counting and boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import messages as M
from tidewire.functions import text as T
from tidewire.operators import counts as C
from tidewire.operators import posts as P
from tidewire.operators.languages import route_by_guess
from tidewire.plans.sqlparts import UNIQUE_POSTS, clean_sql, floor_sql, q, words_sql
from tidewire.session import job_dir
from tidewire.sources.tables import read_table

FEED = "feed_posts"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def _texts(spark: SparkSession, data_dir: str, non_null: bool = False) -> DataFrame:
    feed = _feed(spark, data_dir)
    if non_null:
        feed = feed.where(F.col("text").isNotNull())
    return P.dedupe_posts(feed, ["post_id", "text"])


# ---------------------------------------------------------------- per-post text columns

def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-folded text of every distinct post."""
    return _texts(spark, data_dir).select("post_id", T.fold_accents("text").alias("folded"))


FOLD_ACCENTS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, translate(text, {q(T.FOLD_FROM)}, {q(T.FOLD_TO)}) AS folded FROM posts"""


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every distinct post without the cleaner's punctuation set."""
    return _texts(spark, data_dir).select("post_id", T.strip_symbols("text").alias("stripped"))


STRIP_SYMBOLS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, translate(text, {q(T.EARLY_SYMBOLS + T.LATE_SYMBOLS)}, '') AS stripped FROM posts"""


def expand_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every distinct post with ``R$`` written out as ``reais``."""
    return _texts(spark, data_dir).select("post_id", T.expand_currency("text").alias("expanded"))


EXPAND_CURRENCY_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, replace(text, 'R$', 'reais') AS expanded FROM posts"""


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every distinct post with line feeds turned into spaces."""
    return _texts(spark, data_dir).select("post_id", T.flatten_newlines("text").alias("flat"))


FLATTEN_NEWLINES_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, replace(text, chr(10), ' ') AS flat FROM posts"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher's cleaned text of every distinct post."""
    return _texts(spark, data_dir).select("post_id", T.clean_text("text").alias("cleaned"))


CLEAN_TEXT_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, {clean_sql('text')} AS cleaned FROM posts"""


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space pieces (empty ones kept) of every distinct post with text."""
    return _texts(spark, data_dir, True).select("post_id", T.split_words("text").alias("words"))


SPLIT_WORDS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, string_split(text, ' ') AS words FROM posts WHERE text IS NOT NULL"""


def drop_noise_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space pieces without repost markers and links."""
    return _texts(spark, data_dir, True).select(
        "post_id", T.drop_noise_tokens(T.split_words("text")).alias("tokens"))


DROP_NOISE_TOKENS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, list_filter(string_split(text, ' '), lambda x: x <> 'RT' AND NOT contains(x, 'http')) AS tokens
FROM posts WHERE text IS NOT NULL"""


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pieces containing ``#`` of every distinct post with text."""
    return _texts(spark, data_dir, True).select("post_id", T.extract_hashtags("text").alias("hashtags"))


EXTRACT_HASHTAGS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, list_filter(string_split(text, ' '), lambda x: contains(x, '#')) AS hashtags
FROM posts WHERE text IS NOT NULL"""


def frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts framed as relay lines."""
    return P.frame_lines(_feed(spark, data_dir))


FRAME_LINES_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, (i - 1)::INTEGER AS line_no, parts[i] AS line
FROM (SELECT post_id, string_split(text || ' ', chr(10)) AS parts FROM posts WHERE text IS NOT NULL),
     range(1, len(parts) + 1) AS r(i)"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post message JSON of every distinct post with text."""
    return _texts(spark, data_dir, True).select(
        "post_id", M.encode_post(T.clean_text("text")).alias("value"))


ENCODE_MESSAGES_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, to_json({{'number': {clean_sql('text')}}}) AS value FROM posts WHERE text IS NOT NULL"""


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post feed with re-deliveries removed."""
    return P.dedupe_posts(_feed(spark, data_dir))


DEDUPE_POSTS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, ts, received_at, author, lang, lon, lat, text FROM posts"""


# ---------------------------------------------------------------- selection and routing

def track_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching tracked phrases, handles and hashtags."""
    return P.track_posts(_feed(spark, data_dir), read_table(spark, data_dir, "track_terms"))


_TRACK_TOKENS = (r"list_filter(regexp_split_to_array(lower({c}), '[^\p{{L}}\p{{Nd}}_@#]+'), "
                 "lambda x: x <> '')")

TRACK_POSTS_SQL = f"""WITH {UNIQUE_POSTS},
pt AS (SELECT post_id, lang, list_distinct({_TRACK_TOKENS.format(c='text')}) AS toks
       FROM posts WHERE text IS NOT NULL),
tt AS (SELECT term_id, lang, list_distinct({_TRACK_TOKENS.format(c='value')}) AS toks FROM track_terms)
SELECT pt.post_id, tt.term_id FROM pt JOIN tt
  ON (tt.lang IS NULL OR tt.lang = pt.lang) AND len(tt.toks) > 0 AND list_has_all(pt.toks, tt.toks)"""


def route_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose language has a post topic, with the topic."""
    return P.route_by_language(_feed(spark, data_dir), read_table(spark, data_dir, "topic_routes"))


ROUTE_BY_LANGUAGE_SQL = f"""WITH {UNIQUE_POSTS}
SELECT p.post_id, p.lang, r.topic FROM posts p
JOIN (SELECT DISTINCT lang, topic FROM topic_routes WHERE kind = 'post') r ON p.lang = r.lang"""


def detect_post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with a language guessed from its text, which routes it where it has none."""
    return route_by_guess(P.dedupe_posts(_feed(spark, data_dir), ["post_id", "lang", "text"]),
                          read_table(spark, data_dir, "topic_routes"))


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts inside the tracked box or carrying the tracked term."""
    return P.filter_region(_feed(spark, data_dir)).select("post_id", "lon", "lat", "in_box")


_IN_BOX = "coalesce(lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50, false)"

FILTER_REGION_SQL = f"""WITH {UNIQUE_POSTS}
SELECT post_id, lon, lat, {_IN_BOX} AS in_box FROM posts
WHERE {_IN_BOX} OR coalesce(contains(text, '#'), false)"""


def author_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest 20 posts of each tracked account."""
    return P.author_timeline(_feed(spark, data_dir), read_table(spark, data_dir, "track_terms"))


AUTHOR_TIMELINE_SQL = f"""WITH {UNIQUE_POSTS},
h AS (SELECT DISTINCT regexp_replace(value, '^@', '') AS author FROM track_terms WHERE kind = 'handle')
SELECT author, rank, post_id, ts, text FROM (
  SELECT p.author, row_number() OVER (PARTITION BY p.author ORDER BY p.ts DESC, p.post_id DESC)::INTEGER AS rank,
         p.post_id, p.ts, p.text
  FROM posts p JOIN h ON p.author = h.author) WHERE rank <= 20"""


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts behind a 30-second event-time watermark, in arrival order, put into quarantine."""
    quarantine = job_dir(spark, "late_posts", data_dir) + "/quarantine"
    P.late_posts(_feed(spark, data_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


LATE_POSTS_SQL = f"""WITH {UNIQUE_POSTS},
w AS (SELECT post_id, ts, received_at,
        max(ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
          - INTERVAL 30 SECOND AS wm
      FROM posts)
SELECT post_id, ts, received_at, epoch_us(wm) - epoch_us(ts) AS lateness_us FROM w WHERE ts < wm"""


def language_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language and 15-minute window, flagged when the language is routed."""
    return P.language_volume(_feed(spark, data_dir), read_table(spark, data_dir, "topic_routes"))


LANGUAGE_VOLUME_SQL = f"""WITH {UNIQUE_POSTS}
SELECT {floor_sql('ts', 900)} AS window_start, lang, count(*) AS n_posts,
       coalesce(lang IN (SELECT lang FROM topic_routes WHERE kind = 'post'), false) AS routed
FROM posts GROUP BY ALL"""


def tracked_term_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly matching posts and authors per tracked term."""
    return P.tracked_term_volume(_feed(spark, data_dir), read_table(spark, data_dir, "track_terms"))


def _tracked_volume_sql() -> str:
    body = TRACK_POSTS_SQL.replace("SELECT pt.post_id, tt.term_id FROM pt JOIN tt",
                                   "SELECT pt.post_id, tt.term_id, pt.ts, pt.author FROM pt JOIN tt")
    body = body.replace("SELECT post_id, lang, list_distinct(", "SELECT post_id, lang, ts, author, list_distinct(", 1)
    return (f"SELECT term_id, {floor_sql('ts', 3600)} AS hour, count(DISTINCT post_id) AS n_posts, "
            f"count(DISTINCT author) AS n_authors FROM ({body}) GROUP BY ALL")


TRACKED_TERM_VOLUME_SQL = _tracked_volume_sql()


# ---------------------------------------------------------------- counting and boards

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned words over all distinct posts."""
    return C.word_counts(_feed(spark, data_dir))


WORD_COUNTS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT word, count(*) AS n FROM (
  SELECT unnest({words_sql(clean_sql('text'))}) AS word FROM posts WHERE text IS NOT NULL)
GROUP BY word"""


def preview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest word counts, ties by word."""
    return C.preview_counts(C.word_counts(_feed(spark, data_dir)))


PREVIEW_COUNTS_SQL = f"""SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 10"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences over all distinct posts."""
    return C.hashtag_counts(_feed(spark, data_dir))


HASHTAG_COUNTS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT hashtag, count(*) AS hashtag_count FROM (
  SELECT unnest(list_filter(string_split(text, ' '), lambda x: contains(x, '#'))) AS hashtag
  FROM posts WHERE text IS NOT NULL)
GROUP BY hashtag"""


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent hashtags."""
    return C.top_hashtags(C.hashtag_counts(_feed(spark, data_dir)))


TOP_HASHTAGS_SQL = f"""SELECT row_number() OVER (ORDER BY hashtag_count DESC, hashtag)::INTEGER AS rank,
       hashtag, hashtag_count
FROM ({HASHTAG_COUNTS_SQL}) ORDER BY hashtag_count DESC, hashtag LIMIT 10"""


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hashtags are used together, and how much more often than by chance."""
    return C.related_hashtags(_feed(spark, data_dir))


RELATED_HASHTAGS_SQL = f"""WITH {UNIQUE_POSTS},
tags AS (SELECT DISTINCT post_id, unnest(list_filter(string_split(text, ' '), lambda x: contains(x, '#'))) AS tag
         FROM posts WHERE text IS NOT NULL),
each AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, any_value(x.n) AS n_a, any_value(y.n) AS n_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM tags) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.tag < b.tag
JOIN each x ON x.tag = a.tag JOIN each y ON y.tag = b.tag GROUP BY a.tag, b.tag"""


def leaderboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top hashtags folded into two aligned lists."""
    return C.leaderboard_payload(C.top_hashtags(C.hashtag_counts(_feed(spark, data_dir))))


LEADERBOARD_PAYLOAD_SQL = f"""SELECT coalesce(list(hashtag ORDER BY rank), []) AS labels,
       coalesce(list(hashtag_count ORDER BY rank), []) AS data
FROM ({TOP_HASHTAGS_SQL})"""


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent cleaned words per 15-second window of English posts."""
    return C.top_words_per_window(_feed(spark, data_dir))


TOP_WORDS_PER_WINDOW_SQL = f"""WITH {UNIQUE_POSTS},
c AS (SELECT window_start, word, count(*) AS n FROM (
        SELECT {floor_sql('ts', 15)} AS window_start, unnest({words_sql(clean_sql('text'))}) AS word
        FROM posts WHERE lang = 'en' AND text IS NOT NULL) GROUP BY ALL)
SELECT window_start, rank, word, n FROM (
  SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word)::INTEGER AS rank, word, n
  FROM c) WHERE rank <= 10"""


def region_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word counts over posts selected by the tracked region or term."""
    region = P.filter_region(_feed(spark, data_dir)).where(F.col("text").isNotNull())
    return C.count_words(region, T.words(T.clean_text("text")))


REGION_WORD_COUNTS_SQL = f"""WITH {UNIQUE_POSTS}
SELECT word, count(*) AS n FROM (
  SELECT unnest({words_sql(clean_sql('text'))}) AS word FROM posts
  WHERE text IS NOT NULL AND ({_IN_BOX} OR contains(text, '#')))
GROUP BY word"""


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top ten hashtags with counts within 0.1% of all hashtag occurrences."""
    return C.approx_top_hashtags(_feed(spark, data_dir), k=10, eps=0.001)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors per hour."""
    return C.approx_distinct_authors(_feed(spark, data_dir))
