"""Jobs over landed raw records: post JSON lines and message-topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import messages as M
from tidewire.operators import landing as L
from tidewire.operators.fields import field_types
from tidewire.session import job_dir
from tidewire.sources.tables import read_table

_ISO = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_LONG = "^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}$"

CLASSIFIED_SQL = f"""
typed AS (
  SELECT *, CASE WHEN json_valid(raw) THEN json_type(raw) END AS jt FROM post_json),
f AS (
  SELECT *,
    CASE WHEN jt = 'OBJECT' THEN json_type(raw, '$.post_id') END AS pid_t,
    CASE WHEN jt = 'OBJECT' AND json_type(raw, '$.ts') = 'VARCHAR' THEN raw ->> '$.ts' END AS ts_s,
    CASE WHEN jt = 'OBJECT' THEN json_type(raw, '$.text') END AS text_t
  FROM typed),
g AS (
  SELECT *,
    CASE WHEN regexp_matches(ts_s, '{_ISO}') THEN try_strptime(ts_s, '%Y-%m-%dT%H:%M:%SZ')
         WHEN regexp_matches(ts_s, '{_LONG}') THEN try_strptime(ts_s, '%a %b %d %H:%M:%S +0000 %Y') END AS ts_v
  FROM f),
c AS (
  SELECT *,
    CASE WHEN coalesce(jt, '') <> 'OBJECT' OR coalesce(pid_t, '') NOT IN ('BIGINT', 'UBIGINT') THEN 'malformed'
         WHEN ts_v IS NULL THEN 'bad_ts'
         WHEN coalesce(text_t, '') <> 'VARCHAR' THEN 'null_text' END AS reason
  FROM g)"""


def load_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts from landed JSON lines; bad lines are written beside them as dead letters."""
    lines = read_table(spark, data_dir, "post_json")
    return L.land_post_lines(lines, job_dir(spark, "load_posts_json", data_dir))[0]


LOAD_POSTS_JSON_SQL = f"""WITH {CLASSIFIED_SQL}
SELECT file, line_no, (raw ->> '$.post_id')::BIGINT AS post_id, ts_v::TIMESTAMPTZ AS ts,
       raw ->> '$.author' AS author, raw ->> '$.lang' AS lang,
       (raw -> '$.lon')::DOUBLE AS lon, (raw -> '$.lat')::DOUBLE AS lat, raw ->> '$.text' AS text
FROM c WHERE reason IS NULL"""


def split_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post lines that cannot be published, with the reason."""
    lines = read_table(spark, data_dir, "post_json")
    return L.land_post_lines(lines, job_dir(spark, "split_dead_letters", data_dir))[1]


SPLIT_DEAD_LETTERS_SQL = f"WITH {CLASSIFIED_SQL} SELECT file, line_no, raw, reason FROM c WHERE reason IS NOT NULL"


def landed_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of landed posts and news responses, with their types and how often they occur.

    Nothing is known of the fields beforehand.  Post lines that aren't one whole JSON object are left out.
    """
    raw = read_table(spark, data_dir, "post_json")
    posts = raw.where(F.schema_of_variant(M.parse_whole_json("raw")).startswith("OBJECT")).select("raw")
    news = read_table(spark, data_dir, "news_polls").select(F.to_json(F.struct("*")))
    found = [field_types(docs).select(F.lit(name).alias("source"), "*") for name, docs in (("posts", posts), ("news", news))]
    return found[0].union(found[1])


LANDED_JSON_FIELDS_SQL = """WITH RECURSIVE docs AS (
  SELECT 'posts' AS source, file || ' ' || line_no AS doc, raw::JSON AS j FROM post_json WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
  UNION ALL SELECT 'news', poll_id::VARCHAR, to_json(n) FROM news_polls n),
v AS (
  SELECT source, doc, '' AS path, j FROM docs
  UNION ALL
  SELECT source, doc, CASE WHEN json_type(v.j) = 'ARRAY' THEN v.path || '[]' WHEN v.path = '' THEN e.key
                           ELSE v.path || '.' || e.key END, e.value
  FROM v, json_each(v.j) e WHERE json_type(v.j) IN ('OBJECT', 'ARRAY')),
t AS (SELECT source, doc, path, CASE json_type(j) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type
      FROM v WHERE path <> '' AND json_type(j) <> 'NULL')
SELECT source, path, json_type, count(DISTINCT doc) AS n_docs, count(*) AS n_values FROM t GROUP BY ALL"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of landed topic messages that decode."""
    return L.decode_messages(read_table(spark, data_dir, "topic_records"))


DECODE_MESSAGES_SQL = """WITH v AS (
  SELECT topic, partition, "offset", timestamp, TRY(decode(value)) AS s FROM topic_records),
t AS (
  SELECT *, CASE WHEN json_valid(s) THEN json_type(s) END AS jt FROM v),
d AS (
  SELECT topic, partition, "offset", timestamp,
    CASE WHEN starts_with(topic, 'posts_') AND jt = 'OBJECT' AND json_type(s, '$.number') = 'VARCHAR'
           THEN s ->> '$.number'
         WHEN starts_with(topic, 'news_') AND jt = 'VARCHAR'
           THEN CASE WHEN suffix(s ->> '$', chr(10)) THEN left(s ->> '$', length(s ->> '$') - 1) ELSE s ->> '$' END
    END AS text FROM t)
SELECT * FROM d WHERE text IS NOT NULL"""
