"""News polls and the article archive.

A poll row holds one search response: ``status``, ``totalResults`` and an ``articles`` array.
Articles are flattened to one row per array element; the archive keeps every element (UNION
ALL), and ``url_versions`` keeps one current version per url.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.functions import messages as M
from tidewire.functions import text as T
from tidewire.functions.timefmt import floor_time, format_timestamp, lookback_start, parse_iso_utc, parse_published
from tidewire.operators.common import consecutive_index, top_per_group
from tidewire.operators.posts import post_routes

ARTICLE_FIELDS = ("author", "title", "description", "url", "urlToImage", "publishedAt", "content")


def flatten_articles(polls: DataFrame) -> DataFrame:
    """One row per article element of every successful poll, with ``position`` 0-based."""
    ok = polls.where((F.col("status") == "ok") & F.col("articles").isNotNull())
    exploded = ok.select("poll_id", "polled_at", "lang",
                         F.posexplode("articles").alias("position", "a"))
    return exploded.select(
        "poll_id", "polled_at", "lang", "position",
        F.col("a.source.id").alias("source_id"), F.col("a.source.name").alias("source_name"),
        *[F.col(f"a.{f}").alias(f) for f in ARTICLE_FIELDS])


def poll_totals(polls: DataFrame) -> DataFrame:
    """Matches each poll reported next to the number of articles it returned."""
    n = F.when(F.col("articles").isNull(), F.lit(0)).otherwise(F.size("articles"))
    return polls.select("poll_id", "polled_at", "lang",
                        F.col("totalResults").alias("total_results"), n.cast("int").alias("n_articles"))


def merge_archive(new: DataFrame, old: DataFrame | None = None) -> DataFrame:
    """Newer articles in front of the existing archive, every copy kept, with ``archive_pos``.

    Positions follow polled_at desc, poll_id desc, position asc.  An article's is the number of
    articles in newer polls plus its place in its own poll, so articles are counted but never sorted:
    days are added up first, then the polls of each day.  Both inputs hold whole polls, whose
    ``position`` runs from 0; a poll found in both is taken from ``new``.  A missing archive (``old``
    is None) counts as empty.
    """
    poll = ["polled_at", "poll_id"]
    merged = new if old is None else new.unionByName(old.join(new.select(poll), poll, "left_anti"), allowMissingColumns=True)
    sizes = merged.groupBy(poll).agg(F.count(F.lit(1)).alias("n")).withColumn("day", floor_time("polled_at", 86_400))
    # One row per day.
    newer_days = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = sizes.groupBy("day").agg(F.sum("n").alias("n")).select("day", F.sum("n").over(newer_days).alias("in_newer_days"))
    newer_polls = Window.partitionBy("day").orderBy(*(F.col(c).desc() for c in poll)).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("in_newer_polls", F.sum("n").over(newer_polls)).join(days, "day").select(
        *poll, (F.coalesce("in_newer_days", F.lit(0)) + F.coalesce("in_newer_polls", F.lit(0))).alias("start"))
    return merged.join(starts, poll).withColumn("archive_pos", F.col("start") + F.col("position")).drop("start")


def page_articles(articles: DataFrame, page_size: int = 100, page: int = 1) -> DataFrame:
    """One page of each poll's ranking: publishedAt desc (as times, nulls last), url, position."""
    order: list[Column] = [parse_published("publishedAt").desc_nulls_last(),
                           F.col("url").asc_nulls_last(), F.col("position").asc()]
    return top_per_group(articles, ["poll_id"], order, page_size, first=(page - 1) * page_size + 1)


def search_articles(articles: DataFrame, phrase: str, lang: str, start: str, end: str) -> DataFrame:
    """Articles of ``lang`` published in ``[start, end)`` whose title, description or content
    contains ``phrase`` (both lower-cased)."""
    pub = parse_published("publishedAt")
    needle = phrase.lower()
    hit = F.lit(False)
    for c in ("title", "description", "content"):
        hit = hit | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    in_range = (pub >= F.to_timestamp(F.lit(start))) & (pub < F.to_timestamp(F.lit(end)))
    return articles.where((F.col("lang") == lang) & in_range & hit)


def matching_articles(polls: DataFrame, archive: DataFrame, minutes: int = 15) -> DataFrame:
    """What each poll finds among the articles published in the ``minutes`` before it:
    ``poll_id, page, url, publishedAt, at``.

    Articles match by language and phrase (``query`` without its quotes).  Polls meet only articles
    of their own time slots, by an equality join.
    """
    slot = minutes * 60
    start = lookback_start("polled_at", minutes)
    published = archive.select("lang", "url", "publishedAt", parse_iso_utc("publishedAt").alias("at"),
                               "title", "description", "content").where(F.col("at").isNotNull())
    searches = polls.select(
        "poll_id", "page", "lang", start.alias("since"), F.col("polled_at").alias("until"),
        F.lower(F.regexp_replace("query", '^"|"$', "")).alias("phrase"),
        F.explode(F.array_distinct(F.array(floor_time(start, slot), floor_time("polled_at", slot)))).alias("slot"))
    pairs = published.withColumn("slot", floor_time("at", slot)).join(searches, ["lang", "slot"])
    named = [F.coalesce(F.lower(c).contains(F.col("phrase")), F.lit(False)) for c in ("title", "description", "content")]
    hits = pairs.where((F.col("at") >= F.col("since")) & (F.col("at") < F.col("until")) & (named[0] | named[1] | named[2]))
    return hits.select("poll_id", "page", "url", "publishedAt", "at")


def result_pages(hits: DataFrame, page_size: int = 100) -> DataFrame:
    """The page each poll asks for, newest articles first, then by url; ``total_results`` counts a
    poll's matches on all pages."""
    poll = Window.partitionBy("poll_id")
    ranked = hits.select("poll_id", "page", "url", "publishedAt",
                         F.row_number().over(poll.orderBy(F.col("at").desc(), F.col("url"))).alias("rank"),
                         F.count(F.lit(1)).over(poll).alias("total_results"))
    last = F.col("page") * page_size
    return ranked.where((F.col("rank") > last - page_size) & (F.col("rank") <= last)).select(
        "poll_id", "rank", "url", "publishedAt", "total_results")


def rank_matches(polls: DataFrame, archive: DataFrame) -> DataFrame:
    """All matches of every search, ranked three ways: ``lang, query, sort_by, rank, url, score``.

    ``relevancy`` counts how often the phrase occurs in title, description and content,
    ``popularity`` how often polls returned the article, and ``publishedAt`` is its time in seconds.
    Ties go to the later article, then by url.  Ranks come from one sort that is shared out over
    tasks, so a search may match any share of the archive.
    """
    searches = polls.select("lang", "query", F.lower(F.regexp_replace("query", '^"|"$', "")).alias("phrase")).where(
        "phrase != ''").distinct()
    articles = archive.select("lang", "url", "times_seen", F.unix_seconds(parse_iso_utc("publishedAt")).alias("at"),
                              F.array_compact(F.array(*map(F.lower, ("title", "description", "content")))).alias("texts"))
    # Taking the phrase out of a text shortens it by one length of the phrase per occurrence.
    removed = F.aggregate("texts", F.lit(0), lambda n, t: n + F.char_length(t) - F.char_length(F.replace(t, F.col("phrase"))))
    found = F.exists("texts", lambda t: t.contains(F.col("phrase")))
    scores = {"relevancy": removed / F.char_length("phrase"), "popularity": F.col("times_seen"), "publishedAt": F.col("at")}
    orders = F.array(*(F.struct(F.lit(name).alias("sort_by"), s.cast("long").alias("score")) for name, s in scores.items()))
    hits = articles.join(searches, "lang").where(found).select("lang", "query", "url", "at", F.inline(orders))
    ranked = consecutive_index(hits, [F.col("score").desc_nulls_last(), F.col("at").desc_nulls_last(), "url"], "place",
                               ["lang", "query", "sort_by"])
    return ranked.select("lang", "query", "sort_by", (F.col("place") + 1).alias("rank"), "url", "score")


def description_changes(articles: DataFrame) -> DataFrame:
    """Each poll's description of a url that differs from the poll's before it, with both versions.

    Where a poll returns a url more than once, its first element counts.
    """
    versions = articles.where(F.col("url").isNotNull()).groupBy("url", "poll_id").agg(
        F.min("polled_at").alias("polled_at"), F.min_by("description", "position").alias("description"))
    by_time = Window.partitionBy("url").orderBy("polled_at", "poll_id")
    pairs = versions.withColumn("old", F.lag(F.struct("poll_id", "description")).over(by_time))
    changed = pairs.where(F.col("old").isNotNull() & ~F.col("old.description").eqNullSafe(F.col("description")))
    return changed.select("url", F.col("polled_at").alias("changed_at"), F.col("old.poll_id").alias("old_poll_id"),
                          F.col("poll_id").alias("new_poll_id"), F.col("old.description").alias("old_description"),
                          F.col("description").alias("new_description"))


def lookback_bounds(polls: DataFrame, minutes: int = 15) -> DataFrame:
    """The half-open look-back range of each poll and its request strings."""
    start = lookback_start("polled_at", minutes)
    return polls.select("poll_id", start.alias("range_start"), F.col("polled_at").alias("range_end"),
                        format_timestamp(start).alias("from_text"),
                        format_timestamp("polled_at").alias("to_text"))


def format_poll_times(polls: DataFrame) -> DataFrame:
    """Poll time as the request strings: date-time without zone, and date only."""
    return polls.select("poll_id", format_timestamp("polled_at").alias("at_text"),
                        format_timestamp("polled_at", with_time=False).alias("day_text"))


VERSION_FIELDS = tuple(S.URL_VERSION["version"].dataType.names)


def url_versions(articles: DataFrame) -> DataFrame:
    """``url, version, first_seen, times_seen`` of every article url.

    The current version of a url is the one from the latest ``polled_at`` (then the larger
    ``poll_id``, then the smaller ``position``); ``first_seen`` is the earliest poll, and
    ``times_seen`` counts the elements with that url.
    """
    return merge_versions(articles.where(F.col("url").isNotNull()).select(
        "url", F.struct(*VERSION_FIELDS).alias("version"), F.col("polled_at").alias("first_seen"),
        F.lit(1).cast("long").alias("times_seen")))


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per url out of those of any number of batches, in any order, each given once."""
    v = F.col("version")
    return versions.groupBy("url").agg(
        F.max_by("version", F.struct(v.polled_at, v.poll_id, -v.position)).alias("version"),
        F.min("first_seen").alias("first_seen"), F.sum("times_seen").alias("times_seen"))


def archive_view(versions: DataFrame) -> DataFrame:
    """The current version of every url as flat columns."""
    return versions.select("url", *[F.col(f"version.{f}").alias(f) for f in VERSION_FIELDS], "first_seen", "times_seen")


def publish_news(articles: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """News messages for articles whose language has a news topic, and dead letters.

    Returns ``(messages, dead)``: messages ``topic, poll_id, position, value`` where value is a
    JSON string with the cleaned description and one newline; dead letters ``poll_id, position,
    url, reason`` for articles without a description.
    """
    routed = articles.join(post_routes(routes, "news"), "lang")
    messages = routed.where(F.col("description").isNotNull()).select(
        "topic", "poll_id", "position", M.encode_news(T.clean_text("description")).alias("value"))
    return messages, unpublishable(articles)


def unpublishable(articles: DataFrame) -> DataFrame:
    """``poll_id, position, url, reason`` of articles without a description."""
    return articles.where(F.col("description").isNull()).select(
        "poll_id", "position", "url", F.lit("null_text").alias("reason"))


def missed_requests(polls: DataFrame, minutes: int = 15, page_size: int = 100) -> DataFrame:
    """Requests that would fetch what a news poller missed.

    ``lang, query, kind, from_at, to_at, first_page, last_page``.  A successful poll covers the
    ``minutes`` before it.  ``gap`` rows are the longest ranges that no poll of their language and
    query covers, between its first and its last poll, failed ones included.  ``pages`` rows are
    result pages behind the last one that was asked for.
    """
    key, span = ["lang", "query"], F.expr(f"INTERVAL {minutes} MINUTES")
    ok = polls.where("status = 'ok'").groupBy(*key, "polled_at").agg(
        F.max("page").cast("long").alias("page"), F.max(F.coalesce("totalResults", F.lit(0))).alias("total")).select(
        *key, "page", "total", (F.col("polled_at") - span).alias("from_at"), F.col("polled_at").alias("to_at"))
    ends = polls.groupBy(*key).agg((F.min("polled_at") - span).alias("first"), F.max("polled_at").alias("last"))
    # Empty ranges at both ends turn what is missing there into gaps between neighbours.
    ranges = ok.select(*key, "from_at", "to_at").union(ends.select(*key, "first", "first")).union(ends.select(*key, "last", "last"))
    before = F.lag("to_at").over(Window.partitionBy(*key).orderBy("from_at", "to_at"))
    gaps = ranges.withColumn("before", before).where("from_at > before").select(
        *key, F.lit("gap").alias("kind"), F.col("before").alias("from_at"), F.col("from_at").alias("to_at"),
        F.lit(1).cast("long").alias("first_page"), F.lit(None).cast("long").alias("last_page"))
    pages = ok.withColumn("last_page", F.ceil(F.col("total") / page_size)).where("last_page > page").select(
        *key, F.lit("pages").alias("kind"), "from_at", "to_at", (F.col("page") + 1).alias("first_page"), "last_page")
    return gaps.union(pages)
