"""Selecting, de-duplicating and routing posts.

Posts have the columns ``post_id, ts, received_at, author, lang, lon, lat, text``.  A post can
be delivered more than once; re-deliveries share ``post_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import text as T
from tidewire.functions.timefmt import floor_time
from tidewire.operators.common import pick_one, top_per_group
from tidewire.session import checkpoint_root

POST_COLUMNS = ("post_id", "ts", "received_at", "author", "lang", "lon", "lat", "text")

# The region the stream tracks: west, south, east, north (degrees, inclusive).
DEFAULT_BOX = (-130.0, -20.0, 100.0, 50.0)
DEFAULT_TRACK = "#"

# Most bytes of tracked terms that are sent to every executor.
BROADCAST_TEXT = 8 << 20


def dedupe_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``post_id``.

    Re-deliveries are normally exact copies; if copies differ, the one received first wins,
    then the smallest text (nulls last).  Only ``columns`` (default: all post columns) are
    carried through the shuffle.
    """
    columns = list(columns or [c for c in POST_COLUMNS if c in posts.columns])
    need = list(dict.fromkeys(["post_id", *columns, "received_at", "text"]))
    picked = pick_one(posts.select(*need), ["post_id"],
                      [F.col("received_at").asc(), F.col("text").asc_nulls_last()])
    return picked.select(*columns)


def token_frequencies(posts: DataFrame, rows: int = 10_000) -> DataFrame:
    """``token, n``: how many of ``rows`` posts hold each tracking token.

    The counts are checkpointed, so every later step sees the same ones.
    """
    checkpoint_root(posts.sparkSession)
    some = posts.select("text").limit(rows)
    return some.select(F.explode(F.array_distinct(T.track_tokens("text"))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()


def phrase_index(terms: DataFrame, frequencies: DataFrame | None = None) -> DataFrame:
    """Each tracked phrase, handle and hashtag under its rarest token: ``token, term_id, term_lang, term_toks``.

    ``frequencies`` (``token, n``) says how common tokens are in posts.  Tokens alike in that, or all
    of them where it is not given, count as rarer the fewer terms hold them, and then the longer they are.
    """
    toks = terms.select("term_id", F.col("lang").alias("term_lang"),
                        F.array_distinct(T.track_tokens("value")).alias("term_toks")).where(F.size("term_toks") > 0)
    held = toks.select("term_id", F.explode("term_toks").alias("token"))
    held = held.join(held.groupBy("token").agg(F.count(F.lit(1)).alias("terms")), "token")
    if frequencies is None:
        held = held.withColumn("n", F.lit(0))
    else:
        held = held.join(frequencies, "token", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = held.groupBy("term_id").agg(
        F.min(F.struct("n", "terms", -F.length("token"), "token"))["token"].alias("token"))
    return toks.join(rarest, "term_id").select("token", "term_id", "term_lang", "term_toks")


def track_matches(posts: DataFrame, terms: DataFrame, carry: Sequence[str] = (),
                  frequencies: DataFrame | None = None) -> DataFrame:
    """Pairs ``(post_id, term_id)`` where every token of the term occurs in the post.

    A post is looked up in the ``phrase_index`` by each of its tokens, and the other tokens of the
    few terms found there are checked in the post's own token array.  No tokens are grouped: only
    the matches are shuffled, to count re-delivered copies once.  The index goes to where the posts
    are, unless the terms have more than ``BROADCAST_TEXT`` bytes of text; then both are shuffled.
    """
    index = phrase_index(terms, frequencies)
    small = (terms.agg(F.sum(F.octet_length("value"))).first()[0] or 0) <= BROADCAST_TEXT
    own = posts.where(F.col("text").isNotNull()).select(
        "post_id", F.col("lang").alias("_lang"), *carry, F.array_distinct(T.track_tokens("text")).alias("_toks"))
    # Unlike explode, explode_outer adds no filter in front that would cut up each text once more.
    looked_up = own.withColumn("token", F.explode_outer("_toks")).join(
        F.broadcast(index) if small else index.hint("merge"), "token")
    matches = looked_up.where((F.col("term_lang").isNull() | (F.col("term_lang") == F.col("_lang")))
                              & (F.size(F.array_except("term_toks", "_toks")) == 0))
    return matches.select("post_id", "term_id", *carry).distinct()


def track_posts(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """``post_id, term_id`` for every post matching a tracked term (case-insensitive tokens)."""
    return track_matches(posts, terms, frequencies=token_frequencies(posts))


def post_routes(routes: DataFrame, kind: str = "post") -> DataFrame:
    """``lang, topic`` of the routes of one message kind."""
    return routes.where(F.col("kind") == kind).select("lang", "topic").dropDuplicates(["lang"])


def route_by_language(posts: DataFrame, routes: DataFrame, kind: str = "post") -> DataFrame:
    """Posts whose language has a topic of ``kind``, with that topic; one row per post."""
    routed = posts.select("post_id", "lang", "received_at", "text").join(
        post_routes(routes, kind), "lang")
    return dedupe_posts(routed.select("post_id", "lang", "topic", "received_at", "text"),
                        ["post_id", "lang", "topic"])


def in_box(lon_col: str = "lon", lat_col: str = "lat", box=DEFAULT_BOX):
    west, south, east, north = box
    inside = F.col(lon_col).between(west, east) & F.col(lat_col).between(south, north)
    return F.coalesce(inside, F.lit(False))


def filter_region(posts: DataFrame, box=DEFAULT_BOX, track: str | None = DEFAULT_TRACK) -> DataFrame:
    """Posts inside the box (edges included, null coordinates outside) or containing ``track``."""
    flagged = posts.select("post_id", "lon", "lat", "received_at", "text",
                           in_box(box=box).alias("in_box"))
    keep = F.col("in_box")
    if track:
        keep = keep | F.coalesce(F.col("text").contains(track), F.lit(False))
    return dedupe_posts(flagged.where(keep), ["post_id", "lon", "lat", "in_box", "text"])


def author_timeline(posts: DataFrame, terms: DataFrame, n: int = 20) -> DataFrame:
    """Latest ``n`` posts of each tracked handle: ``author, rank, post_id, ts, text``."""
    handles = terms.where(F.col("kind") == "handle").select(
        F.regexp_replace("value", "^@", "").alias("author")).distinct()
    mine = posts.join(handles, "author", "left_semi")
    uniq = dedupe_posts(mine, ["post_id", "author", "ts", "text"])
    top = top_per_group(uniq, ["author"], [F.col("ts").desc(), F.col("post_id").desc()], n)
    return top.select("author", "rank", "post_id", "ts", "text")


def frame_lines(posts: DataFrame) -> DataFrame:
    """Each post as the line relay sends it: ``post_id, line_no, line``."""
    uniq = dedupe_posts(posts.where(F.col("text").isNotNull()), ["post_id", "text"])
    return uniq.select("post_id", F.posexplode(T.frame_lines("text")).alias("line_no", "line"))


def _arrival_slice(posts: DataFrame, slices: int) -> Column:
    """Number of a post's slice of arrival time; slices hold about as many posts each."""
    at = posts.select(F.unix_micros("received_at").cast("double").alias("at"))
    cuts = at.approxQuantile("at", [i / slices for i in range(1, slices)], 0.1 / slices) if slices > 1 else []
    bounds = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))).cast("array<bigint>")
    return F.size(F.filter(bounds, lambda b: b <= F.unix_micros("received_at")))


def late_posts(posts: DataFrame, delay_seconds: int = 30, slices: int | None = None) -> DataFrame:
    """Posts that arrive behind an event-time watermark.

    In arrival order, a post's watermark is the largest ``ts`` among posts received strictly
    earlier, minus ``delay_seconds``.  The running maximum is computed in two levels: one maximum
    per slice of arrival time, carried over to all later slices, and a running maximum inside each
    slice.  Slices are cut where posts are, so a burst is shared out over tasks, and posts that
    arrive at the same instant stay together.  There are ``slices`` of them, by default as many as
    the session has shuffle partitions.
    """
    slices = slices or int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = _arrival_slice(posts, slices)
    uniq = dedupe_posts(posts, ["post_id", "ts", "received_at"]).withColumn("_slice", cut) \
        .withColumn("_ru", F.unix_micros("received_at"))
    # One row per slice.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = uniq.groupBy("_slice").agg(F.max("ts").alias("_max")).select("_slice", F.max("_max").over(earlier).alias("_before"))
    inner = Window.partitionBy("_slice").orderBy("_ru").rangeBetween(Window.unboundedPreceding, -1)
    joined = uniq.withColumn("_within", F.max("ts").over(inner)).join(carried, "_slice")
    wm = F.greatest("_before", "_within") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    late = joined.withColumn("_wm", wm).where(F.col("ts") < F.col("_wm"))
    return late.select("post_id", "ts", "received_at",
                       (F.unix_micros("_wm") - F.unix_micros("ts")).alias("lateness_us"))


def language_volume(posts: DataFrame, routes: DataFrame, minutes: int = 15) -> DataFrame:
    """Distinct posts per language and ``minutes`` window of creation time, flagged when routed."""
    counts = posts.select(floor_time("ts", minutes * 60).alias("window_start"), "lang", "post_id") \
        .groupBy("window_start", "lang").agg(F.count_distinct("post_id").alias("n_posts"))
    langs = post_routes(routes).select("lang", F.lit(True).alias("routed"))
    out = counts.join(langs, "lang", "left")
    return out.select("window_start", "lang", "n_posts",
                      F.coalesce(F.col("routed"), F.lit(False)).alias("routed"))


def tracked_term_volume(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Hourly distinct matching posts and authors per tracked term."""
    m = track_matches(posts, terms, carry=("ts", "author"))
    hourly = m.withColumn("hour", floor_time("ts", 3600))
    return hourly.groupBy("term_id", "hour").agg(
        F.count_distinct("post_id").alias("n_posts"), F.count_distinct("author").alias("n_authors"))
