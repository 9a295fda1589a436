"""Who and what is talked about: first sightings, bursts and coverage of tracked terms, and the
influence of accounts that others repost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import text as T
from tidewire.functions.timefmt import floor_time, parse_iso_utc
from tidewire.operators.posts import dedupe_posts, track_matches

HOUR = 3600
DAY = 24 * HOUR
MICROS = 1_000_000

# A repost names the account it repeats: "RT @handle: text".
REPOST = r"^ *RT @([^\s:]+):"


def first_matches(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Earliest matching post of each term in each post language: ``term_id, lang, first_ts, post_id``.

    Posts count by creation time, ties by id; a null language is a language of its own.
    """
    matches = track_matches(posts.withColumn("post_lang", F.col("lang")), terms, carry=("ts", "post_lang"))
    return earliest(matches.select("term_id", F.col("post_lang").alias("lang"), F.col("ts").alias("first_ts"), "post_id"))


def earliest(sightings: DataFrame) -> DataFrame:
    """The first of all ``sightings`` of each term and language; merging partial results is exact."""
    first = sightings.groupBy("term_id", "lang").agg(F.min(F.struct("first_ts", "post_id")).alias("first"))
    return first.select("term_id", "lang", "first.first_ts", "first.post_id")


def term_bursts(volume: DataFrame, posts: DataFrame, least: int = 3, factor: int = 3) -> DataFrame:
    """Hours with at least ``least`` posts and over ``factor`` times the mean of the day before.

    ``volume`` has the hourly ``n_posts`` per term; hours it lacks count as zero.  Hours without a
    full day of ``posts`` before them are no bursts.
    """
    seconds = F.unix_seconds("hour")
    day_before = Window.partitionBy("term_id").orderBy(seconds).rangeBetween(-DAY, -HOUR)
    hours = volume.select("term_id", "hour", "n_posts",
                          F.coalesce(F.sum("n_posts").over(day_before), F.lit(0)).alias("prev_24h"))
    start = posts.agg(F.unix_seconds(floor_time(F.min("ts"), HOUR))).scalar()
    burst = (F.col("n_posts") >= least) & (F.col("n_posts") * 24 > F.col("prev_24h") * factor)
    return hours.where(burst & (seconds >= start + DAY))


def article_matches(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """``url, term_id, published_at``: articles match by the words of title, description and
    content, as posts do by their text.  Those without a valid time are left out."""
    texts = articles.select(F.col("url").alias("post_id"), "lang", parse_iso_utc("publishedAt").alias("published_at"),
                            F.concat_ws(" ", "title", "description", "content").alias("text"))
    return track_matches(texts.where(F.col("published_at").isNotNull()), terms, carry=("published_at",)).withColumnRenamed(
        "post_id", "url")


def term_coverage(posts: DataFrame, articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Daily posts and articles per tracked term, with the first of each."""
    tracked = track_matches(posts, terms, carry=("ts",))
    by_posts = tracked.groupBy("term_id", F.to_date(F.date_trunc("day", "ts")).alias("day")).agg(
        F.count_distinct("post_id").alias("n_posts"), F.min("ts").alias("first_post_at"))
    by_articles = article_matches(articles, terms).groupBy("term_id", F.to_date(F.date_trunc("day", "published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_articles"), F.min("published_at").alias("first_article_at"))
    return by_posts.join(by_articles, ["term_id", "day"], "full").select(
        "term_id", "day", F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
        F.coalesce("n_articles", F.lit(0)).alias("n_articles"), "first_post_at", "first_article_at")


def news_echo(posts: DataFrame, articles: DataFrame, terms: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Posts on an article's terms just before and after it: ``url, term_id, published_at, n_before, n_after``.

    Posts are not joined with articles, as each may fall into the hours of many.  Both ends of the
    two ranges and the publication are put among the posts, and each learns how many posts of its
    term are older: those of earlier minutes, summed up per term, plus those earlier in its minute.
    """
    seen = track_matches(posts, terms, carry=("ts",)).select("term_id", F.unix_micros("ts").alias("at"), F.lit(1).alias("n"))
    edges = F.array(*(F.unix_micros("published_at") + d * MICROS for d in (-seconds, 0, seconds)))
    marks = article_matches(articles, terms).select("url", "term_id", "published_at", F.lit(0).alias("n"),
                                                    F.posexplode(edges).alias("edge", "at"))
    timeline = marks.unionByName(seen, allowMissingColumns=True).withColumn("minute", F.floor(F.col("at") / (60 * MICROS)))
    by_minute = Window.partitionBy("term_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = timeline.groupBy("term_id", "minute").agg(F.sum("n").alias("n")).select(
        "term_id", "minute", F.coalesce(F.sum("n").over(by_minute), F.lit(0)).alias("in_earlier_minutes"))
    in_minute = Window.partitionBy("term_id", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    older = timeline.withColumn("in_minute", F.coalesce(F.sum("n").over(in_minute), F.lit(0))).where("edge IS NOT NULL").join(
        minutes, ["term_id", "minute"]).withColumn("older", F.col("in_earlier_minutes") + F.col("in_minute"))
    start, middle, end = (F.max(F.when(F.col("edge") == i, F.col("older"))) for i in range(3))
    return older.groupBy("url", "term_id", "published_at").agg((middle - start).alias("n_before"), (end - middle).alias("n_after"))


def telling_words(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Words that posts on tracked terms use more than others: ``lang, word, n_on, n_off, score``.

    ``score`` is the log odds ratio of a post with the word being on the subject, in standard errors,
    with half a post added to every count.  Words of the terms themselves are left out, and so are
    languages in which all posts or none are on the subject.
    """
    on = track_matches(posts, terms).select("post_id").distinct().withColumn("on", F.lit(1))
    kept = F.array_join(T.drop_noise_tokens(T.split_words("text")), " ")
    uniq = dedupe_posts(posts.where(F.col("text").isNotNull()), ["post_id", "lang", "text"])
    marked = uniq.join(on, "post_id", "left").select(
        "lang", F.coalesce("on", F.lit(0)).alias("on"), F.array_distinct(T.track_tokens(kept)).alias("words"))

    sides = [F.sum("on"), F.sum(1 - F.col("on"))]
    totals = marked.groupBy(F.col("lang").alias("of")).agg(sides[0].alias("all_on"), sides[1].alias("all_off")).where(
        "all_on > 0 AND all_off > 0")
    words = marked.select("lang", "on", F.explode("words").alias("word")).groupBy("lang", "word").agg(
        sides[0].alias("n_on"), sides[1].alias("n_off")).where("n_on > 0")
    own = terms.select(F.explode(T.track_tokens("value")).alias("word")).distinct()
    counted = words.join(own, "word", "left_anti").join(totals, F.col("lang").eqNullSafe(F.col("of")))

    share = lambda n, total: (F.col(n) + 0.5) / (F.col(total) + 1)
    p, q = share("n_on", "all_on"), share("n_off", "all_off")
    variance = sum(1 / (n + 0.5) for n in (F.col("n_on"), F.col("all_on") - F.col("n_on"),
                                           F.col("n_off"), F.col("all_off") - F.col("n_off")))
    return counted.where(p > q).select("lang", "word", "n_on", "n_off", (
        (F.ln(p / (1 - p)) - F.ln(q / (1 - q))) / F.sqrt(variance)).alias("score"))


def repost_links(posts: DataFrame) -> DataFrame:
    """How often each author reposted each other account: ``author, handle, n``."""
    reposts = dedupe_posts(posts.where(F.col("text").rlike(REPOST)), ["post_id", "author", "text"])
    links = reposts.select("author", F.regexp_extract("text", REPOST, 1).alias("handle"))
    return links.where(F.col("author") != F.col("handle")).groupBy("author", "handle").agg(
        F.count(F.lit(1)).alias("n"))


def influence(links: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank over reposts: ``account, n_reposts, score``; the scores sum to 1.

    An account passes its score to those it reposts, by how often it does; accounts that repost
    nobody pass theirs to all.  Each round is checkpointed, so that plans stay short.
    """
    sent = links.groupBy("author").agg(F.sum("n").alias("sent"))
    shares = links.join(sent, "author").select("author", "handle", (F.col("n") / F.col("sent")).alias("share")).checkpoint()
    ends = links.select(F.col("author").alias("account"), F.lit(0).alias("n"), F.lit(False).alias("silent")).union(
        links.select("handle", "n", F.lit(True)))
    accounts = ends.groupBy("account").agg(F.sum("n").alias("n_reposts"), F.min("silent").alias("silent")).checkpoint()
    total = accounts.count()
    scores = accounts.withColumn("score", F.lit(1.0 / max(total, 1)))
    for _ in range(rounds if total else 0):
        unsent = scores.agg(F.sum(F.when(F.col("silent"), F.col("score")).otherwise(0.0))).first()[0]
        received = shares.join(scores.select(F.col("account").alias("author"), "score"), "author").groupBy(
            F.col("handle").alias("account")).agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        base = (1 - damping + damping * unsent) / total
        scores = scores.join(received, "account", "left").select(
            "account", "n_reposts", "silent",
            (F.lit(base) + damping * F.coalesce("received", F.lit(0.0))).alias("score")).checkpoint()
    return scores.select("account", "n_reposts", "score")
