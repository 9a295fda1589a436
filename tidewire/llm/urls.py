"""URL filtering: a list of rules, and gradient-boosted trees for the addresses that none covers.

The trees see only the address: its length and depth, how many digits and parameters it has, the
entropy of its characters, and how common the end of its host is among all pages.  They learn from
addresses of documents with a known quality.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled addresses, chosen by a hash, that the trees are trained on at most.
TRAINING_ROWS = 20_000
TREES, DEPTH = 10, 3

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "host_labels", "host_length", "suffix_share"]


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and, with a slash, the paths that begin like it."""

    verdict: str
    pattern: str


#: Rules in force; of those that fit, the longest decides.
RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", F.coalesce(url, F.lit("")))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as ``struct<size, pattern, verdict>``, or null."""
    parts = [(r, *r.pattern.partition("/")) for r in rules]
    listed = F.array(*[F.struct(
        F.lit(len(r.pattern)).alias("size"), F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict"),
        F.lit("." + domain).alias("domain"), F.lit(slash + rest).alias("start")) for r, domain, slash, rest in parts])
    return F.array_max(F.filter(
        listed, lambda r: F.endswith(F.concat(F.lit("."), host), r["domain"]) & F.startswith(path, r["start"])))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.split(text, ""))
    return F.coalesce(F.aggregate(
        F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))), F.lit(0.0))


def url_features(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the columns in ``FEATURES`` to rows with a ``url``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    rows = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digits": F.coalesce(F.regexp_count(url, F.lit("[0-9]")) / F.nullif(F.length(url), F.lit(0)), F.lit(0.0)),
        "entropy": _entropy(url),
        "parameters": F.when(url.contains("?"), F.regexp_count(url, F.lit("[?&][^=&#?]+"))).otherwise(0).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "host_length": F.length("host").cast("double"),
        "suffix": F.substring_index("host", ".", -2)})
    total = max(1, pages.count())
    suffixes = rows.groupBy("suffix").agg((F.count("*") / total).alias("suffix_share"))
    return rows.join(suffixes, "suffix").drop("suffix")


_ASSEMBLER = {"inputCols": FEATURES, "outputCol": "features"}


def train_filter(labelled: DataFrame) -> GBTClassificationModel | None:
    """Fit the trees on rows with the feature columns and ``bad``, 0 or 1.

    Returns None if the sample lacks one of the two kinds.
    """
    sample = labelled.where(F.col("bad").isin(0, 1)).select(
        *FEATURES, F.col("bad").cast("double").alias("bad"), F.xxhash64("url").alias("order"))
    sample = sample.orderBy("order", *FEATURES).limit(TRAINING_ROWS).coalesce(4).cache()
    try:
        if sample.select("bad").distinct().count() < 2:
            return None
        rows = VectorAssembler(**_ASSEMBLER).transform(sample)
        return GBTClassifier(labelCol="bad", maxIter=TREES, maxDepth=DEPTH, seed=42).fit(rows)
    finally:
        sample.unpersist()


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Allow or block every page by its address.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored, and each row gives one row.
    ``labels`` holds ``url`` and ``bad`` (0 or 1); addresses with other values are left out.
    Returns ``page_id, host, path, rule, verdict, p_bad``.  The longest rule that fits decides;
    without one, addresses that are bad with a probability above one half are blocked.  Without
    labels of both kinds ``p_bad`` is 0.  A null url, or one without ``://``, has an empty host and
    path.
    """
    features = url_features(pages.select(F.col("page_id").cast("long").alias("page_id"), "url"))
    known = labels.where("url is not null").groupBy(F.col("url").alias("known_url")).agg(F.max("bad").alias("bad"))
    model = train_filter(features.dropDuplicates(["url"]).join(known, F.col("url") == F.col("known_url")))
    rows = features.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        scored = rows.withColumn("p_bad", F.lit(0.0))
    else:
        scored = model.transform(VectorAssembler(**_ASSEMBLER).transform(rows)).withColumn(
            "p_bad", vector_to_array("probability")[1])
    by_trees = F.when(F.col("p_bad") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("fits.pattern").alias("rule"),
                         F.coalesce("fits.verdict", by_trees).alias("verdict"), "p_bad")
