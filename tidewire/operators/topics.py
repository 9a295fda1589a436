"""Topic models over headline documents and the tables a topic explorer shows.

* LDA (MLlib, online variational Bayes) fitted on raw term counts.
* A deterministic stand-in model (one topic per news source, smoothed term frequencies) whose
  tables have exact expected values.
* Explorer statistics in long form: topic prevalence, term-topic shares, saliency, relevance and
  Jensen-Shannon distances between topics, all as Spark aggregations and joins.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.common import consecutive_index, top_k, top_per_group

# Scores are ranked after rounding to this many decimals, so values that are equal in exact
# arithmetic but differ in their last bits (summation order) tie and fall back to the term order.
RANK_DIGITS = 12


# ------------------------------------------------------------------ LDA

def vocabulary_list(vocab: DataFrame) -> list[str]:
    """Vocabulary terms in term_id order; the size given to ``build_vocabulary`` bounds them."""
    return [r["term"] for r in vocab.select("term_id", "term").orderBy("term_id").collect()]


def count_features(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, features``: sparse raw counts of vocabulary terms (persisted for fitting)."""
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="words", outputCol="features")
    return cv.transform(docs.select("doc_id", "words")).select("doc_id", "features") \
        .persist(StorageLevel.MEMORY_AND_DISK)


def fit_lda(features: DataFrame, k: int = 8, max_iter: int = 50, seed: int = 1,
            optimizer: str = "online"):
    """Latent Dirichlet allocation on raw counts (not TF-IDF)."""
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer=optimizer, featuresCol="features")
    return lda.fit(features)


def model_topic_terms(model, vocab: DataFrame) -> DataFrame:
    """The full normalised topic-term table: ``topic, term_id, term, phi``."""
    size = model.vocabSize()
    topics = model.describeTopics(size)
    z = topics.select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("z"))
    tt = z.select(F.col("topic").cast("int").alias("topic"),
                  F.col("z.termIndices").cast("int").alias("term_id"),
                  F.col("z.termWeights").alias("phi"))
    return tt.join(vocab.select("term_id", "term"), "term_id").select(
        "topic", "term_id", "term", "phi")


def heaviest_terms(topic_terms: DataFrame, n: int = 15) -> DataFrame:
    """``topic, terms, weights``: the ``n`` heaviest terms per topic (ties by term)."""
    top = top_per_group(topic_terms, ["topic"], [F.col("phi").desc(), F.col("term").asc()], n)
    agg = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term", "phi"))).alias("_t"))
    return agg.select("topic", F.transform("_t", lambda x: x["term"]).alias("terms"),
                      F.transform("_t", lambda x: x["phi"]).alias("weights"))


def document_mixtures(model, features: DataFrame) -> DataFrame:
    """``doc_id, mixture``: every document's topic shares (all zeros for one without vocabulary)."""
    return model.transform(features).select("doc_id", vector_to_array("topicDistribution").alias("mixture"))


def spread_mixtures(mixtures: DataFrame) -> DataFrame:
    """A row per document and topic, ``topic, theta``, from whole mixtures; other columns stay."""
    kept = [c for c in mixtures.columns if c != "mixture"]
    return mixtures.select(*kept, F.posexplode("mixture").alias("topic", "theta"))


def topic_trend(model, vocab: DataFrame, docs: DataFrame, n_terms: int = 15) -> DataFrame:
    """Daily share of each topic in ``docs`` (``doc_id, day, words``), and how many it leads.

    Documents without a vocabulary word are left out; of equally probable topics the first leads.
    """
    mixtures = model.transform(count_features(docs, vocabulary_list(vocab))).select(
        "doc_id", vector_to_array("topicDistribution").alias("_d")).where(F.array_max("_d") > 0)
    leading = F.array_position("_d", F.array_max("_d")) - 1
    scored = mixtures.join(docs.select("doc_id", "day"), "doc_id").select(
        "day", leading.alias("leading"), F.posexplode("_d").alias("topic", "theta"))
    daily = scored.groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg("theta").alias("share"),
        F.count_if(F.col("leading") == F.col("topic")).alias("n_leading"))
    return daily.join(heaviest_terms(model_topic_terms(model, vocab), n_terms).select("topic", "terms"), "topic").select(
        "day", "topic", "n_articles", "share", "n_leading", "terms")


# ------------------------------------------------------------------ stand-in model

def source_topics(docs: DataFrame) -> DataFrame:
    """One topic per distinct source, numbered in ascending source order (null first)."""
    return consecutive_index(docs.select("source_name").distinct(),
                             [F.col("source_name").asc_nulls_first()], "topic") \
        .select(F.col("topic").cast("int").alias("topic"), "source_name")


def standin_model(docs: DataFrame, vocab: DataFrame, own_share: float = 0.65,
                  zero_every: int = 25) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """A deterministic topic model with known values, for checking the explorer tables.

    Returns ``(topics, phi, mixtures, n_topics)``:
    ``phi[k, w] = (count of w in topic-k documents + 1) / (vocabulary tokens in topic k + |V|)``;
    ``mixture[k]`` is ``own_share`` for the document's own source and the rest spread evenly
    (1 with a single topic), all 0 when ``doc_id % zero_every == 0``.
    """
    topics = source_topics(docs)
    n_topics = topics.count()
    n_terms = vocab.count()
    own = docs.join(topics, docs["source_name"].eqNullSafe(topics["source_name"])) \
        .select("doc_id", "topic", "words")
    terms = vocab.select("term", "term_id")
    occ = own.select("topic", F.explode("words").alias("term")).join(terms, "term") \
        .groupBy("topic", "term_id").agg(F.count(F.lit(1)).alias("_occ"))
    tot = occ.groupBy("topic").agg(F.sum("_occ").alias("_tot"))
    grid = vocab.select("term_id", "term", F.explode(F.sequence(F.lit(0), F.lit(n_topics - 1))).alias("topic"))
    phi = grid.join(occ, ["topic", "term_id"], "left").join(tot, "topic", "left").select(
        "topic", "term_id", "term",
        ((F.coalesce("_occ", F.lit(0)) + 1) / (F.coalesce("_tot", F.lit(0)) + F.lit(n_terms))).alias("phi"))
    other = (1.0 - own_share) / (n_topics - 1) if n_topics > 1 else 0.0
    mine = own_share if n_topics > 1 else 1.0
    share = lambda k: F.when(F.col("doc_id") % zero_every == 0, F.lit(0.0)).when(
        k == F.col("topic"), F.lit(mine)).otherwise(F.lit(other))
    mixtures = own.select("doc_id", F.transform(F.sequence(F.lit(0), F.lit(n_topics - 1)), share).alias("mixture"))
    return topics, phi, mixtures, n_topics


# ------------------------------------------------------------------ explorer tables

def attach_doc_lengths(mixtures: DataFrame, lengths: DataFrame) -> DataFrame:
    """Topic mixtures paired with document lengths by ``doc_id``: ``doc_id, mixture, n``."""
    return mixtures.join(lengths.select("doc_id", "n"), "doc_id").select("doc_id", "mixture", "n")


def filter_valid_docs(mixtures: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Documents whose mixture has no NaN and sums to one within ``tol`` (and not to zero)."""
    total = F.aggregate("mixture", F.lit(0.0), lambda a, x: a + x)
    return mixtures.where(~F.exists("mixture", F.isnan) & (total != 0) & (F.abs(total - 1) <= tol))


def topic_prevalence(valid: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """``mass[k] = sum over valid d of mixture[d][k] * n[d]`` and its share of the total.

    Whole mixtures are summed where they are, so one vector per task is shuffled.  Without a
    document that has words there are no rows.
    """
    sums = valid.where("n > 0").groupBy(F.lit("all")).agg(Summarizer.metrics("sum").summary(
        array_to_vector("mixture"), F.col("n").cast("double"))["sum"].alias("_sum"))
    mass = sums.select(F.posexplode(vector_to_array("_sum")).alias("topic", "mass"))
    out = mass.withColumn("share", F.col("mass") / F.sum("mass").over(Window.partitionBy()))
    if topics is not None:
        return out.join(topics, "topic").select("topic", "source_name", "mass", "share")
    return out


def term_topic_shares(phi: DataFrame, prevalence: DataFrame) -> DataFrame:
    """``freq = phi * mass``, ``term_share = P(k | w)``, ``p_w = sum_k phi * p(k)``."""
    j = phi.join(prevalence.select("topic", "mass", "share"), "topic")
    w = Window.partitionBy("term_id")
    freq = F.col("phi") * F.col("mass")
    return j.select("term_id", "term", "topic", freq.alias("freq"),
                    (freq / F.sum(freq).over(w)).alias("term_share"),
                    F.sum(F.col("phi") * F.col("share")).over(w).alias("p_w"))


def salient_terms(shares: DataFrame, prevalence: DataFrame, n: int = 15) -> DataFrame:
    """``saliency = p_w * sum_k term_share * ln(term_share / p(k))``, top ``n`` by saliency."""
    j = shares.join(prevalence.select("topic", F.col("share").alias("_pk")), "topic")
    contrib = F.when(F.col("term_share") > 0,
                     F.col("term_share") * F.ln(F.col("term_share") / F.col("_pk"))).otherwise(F.lit(0.0))
    s = j.groupBy("term", "p_w").agg(F.sum(contrib).alias("_kl"))
    s = s.select("term", (F.col("p_w") * F.col("_kl")).alias("saliency"))
    return top_k(s, [F.round("saliency", RANK_DIGITS).desc(), F.col("term").asc()], n).select("rank", "term", "saliency")


def relevant_terms(phi: DataFrame, shares: DataFrame, lam: float = 0.6, n: int = 15) -> DataFrame:
    """``lam * ln(phi) + (1 - lam) * ln(phi / p_w)``, top ``n`` per topic (ties by term)."""
    pw = shares.select("term_id", "p_w").distinct()
    j = phi.join(pw, "term_id")
    rel = F.lit(lam) * F.ln("phi") + F.lit(1 - lam) * F.ln(F.col("phi") / F.col("p_w"))
    r = j.select("topic", "term", rel.alias("relevance"))
    return top_per_group(r, ["topic"], [F.round("relevance", RANK_DIGITS).desc(), F.col("term").asc()], n) \
        .select("topic", "rank", "term", "relevance")


def topic_distances(phi: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence (natural log) for every topic pair ``a < b``.

    ``phi`` holds every term of every topic.  Topics meet term by term, and the parts are summed
    per pair before the shuffle, so what is moved grows with the pairs and not with the terms.
    """
    a = phi.select("term_id", F.col("topic").alias("topic_a"), F.col("phi").alias("_a"))
    b = phi.select("term_id", F.col("topic").alias("topic_b"), F.col("phi").alias("_b"))
    middle = (F.col("_a") + F.col("_b")) / 2

    def part(p):
        return F.when(p > 0, p * F.ln(p / middle)).otherwise(F.lit(0.0)) / 2

    return a.join(b, "term_id").where("topic_a < topic_b").groupBy("topic_a", "topic_b").agg(
        F.sum(part(F.col("_a")) + part(F.col("_b"))).alias("jsd"))


def model_distances(new: DataFrame, old: DataFrame) -> list[list[float]]:
    """Jensen-Shannon divergence of every new topic from every old one, over both vocabularies.

    Takes two topic-term tables with topics from 0.  Only terms that both models have are joined:
    the others add the same to every pair, ``ln 2`` times half their probability.
    """
    sizes = [df.agg(F.coalesce(F.max("topic") + 1, F.lit(0))).first()[0] for df in (new, old)]
    pairs = new.select("term", F.col("topic").alias("i"), F.col("phi").alias("p")).join(
        old.select("term", F.col("topic").alias("j"), F.col("phi").alias("q")), "term")
    part = lambda p: F.when(p > 0, p * F.ln(p / (F.col("p") + F.col("q")))).otherwise(0.0)
    common = pairs.groupBy("i", "j").agg(F.sum(part(F.col("p")) + part(F.col("q"))).alias("s"))
    found = {(r["i"], r["j"]): r["s"] for r in common.collect()}
    return [[min(max(math.log(2) + found.get((i, j), 0.0) / 2, 0.0), math.log(2)) for j in range(sizes[1])] for i in range(sizes[0])]


def match_topics(distances: list[list[float]]) -> list[int]:
    """For each new topic an old one of its own, with the smallest possible sum of distances.

    Goes through the sets of old topics that the first new ones can take, of which there are
    ``2 ** k``; meant for the few topics of one model.
    """
    best = {0: (0.0, [])}
    for row in distances:
        longer = {}
        for taken, (total, chosen) in best.items():
            for j, d in enumerate(row):
                if not taken >> j & 1:
                    option = (total + d, [*chosen, j])
                    longer[taken | 1 << j] = min(longer.get(taken | 1 << j, option), option)
        best = longer
    return min(best.values())[1]


def top_topic_terms(phi: DataFrame, n: int = 15) -> DataFrame:
    """Per topic, the ``n`` terms of largest phi (ties by term_id): ``topic, rank, term_id, weight``."""
    top = top_per_group(phi, ["topic"], [F.col("phi").desc(), F.col("term_id").asc()], n)
    return top.select("topic", "rank", "term_id", F.col("phi").alias("weight"))


def label_topic_terms(top: DataFrame, vocab: DataFrame) -> DataFrame:
    """Ranked term ids turned into words: ``topic, rank, term, weight``."""
    return top.join(vocab.select("term_id", "term"), "term_id").select(
        "topic", "rank", "term", "weight")


def format_weights(top: DataFrame, digits: int = 4) -> DataFrame:
    """Each topic's ranked weights as fixed-point strings (half-even on the exact binary value)."""
    agg = top.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.format_number("weight", digits).alias("w")))).alias("_w"))
    return agg.select("topic", F.transform("_w", lambda x: x["w"]).alias("weights"))
