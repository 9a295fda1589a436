"""Topic jobs: LDA on headline counts, the deterministic stand-in model and explorer tables."""

from __future__ import annotations

import hashlib

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import documents as D
from tidewire.operators import topics as TM
from tidewire.functions.timefmt import parse_iso_utc, parse_published
from tidewire.operators.news import archive_view, flatten_articles, url_versions
from tidewire.plans.headlines import BASE, LANG, features, pt_documents, with_vocabulary
from tidewire.session import job_dir
from tidewire.sources.models import stored_topic_model
from tidewire.sources.tables import read_table

K, MAX_ITER, SEED, TOP_N = 8, 50, 1, 15


# ---------------------------------------------------------------- LDA

def _fitted(spark: SparkSession, data_dir: str, docs: DataFrame | None = None):
    """Documents, vocabulary, features and the model fitted on them, stored under a digest of all it depends on.

    ``docs`` are by default those of all headlines.
    """
    docs, n_docs, vocab = with_vocabulary(pt_documents(spark, data_dir) if docs is None else docs)
    terms = TM.vocabulary_list(vocab)
    feats = TM.count_features(docs, terms)
    digest = docs.agg(F.bit_xor(F.xxhash64("doc_id", "words"))).first()[0]
    tag = hashlib.sha256(repr((digest, n_docs, terms, K, MAX_ITER, SEED)).encode()).hexdigest()[:24]
    model = stored_topic_model(spark, job_dir(spark, "topic-models", data_dir, fresh=False) + "/" + tag,
                               lambda: TM.fit_lda(feats, K, MAX_ITER, SEED))
    return docs, vocab, feats, model


def fit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 8-topic LDA on raw counts; each topic's 15 heaviest terms and weights.

    The model is stored, and every job on the same headlines loads it instead of fitting again.
    """
    _, vocab, _, model = _fitted(spark, data_dir)
    return TM.heaviest_terms(TM.model_topic_terms(model, vocab), TOP_N)


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted model's full topic-by-term probability table."""
    _, vocab, _, model = _fitted(spark, data_dir)
    return TM.model_topic_terms(model, vocab)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of every document under the fitted model."""
    _, _, feats, model = _fitted(spark, data_dir)
    return TM.spread_mixtures(TM.document_mixtures(model, feats))


def topic_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-token log perplexity bound on the train and the test split."""
    docs, vocab, feats, model = _fitted(spark, data_dir)
    splits = D.split_train_test(docs)
    counts = D.count_vectors(docs, vocab)
    tokens = counts.join(splits, "doc_id").groupBy("split").agg(F.sum("count").alias("n_tokens"))
    rows = []
    for name in ("train", "test"):
        part = feats.join(splits.where(F.col("split") == name), "doc_id", "left_semi")
        rows.append((name, float(model.logPerplexity(part))))
    scores = spark.createDataFrame(rows, "split string, log_perplexity double")
    return scores.join(tokens, "split").select("split", "log_perplexity", "n_tokens")


def news_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shares of the headline topics in archived articles, by the saved and reloaded model."""
    saved = job_dir(spark, "news_topic_trend", data_dir)
    _, vocab, _, model = _fitted(spark, data_dir)
    model.save(saved + "/model")
    vocab.write.parquet(saved + "/vocabulary")
    articles = archive_view(url_versions(flatten_articles(read_table(spark, data_dir, "news_polls"))))
    titles = articles.where(parse_iso_utc("publishedAt").isNotNull()).select(
        "url", "title", "source_name", F.col("publishedAt").alias("published_at"), "lang")
    docs = D.headline_documents(titles, read_table(spark, data_dir, "stop_words"), [LANG])
    return TM.topic_trend(LocalLDAModel.load(saved + "/model"), spark.read.parquet(saved + "/vocabulary"),
                          docs.withColumn("day", F.to_date(F.substring("published_at", 1, 10))), TOP_N)


def update_topic_model(spark: SparkSession, data_dir: str, since: str = "2024-03-11T00:00:00Z") -> DataFrame:
    """Topics refitted on all headlines, matched to those of the model from before ``since``.

    The older model is loaded where it is stored.  The new vocabulary and the matching are kept
    beside each other, so that topic trends can go on under the old topic numbers.
    """
    headlines = read_table(spark, data_dir, "headlines").where(parse_published("published_at") < F.to_timestamp(F.lit(since)))
    older = D.headline_documents(headlines, read_table(spark, data_dir, "stop_words"), [LANG])
    (_, old_vocab, _, old_model), (_, vocab, _, model) = _fitted(spark, data_dir, older), _fitted(spark, data_dir)
    old, new = TM.model_topic_terms(old_model, old_vocab), TM.model_topic_terms(model, vocab)

    distances = TM.model_distances(new, old)
    matches = TM.match_topics(distances)
    pairs = spark.createDataFrame([(i, j, d, matches[i] == j) for i, row in enumerate(distances) for j, d in enumerate(row)],
                                  "new_topic int, old_topic int, jsd double, matched boolean")
    terms = [TM.heaviest_terms(phi, TOP_N).select(F.col("topic").alias(f"{name}_topic"), F.col("terms").alias(f"{name}_terms"))
             for name, phi in (("new", new), ("old", old))]
    out = job_dir(spark, "update_topic_model", data_dir)
    vocab.write.parquet(out + "/vocabulary")
    pairs.join(terms[0], "new_topic").join(terms[1], "old_topic").select(
        "new_topic", "old_topic", "jsd", "matched", "new_terms", "old_terms").write.parquet(out + "/matching")
    return spark.read.parquet(out + "/matching")


# ---------------------------------------------------------------- stand-in model

def _standin(spark: SparkSession, data_dir: str):
    docs, _, vocab = features(spark, data_dir)
    topics, phi, mixtures, _ = TM.standin_model(docs, vocab)
    sized = TM.attach_doc_lengths(mixtures, D.doc_lengths(docs))
    valid = TM.filter_valid_docs(sized)
    prev = TM.topic_prevalence(valid, topics)
    return docs, vocab, topics, phi, sized, valid, prev


def attach_doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in topic mixtures with document lengths."""
    return TM.spread_mixtures(_standin(spark, data_dir)[4]).select("doc_id", "topic", "theta", "n")


def filter_valid_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose stand-in mixture is a proper distribution, with their lengths."""
    return _standin(spark, data_dir)[5].select("doc_id", "n")


def topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token mass and share of each stand-in topic."""
    return _standin(spark, data_dir)[6]


def term_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each term's frequency splits across stand-in topics."""
    _, _, _, phi, _, _, prev = _standin(spark, data_dir)
    return TM.term_topic_shares(phi, prev).select("term", "topic", "freq", "term_share", "p_w")


def salient_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most salient terms."""
    _, _, _, phi, _, _, prev = _standin(spark, data_dir)
    return TM.salient_terms(TM.term_topic_shares(phi, prev), prev, TOP_N)


def relevant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 terms per stand-in topic by relevance (lambda 0.6)."""
    _, _, _, phi, _, _, prev = _standin(spark, data_dir)
    return TM.relevant_terms(phi, TM.term_topic_shares(phi, prev), 0.6, TOP_N)


def topic_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon divergence between stand-in topics."""
    _, _, _, phi, *_ = _standin(spark, data_dir)
    return TM.topic_distances(phi)


def top_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 heaviest term ids of each stand-in topic."""
    _, _, _, phi, *_ = _standin(spark, data_dir)
    return TM.top_topic_terms(phi, TOP_N)


def label_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest terms of each stand-in topic as words."""
    _, vocab, _, phi, *_ = _standin(spark, data_dir)
    return TM.label_topic_terms(TM.top_topic_terms(phi, TOP_N), vocab)


def format_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top term weights of each stand-in topic as four-decimal strings."""
    _, _, _, phi, *_ = _standin(spark, data_dir)
    return TM.format_weights(TM.top_topic_terms(phi, TOP_N))


STANDIN_SQL = f"""{BASE},
topics AS (SELECT (row_number() OVER (ORDER BY source_name NULLS FIRST) - 1)::INTEGER AS topic, source_name
           FROM (SELECT DISTINCT source_name FROM words)),
kk AS (SELECT count(*) AS k FROM topics),
vv AS (SELECT count(*) AS v FROM vocab),
own AS (SELECT w.doc_id, t.topic, w.words, len(w.words)::BIGINT AS n
        FROM words w JOIN topics t ON w.source_name IS NOT DISTINCT FROM t.source_name),
occ AS (SELECT o.topic, v.term_id, count(*) AS c
        FROM (SELECT topic, unnest(words) AS term FROM own) o JOIN vocab v USING (term) GROUP BY ALL),
tot AS (SELECT topic, sum(c) AS t FROM occ GROUP BY topic),
phi AS (SELECT t.topic, v.term_id, v.term,
               (coalesce(o.c, 0) + 1)::DOUBLE / (coalesce(tt.t, 0) + vv.v) AS phi
        FROM topics t CROSS JOIN vocab v CROSS JOIN vv
        LEFT JOIN occ o ON o.topic = t.topic AND o.term_id = v.term_id
        LEFT JOIN tot tt ON tt.topic = t.topic),
theta AS (SELECT o.doc_id, t.topic,
                 CASE WHEN o.doc_id % 25 = 0 THEN 0.0
                      WHEN t.topic = o.topic THEN (CASE WHEN kk.k = 1 THEN 1.0 ELSE 0.65 END)
                      ELSE (1.0 - 0.65) / (kk.k - 1) END AS theta, o.n
          FROM own o CROSS JOIN topics t CROSS JOIN kk),
valid AS (SELECT doc_id, n FROM theta GROUP BY doc_id, n
          HAVING NOT bool_or(isnan(theta)) AND sum(theta) <> 0 AND abs(sum(theta) - 1) <= 1e-6),
prev AS (SELECT topic, mass, mass / sum(mass) OVER () AS share FROM (
           SELECT topic, sum(theta * n) AS mass FROM theta WHERE doc_id IN (SELECT doc_id FROM valid) GROUP BY topic)),
shares AS (SELECT p.term_id, p.term, p.topic, p.phi * pr.mass AS freq,
                  p.phi * pr.mass / sum(p.phi * pr.mass) OVER (PARTITION BY p.term_id) AS term_share,
                  sum(p.phi * pr.share) OVER (PARTITION BY p.term_id) AS p_w, pr.share AS pk
           FROM phi p JOIN prev pr USING (topic)),
toptt AS (SELECT topic, rank, term_id, term, phi AS weight FROM (
            SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY phi DESC, term_id)::INTEGER AS rank,
                   term_id, term, phi FROM phi) WHERE rank <= 15)"""

ATTACH_DOC_LENGTHS_SQL = f"{STANDIN_SQL} SELECT doc_id, topic, theta, n FROM theta"
FILTER_VALID_DOCS_SQL = f"{STANDIN_SQL} SELECT doc_id, n FROM valid"
TOPIC_PREVALENCE_SQL = f"{STANDIN_SQL} SELECT topic, source_name, mass, share FROM prev JOIN topics USING (topic)"
TERM_TOPIC_SHARES_SQL = f"{STANDIN_SQL} SELECT term, topic, freq, term_share, p_w FROM shares"
SALIENT_TERMS_SQL = f"""{STANDIN_SQL}
SELECT row_number() OVER (ORDER BY round(saliency, 12) DESC, term)::INTEGER AS rank, term, saliency FROM (
  SELECT term, p_w * sum(CASE WHEN term_share > 0 THEN term_share * ln(term_share / pk) ELSE 0 END) AS saliency
  FROM shares GROUP BY term, p_w) ORDER BY round(saliency, 12) DESC, term LIMIT 15"""
RELEVANT_TERMS_SQL = f"""{STANDIN_SQL}
SELECT topic, rank, term, relevance FROM (
  SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(relevance, 12) DESC, term)::INTEGER AS rank, term, relevance
  FROM (SELECT p.topic, p.term, 0.6 * ln(p.phi) + 0.4 * ln(p.phi / s.p_w) AS relevance
        FROM phi p JOIN (SELECT DISTINCT term_id, p_w FROM shares) s USING (term_id))) WHERE rank <= 15"""
TOPIC_DISTANCES_SQL = f"""{STANDIN_SQL}
SELECT a.topic AS topic_a, b.topic AS topic_b,
       sum(0.5 * a.phi * ln(a.phi / ((a.phi + b.phi) / 2)) + 0.5 * b.phi * ln(b.phi / ((a.phi + b.phi) / 2))) AS jsd
FROM phi a JOIN phi b ON a.term_id = b.term_id AND a.topic < b.topic GROUP BY ALL"""
TOP_TOPIC_TERMS_SQL = f"{STANDIN_SQL} SELECT topic, rank, term_id, weight FROM toptt"
LABEL_TOPIC_TERMS_SQL = f"{STANDIN_SQL} SELECT topic, rank, term, weight FROM toptt"
FORMAT_WEIGHTS_SQL = f"""{STANDIN_SQL}
SELECT topic, list(printf('%.4f', weight) ORDER BY rank) AS weights FROM toptt GROUP BY topic"""


# ---------------------------------------------------------------- whole job

def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole headline topic job, writing every table it produces.

    Tokens, vocabulary, counts and TF-IDF, an 8-topic LDA fitted on the training split (scored
    on both splits), top terms, and the explorer tables computed from the fitted model.  Returns
    one row per written table: ``table, path, rows``.
    """
    out = job_dir(spark, "topic_report", data_dir)
    docs, n_docs, vocab = features(spark, data_dir)
    counts = D.count_vectors(docs, vocab)
    weights = D.tfidf(counts, D.idf_weights(vocab, n_docs))
    splits = D.split_train_test(docs)
    feats = TM.count_features(docs, TM.vocabulary_list(vocab))
    train = feats.join(splits.where(F.col("split") == "train"), "doc_id", "left_semi")
    model = TM.fit_lda(train, K, MAX_ITER, SEED)
    model.save(out + "/model")
    phi = TM.model_topic_terms(model, vocab)
    mixtures = TM.attach_doc_lengths(TM.document_mixtures(model, feats), D.doc_lengths(docs))
    prev = TM.topic_prevalence(TM.filter_valid_docs(mixtures))
    shares = TM.term_topic_shares(phi, prev)
    tokens = counts.join(splits, "doc_id").groupBy("split").agg(F.sum("count").alias("n_tokens"))
    scores = spark.createDataFrame(
        [(name, float(model.logPerplexity(feats.join(splits.where(F.col("split") == name), "doc_id", "left_semi"))))
         for name in ("train", "test")], "split string, log_perplexity double").join(tokens, "split")
    tables = {
        "documents": docs.select("lang", "doc_id", "words", "n_words"),
        "vocabulary": vocab,
        "count_vectors": counts,
        "tfidf": weights,
        "splits": splits,
        "perplexity": scores,
        "topic_terms": phi,
        "top_terms": TM.heaviest_terms(phi, TOP_N),
        "document_topics": TM.spread_mixtures(mixtures).select("doc_id", "topic", "theta", "n"),
        "prevalence": prev,
        "term_topic_shares": shares,
        "salient_terms": TM.salient_terms(shares, prev, TOP_N),
        "relevant_terms": TM.relevant_terms(phi, shares, 0.6, TOP_N),
        "topic_distances": TM.topic_distances(phi),
    }
    written = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    feats.unpersist()
    return spark.createDataFrame(written, "table string, path string, rows long")
