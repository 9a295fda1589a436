"""Jobs that turn exported headlines into documents and features for the topic job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import text as T
from tidewire.operators import documents as D
from tidewire.sources.tables import read_table

LANG = "pt"
MIN_DF, MAX_DF, VOCAB_SIZE = 0.01, 0.98, 2 ** 18


def documents(spark: SparkSession, data_dir: str, langs=("pt", "en")) -> DataFrame:
    """Prepared headline documents of the given languages (persisted)."""
    return D.headline_documents(read_table(spark, data_dir, "headlines"),
                                read_table(spark, data_dir, "stop_words"), langs)


def pt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir, (LANG,))


def features(spark: SparkSession, data_dir: str):
    """Documents, their count N and the vocabulary (term_id, term, tf, df)."""
    return with_vocabulary(pt_documents(spark, data_dir))


def with_vocabulary(docs: DataFrame):
    """``docs``, their count N and their vocabulary."""
    n_docs = docs.count()
    return docs, n_docs, D.build_vocabulary(docs, MIN_DF, MAX_DF, VOCAB_SIZE, n_docs=n_docs)


# ---------------------------------------------------------------- reference SQL building blocks

_LETTERS = T.HEADLINE_LETTERS


def docs_sql(lang: str = LANG) -> str:
    """CTEs ``docs``, ``tok`` and ``words`` (doc_id, source_name, words) for one language."""
    return f"""
docs AS (
  SELECT (row_number() OVER (ORDER BY url NULLS FIRST, title NULLS FIRST, source_name NULLS FIRST,
                                      published_at NULLS FIRST) - 1) AS doc_id,
         url, title, source_name, published_at
  FROM headlines WHERE lang = '{lang}' AND title IS NOT NULL),
tok AS (
  SELECT doc_id, source_name, norm,
         list_filter(regexp_split_to_array(lower(norm), '\\s+'), lambda x: length(x) >= 4) AS tokens
  FROM (SELECT doc_id, source_name, lower(trim(regexp_replace(title, '[^{_LETTERS}]', ' ', 'g'))) AS norm FROM docs)),
pos AS (SELECT doc_id, unnest(tokens) AS w, unnest(range(1, len(tokens) + 1)) AS p FROM tok),
kept AS (
  SELECT doc_id, list(w ORDER BY p) AS words FROM pos
  WHERE w NOT IN (SELECT word FROM stop_words WHERE lang = '{lang}') GROUP BY doc_id),
words AS (
  SELECT t.doc_id, t.source_name, coalesce(k.words, []::VARCHAR[]) AS words
  FROM tok t LEFT JOIN kept k USING (doc_id))"""


VOCAB_SQL = f"""
ndocs AS (SELECT count(*) AS n FROM docs),
stats AS (
  SELECT w AS term, count(*) AS tf, count(DISTINCT doc_id) AS df
  FROM (SELECT doc_id, unnest(words) AS w FROM words) GROUP BY w),
vocab AS (
  SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS term_id, term, tf, df
  FROM stats, ndocs WHERE df >= {MIN_DF} * ndocs.n AND df <= {MAX_DF} * ndocs.n)"""

COUNTS_SQL = """
counts AS (
  SELECT doc_id, term_id, count(*) AS count
  FROM (SELECT doc_id, unnest(words) AS term FROM words) JOIN vocab USING (term) GROUP BY ALL)"""

BASE = f"WITH {docs_sql()}, {VOCAB_SQL.strip()}, {COUNTS_SQL.strip()}"


# ---------------------------------------------------------------- jobs

def select_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese headline titles (rows without one dropped)."""
    return D.select_titles(read_table(spark, data_dir, "headlines"), LANG).select("title")


SELECT_TITLES_SQL = "SELECT title FROM headlines WHERE lang = 'pt' AND title IS NOT NULL"


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese headlines numbered 0..N-1."""
    return D.index_documents(read_table(spark, data_dir, "headlines"), LANG).select(
        "doc_id", "url", "title", "source_name", "published_at")


INDEX_DOCUMENTS_SQL = f"WITH {docs_sql()} SELECT doc_id, url, title, source_name, published_at FROM docs"


def normalize_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only, trimmed, lower-cased headline text."""
    return pt_documents(spark, data_dir).select("doc_id", "norm")


NORMALIZE_HEADLINE_SQL = f"WITH {docs_sql()} SELECT doc_id, norm FROM tok"


def tokenize_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of at least four characters."""
    return pt_documents(spark, data_dir).select("doc_id", "tokens")


TOKENIZE_HEADLINE_SQL = f"WITH {docs_sql()} SELECT doc_id, tokens FROM tok"


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without the language's stop words."""
    return pt_documents(spark, data_dir).select("doc_id", "words")


REMOVE_STOPWORDS_SQL = f"WITH {docs_sql()} SELECT doc_id, words FROM words"


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared documents of both languages."""
    return documents(spark, data_dir).select("lang", "doc_id", "words", "n_words")


HEADLINE_TOKENS_SQL = (
    f"WITH {docs_sql('pt')} SELECT 'pt' AS lang, doc_id, words, len(words)::INTEGER AS n_words FROM words "
    f"UNION ALL "
    f"(WITH {docs_sql('en')} SELECT 'en' AS lang, doc_id, words, len(words)::INTEGER AS n_words FROM words)")


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per document after stop-word removal."""
    return D.doc_lengths(pt_documents(spark, data_dir))


DOC_LENGTHS_SQL = f"WITH {docs_sql()} SELECT doc_id, len(words)::BIGINT AS n FROM words"


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every remaining word."""
    return D.term_frequencies(pt_documents(spark, data_dir))


TERM_FREQUENCIES_SQL = f"""WITH {docs_sql()}
SELECT term, count(*) AS tf FROM (SELECT unnest(words) AS term FROM words) GROUP BY term"""


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary kept by document-frequency bounds, most frequent first."""
    return features(spark, data_dir)[2]


BUILD_VOCABULARY_SQL = f"{BASE} SELECT term_id, term, tf, df FROM vocab"


def vocabulary_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus counts aligned with the vocabulary."""
    docs, _, vocab = features(spark, data_dir)
    return D.vocabulary_frequencies(vocab, D.term_frequencies(docs))


VOCABULARY_FREQUENCIES_SQL = f"{BASE} SELECT term_id, term, tf FROM vocab"


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form vocabulary term counts per document."""
    docs, _, vocab = features(spark, data_dir)
    return D.count_vectors(docs, vocab)


COUNT_VECTORS_SQL = f"{BASE} SELECT doc_id, term_id, count FROM counts"


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term."""
    _, n_docs, vocab = features(spark, data_dir)
    return D.idf_weights(vocab, n_docs)


IDF_WEIGHTS_SQL = f"{BASE} SELECT term_id, term, ln((ndocs.n + 1.0) / (df + 1.0)) AS idf FROM vocab, ndocs"


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised TF-IDF per document and vocabulary term."""
    docs, n_docs, vocab = features(spark, data_dir)
    return D.tfidf(D.count_vectors(docs, vocab), D.idf_weights(vocab, n_docs))


TFIDF_SQL = f"""{BASE}
SELECT c.doc_id, c.term_id, c.count * ln((ndocs.n + 1.0) / (v.df + 1.0)) AS tfidf
FROM counts c JOIN vocab v USING (term_id), ndocs"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the documents."""
    return D.split_train_test(pt_documents(spark, data_dir), (0.8, 0.2), seed=1)
