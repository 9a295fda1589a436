"""Headline documents and their features: tokens, vocabulary, counts, IDF and TF-IDF.

Documents are headline titles of one language, numbered 0..N-1 in a fixed order.  Features
are kept in long form (``doc_id, term_id, value``) for joins and SQL, and as MLlib vectors only
where a model needs them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import text as T
from tidewire.operators.common import consecutive_index

DOC_ORDER = ("url", "title", "source_name", "published_at")


def select_titles(headlines: DataFrame, lang: str = "pt") -> DataFrame:
    """Headline rows of ``lang`` that have a title (repeats kept)."""
    return headlines.where((F.col("lang") == lang) & F.col("title").isNotNull())


def index_documents(headlines: DataFrame, lang: str = "pt") -> DataFrame:
    """Headlines of ``lang`` with a consecutive 0-based ``doc_id`` in (url, title, source_name,
    published_at) order, nulls first."""
    rows = select_titles(headlines, lang).select(*DOC_ORDER)
    return consecutive_index(rows, [F.col(c).asc_nulls_first() for c in DOC_ORDER], "doc_id")


def stop_lists(stop_words: DataFrame, langs: Iterable[str]) -> dict[str, list[str]]:
    """Stop words per language (both origins)."""
    rows = stop_words.where(F.col("lang").isin(list(langs))).select("lang", "word").distinct().collect()
    out: dict[str, list[str]] = {lang: [] for lang in langs}
    for r in rows:
        out[r["lang"]].append(r["word"])
    return out


def headline_documents(headlines: DataFrame, stop_words: DataFrame,
                       langs: Sequence[str] = ("pt", "en"), min_length: int = 4) -> DataFrame:
    """Index, normalise, tokenise and drop stop words, per language.

    Returns ``lang, doc_id, url, title, source_name, published_at, norm, tokens, words,
    n_words``, persisted for reuse by the feature and topic jobs.
    """
    rows = headlines.where(F.col("lang").isin(list(langs)) & F.col("title").isNotNull()) \
        .select("lang", *DOC_ORDER)
    idx = consecutive_index(rows, [F.col(c).asc_nulls_first() for c in DOC_ORDER], "doc_id",
                            group_cols=["lang"])
    stops = stop_lists(stop_words, langs)
    norm = T.normalize_headline("title")
    tokens = T.tokenize(norm, min_length)
    kept = None
    for lang in langs:
        branch = T.remove_words(tokens, stops[lang])
        kept = F.when(F.col("lang") == lang, branch) if kept is None else kept.when(F.col("lang") == lang, branch)
    docs = idx.select("lang", "doc_id", *DOC_ORDER, norm.alias("norm"), tokens.alias("tokens"),
                      kept.alias("words"))
    docs = docs.withColumn("n_words", F.size("words").cast("int"))
    return docs.persist(StorageLevel.MEMORY_AND_DISK)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """Occurrences of each word over all documents: ``term, tf``."""
    return docs.select(F.explode("words").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("tf"))


def _bound(x: float, n_docs: int) -> float:
    return x if x >= 1 else x * n_docs


def _frequent_terms(share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            pairs = pa.table({"doc": pc.list_parent_indices(words), "term": pc.list_flatten(words)})
            df = pairs.group_by(["doc", "term"]).aggregate([]).group_by("term").aggregate([([], "count_all")])
            # A little less than the share, so that rounding never drops a term that has it exactly.
            yield from df.filter(pc.field("count_all") >= share * batch.num_rows - 1e-6).select(["term"]).to_batches()
    return run


def frequent_terms(docs: DataFrame, share: float) -> DataFrame:
    """``term``: all terms that at least ``share`` of the documents hold, and some others.

    Such a term reaches the share in at least one of the batches in which documents are read.  Each
    batch therefore names its own frequent terms, and all others stay where they are.
    """
    return docs.select("words").mapInArrow(_frequent_terms(share), "term string").distinct()


def build_vocabulary(docs: DataFrame, min_df: float = 0.01, max_df: float = 0.98,
                     size: int = 2 ** 18, n_docs: int | None = None) -> DataFrame:
    """Terms with ``min_df <= df <= max_df`` (fractions of N, or counts when >= 1), ranked by
    tf desc then term: ``term_id, term, tf, df``.

    With a fraction as lower bound only ``frequent_terms`` are counted, so the long tail of rare
    words is never shuffled.
    """
    n_docs = docs.count() if n_docs is None else n_docs
    # Every word counts for tf, and once per document for df.
    used = F.transform("words", lambda w: F.struct(w.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df")))
    held = F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df")))
    counted = docs.select(F.inline(F.concat(used, held)))
    if 0 < min_df < 1:
        counted = counted.join(frequent_terms(docs, min_df), "term", "left_semi")
    stats = counted.groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))
    kept = stats.where((F.col("df") >= _bound(min_df, n_docs)) & (F.col("df") <= _bound(max_df, n_docs)))
    ranked = consecutive_index(kept, [F.col("tf").desc(), F.col("term").asc()], "term_id")
    return ranked.where(F.col("term_id") < size).select(
        F.col("term_id").cast("int").alias("term_id"), "term", "tf", "df")


def vocabulary_frequencies(vocab: DataFrame, tf: DataFrame) -> DataFrame:
    """Corpus counts of the vocabulary terms; other words drop out."""
    return vocab.select("term_id", "term").join(tf, "term").select("term_id", "term", "tf")


def count_vectors(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Long-form term counts: ``doc_id, term_id, count`` for vocabulary terms present."""
    terms = docs.select("doc_id", F.explode("words").alias("term"))
    hits = terms.join(vocab.select("term", "term_id"), "term")
    return hits.groupBy("doc_id", "term_id").agg(F.count(F.lit(1)).alias("count"))


def idf_weights(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``ln((N + 1) / (df + 1))`` per vocabulary term."""
    return vocab.select("term_id", "term",
                        F.ln((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))


def tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Unnormalised TF-IDF: ``count * idf``."""
    return counts.join(idf.select("term_id", "idf"), "term_id").select(
        "doc_id", "term_id", (F.col("count") * F.col("idf")).alias("tfidf"))


def split_train_test(docs: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 1,
                     names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Assign each document to a split by a hash of ``seed`` and ``doc_id``.

    The assignment depends on nothing else (not content, order or partitioning), so it is
    reproducible anywhere.
    """
    total = float(sum(weights))
    u = F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return docs.select("doc_id", expr.alias("split"))


def doc_lengths(docs: DataFrame) -> DataFrame:
    """Words per document after stop-word removal (out-of-vocabulary words included)."""
    return docs.select("doc_id", F.size("words").cast("long").alias("n"))
