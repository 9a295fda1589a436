"""Jobs of this package over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

They read ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding).  Vocabulary files come from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import (
    exact_copies,
    infill,
    licenses,
    mixing,
    near_duplicates,
    packing,
    repetition,
    token_files,
    urls,
    vectors,
)
from tidewire.llm.tokenizing import default_vocabulary
from tidewire.session import job_dir

#: Every n-th vector is a query.
QUERY_EVERY = 100

#: Sources of the mixture by domain; all others are "curated".
WEB_SOURCES = ("src0",)
WEIGHTS = {("web",): 0.4, ("curated",): 0.6}
for _domain in ("web", "curated"):
    WEIGHTS |= {(_domain, "en"): 0.55, (_domain, "de"): 0.15, (_domain, "fr"): 0.15, (_domain, "es"): 0.15}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain_of(source: Column) -> Column:
    """The domain of a source."""
    return F.when(source.isin(*WEB_SOURCES), "web").otherwise("curated")


def mix_documents(docs: DataFrame, epoch_name: str = "mix_epoch") -> DataFrame:
    """Documents in the proportions of ``WEIGHTS``, each at most twice, with ``epoch_name``."""
    return mixing.mix(docs, [domain_of(F.col("source")), "lang", "source"], WEIGHTS, epoch_name=epoch_name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture takes, and in which epochs."""
    return mix_documents(table(spark, data_dir, "documents")).select(
        "doc_id", domain_of(F.col("source")).alias("domain"), "lang", "source", "mix_epoch",
        mixing.count_words(F.col("text")).alias("n_words"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vectors.nearest_neighbours(rows, F.col("vec_id") % QUERY_EVERY == 0)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl, judged by address.

    A page's address ends with the number of its document, whose quality label is the address's.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    document = F.regexp_extract(urls.url_path(F.col("url")), r"/(\d{1,18})[^/]*/?$", 1)
    labels = pages.withColumn("doc_id", document.try_cast("long")).join(
        table(spark, data_dir, "labels"), "doc_id").select("url", (1 - F.col("quality")).alias("bad"))
    return urls.judge_urls(pages, labels)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report, from the files, where each stands."""
    path = job_dir(spark, "token-files", data_dir)
    token_files.write_token_files(table(spark, data_dir, "documents"), path, default_vocabulary())
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of power-of-two lengths from all documents, with a checksum of their ids."""
    sequences = packing.stored_by_length(packing.pack(table(spark, data_dir, "documents"), default_vocabulary()))
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How repetitive each document is, and whether it is kept."""
    return repetition.repetition_measures(table(spark, data_dir, "documents"))


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for the case of A-Z."""
    return exact_copies.mark_copies(table(spark, data_dir, "documents"), job_dir(spark, "digest-index", data_dir))


def infill_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How all documents are rearranged for filling in a middle part, with digests of both texts."""
    made = infill.fill_in_middle(table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
