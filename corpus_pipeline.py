"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  Its result is written as Parquet to
the shared folder and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import jobs, near_duplicates, packing, repetition
from tidewire.llm.key_filters import possible_matches
from tidewire.llm.storage import stored
from tidewire.llm.tokenizing import default_vocabulary

#: Share of common shingles, in percent, from which documents count as copies here.
COPY_PERCENT = 80


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves, are mostly symbols or have hardly any words."""
    return repetition.drop_repetitive(docs)


def _unused(docs: DataFrame, name: str) -> str:
    """A name that no column of ``docs`` has."""
    return next(n for i in count() if (n := f"{name}_{i}") not in docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Documents that share only an id are judged one by one, under a hash of id and text, and so are
    those without an id.  Of rows that repeat id and text one stays.  Texts without words are kept.
    """
    row, shared = _unused(docs, "row"), _unused(docs, "shared")
    text_hash = F.xxhash64("text")
    ids = stored(docs.groupBy(F.col("doc_id").alias(shared)).agg(F.min(text_hash).alias("a"), F.max(text_hash).alias("b")).where(
        "a != b").select(shared), "shared-ids")
    own = F.col(shared).isNull() & F.col("doc_id").isNotNull()
    named = docs.join(ids, docs["doc_id"] == ids[shared], "left").withColumn(
        row, F.when(own, F.col("doc_id").cast("long")).otherwise(F.xxhash64("doc_id", "text"))).drop(shared)

    groups = near_duplicates.near_duplicates(named.select(F.col(row).alias("doc_id"), "text"), COPY_PERCENT)
    marked = stored(groups.groupBy(F.col("doc_id").alias(row)).agg(
        F.min("kept").alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1"), "copies")
    repeated = marked.where("stays")
    clear = possible_matches(named, row, marked, others=True)
    once = possible_matches(named, row, marked).join(marked, row, "left_anti")
    first = possible_matches(named, row, repeated).join(repeated, row, "left_semi").dropDuplicates(["doc_id", "text"])
    return clear.unionByName(once).unionByName(first).drop(row)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their weights; a document may come twice.

    Columns stay as they are.  Rows without a language or source are a leaf of their own; a table
    without words gives no rows.
    """
    epoch = _unused(docs, "epoch")
    return jobs.mix_documents(docs, epoch).drop(epoch)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into sequences of power-of-two lengths.

    A null or empty text has its end mark only; an empty table gives no rows.
    """
    return packing.pack(docs, default_vocabulary())


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("source mixture", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
