"""Exact copies, found with a persistent index of text digests.

The index is a table in buckets by digest, each sorted by it.  New documents are reduced to one row
per digest, and a sort-merge anti-join leaves those that the index lacks; these are appended.  The
index itself is never shuffled, however long it grows, and texts never leave their scan: all else
works on digests.  Adding a batch again appends nothing, so a failed job can simply be repeated.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.storage import stored

#: A text is common if it makes up more than this part of all rows, so fewer than 1,000 texts are.
COMMON_PART = 1 / 1_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after lower-casing A-Z only; a null text counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lower, 256))


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` of each row of ``docs``, stored so that texts are read once."""
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")),
                  "text-digests")


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """The name of the session's table over the index in folder ``path``, made if there is none.

    A new index gets ``buckets`` buckets, by default as many as the session has shuffle partitions;
    the number is kept beside the index and holds for all later sessions.
    """
    name = "digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(name):
        wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(wanted).alias("buckets")).write.mode("ignore").json(f"{path}/layout")
        buckets = spark.read.schema("buckets int").json(f"{path}/layout").first()["buckets"]
        location = f"{path}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'""")
    return name


def add_new(found: DataFrame, index: str) -> None:
    """Append the texts of ``found`` (``doc_id, digest``) that the index lacks.

    Of equal texts in one batch the largest id enters the index, and it stays there: a later batch
    doesn't replace it.  Rows without an id enter only if no row with one has their text.
    """
    new = found.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    known = found.sparkSession.table(index).select("digest")
    new.join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id").write.insertInto(index)


def copies(found: DataFrame, index: str) -> DataFrame:
    """Which document of the index has each row's text.

    ``found`` is a stored table of ``doc_id, digest`` whose texts are all in the index.  Returns one
    row per row: ``doc_id, keep_id, group_size, kept, text_sha256``, where ``group_size`` counts the
    rows of ``found`` with that text.  ``kept`` marks the document that stays, which includes rows
    that repeat its id; if no row of a text has an id, ``keep_id`` is null and all of them are kept.

    Rows of common texts meet their group in a broadcast of fewer than 1,000 rows, so none of these
    texts gathers in one task.
    """
    sizes = found.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = stored(sizes.join(found.sparkSession.table(index).hint("merge"), "digest"), "copy-groups")
    common = F.broadcast(groups.where(F.col("group_size") > COMMON_PART * found.count()))
    rare = found.join(common.select("digest"), "digest", "left_anti")
    rows = rare.join(groups, "digest").unionByName(found.join(common, "digest"))
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))


def mark_copies(docs: DataFrame, path: str, arrivals: int = 2) -> DataFrame:
    """Mark exact copies within ``docs`` (``doc_id``, ``text``) with a new index in folder ``path``.

    Documents enter the index in ``arrivals`` batches from the largest ids to the smallest, so of
    equal texts the one with the largest id stays.  Returns the columns of ``copies``; other columns
    of ``docs`` are ignored, and an empty table gives no rows.
    """
    found, index = digests(docs), open_index(docs.sparkSession, path)
    low, high = found.agg(F.min("doc_id"), F.max("doc_id")).first()
    step = ((high - low) // arrivals + 1) if low is not None else 1
    batch = F.coalesce(F.floor((F.lit(high) - F.col("doc_id")) / step), F.lit(arrivals - 1))
    for i in range(arrivals):
        add_new(found.where(batch == i), index)
    return copies(found, index)
