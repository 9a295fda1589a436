"""Micro-batch handlers that keep small tables of what has been seen so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.counts import author_sketches, merge_sketches
from tidewire.operators.trends import first_matches
from tidewire.streaming.sinks import read_batches, write_batch


class FirstSeenAlerts:
    """Keeps each batch's first posts per term and language in ``first``, and writes to ``alerts``
    the pairs that no earlier batch had.  Replaying a batch alerts nobody twice."""

    def __init__(self, out: str, terms: DataFrame):
        self.out, self.terms = out, terms

    def __call__(self, posts: DataFrame, batch_id: int) -> None:
        write_batch(first_matches(posts, self.terms), self.out + "/first", batch_id)
        now = read_batches(posts.sparkSession, self.out + "/first").where(F.col("batch_id") == batch_id)
        known = read_batches(posts.sparkSession, self.out + "/first").where(F.col("batch_id") < batch_id).select(
            F.col("term_id").alias("known_term"), F.col("lang").alias("known_lang"))
        new = now.join(known, (F.col("term_id") == F.col("known_term")) & F.col("lang").eqNullSafe(F.col("known_lang")),
                       "left_anti")
        write_batch(new.drop("batch_id"), self.out + "/alerts", batch_id)


class AuthorSketches:
    """Merges each batch into the stored sketches, one per hour; ``hours`` holds them by batch, the
    latest being current.  Earlier posts are not read again."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, posts: DataFrame, batch_id: int) -> None:
        sketches = author_sketches(posts)
        if batch_id:
            stored = read_batches(posts.sparkSession, self.out + "/hours").where(F.col("batch_id") == batch_id - 1)
            sketches = merge_sketches(sketches.unionByName(stored.drop("batch_id")), ["hour"])
        write_batch(sketches, self.out + "/hours", batch_id)
