"""Sinks and runners for streaming queries.

``BatchFolderSink`` writes each micro-batch into its own folder ``<path>/batch_id=<n>`` and
skips a batch whose folder already holds a committed write (``_SUCCESS``), so a batch replayed
after a failure is not written twice.  Readers turn the folders back into a table:
``latest_by_key`` for update-mode changelogs, ``last_batch`` for complete-mode snapshots.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.operators.common import pick_one


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder; only for those that the caller has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, folder + "/_SUCCESS")


def next_batch(spark: SparkSession, path: str) -> int:
    """The first batch number that has no committed write in ``path``."""
    batch_id = 0
    while committed(spark, batch_folder(path, batch_id)):
        batch_id += 1
    return batch_id


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows once.

    A replay of a committed batch is a no-op, and one of a half-written batch replaces its folder.
    """
    folder = batch_folder(path, batch_id)
    if committed(df.sparkSession, folder):
        return
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    writer.save(folder)


class BatchFolderSink:
    """``foreachBatch`` function writing each batch (optionally transformed) to its folder."""

    def __init__(self, path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.path = path
        self.transform = transform

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = self.transform(df, batch_id) if self.transform else df
        write_batch(out, self.path, batch_id)


def run_stream(df: DataFrame, checkpoint: str, mode: str = "append",
               foreach_batch: Callable[[DataFrame, int], None] | None = None,
               path: str | None = None, fmt: str = "parquet",
               partition_by: Sequence[str] = (), every: str = "15 seconds",
               live_s: float | None = None) -> None:
    """Run a streaming query until the input available now is processed.

    With ``live_s`` it stays up for that many seconds instead and starts a batch ``every`` interval.
    The other arguments are those of ``start_stream``.
    """
    finish([start_stream(df, checkpoint, mode, foreach_batch, path, fmt, partition_by, every, live_s is not None)], live_s)


def start_stream(df: DataFrame, checkpoint: str, mode: str = "append",
                 foreach_batch: Callable[[DataFrame, int], None] | None = None,
                 path: str | None = None, fmt: str = "parquet", partition_by: Sequence[str] = (),
                 every: str = "15 seconds", live: bool = False) -> StreamingQuery:
    """Start a query over the input available now or, if ``live``, one with a batch ``every`` interval.

    With ``foreach_batch`` each micro-batch is handed to it; otherwise rows go to the file sink
    at ``path`` (exactly-once through its metadata log).
    """
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(processingTime=every) if live else w.trigger(availableNow=True)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(fmt).option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    return w.start()


def finish(queries: Sequence[StreamingQuery], live_s: float | None = None) -> None:
    """Wait for queries that run side by side: until they end or, with ``live_s``, for so many seconds."""
    end = time.monotonic() + (live_s or 0)
    for q in queries:
        if live_s:
            q.awaitTermination(max(0.1, end - time.monotonic()))
        else:
            q.awaitTermination()
    for q in queries:
        q.stop()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All written batches with their ``batch_id`` column."""
    return spark.read.parquet(path)


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Final state of an update-mode changelog: each key's row from its latest batch."""
    rows = read_batches(spark, path)
    return pick_one(rows, keys, [F.col("batch_id").desc()]).drop("batch_id")


def last_batch(spark: SparkSession, path: str, keys: Sequence[str] | None = None) -> DataFrame:
    """The rows of the latest committed batch (a complete-mode snapshot)."""
    rows = read_batches(spark, path)
    top = rows.agg(F.max("batch_id")).first()[0]
    out = rows.where(F.col("batch_id") == top).drop("batch_id")
    return out.dropDuplicates(list(keys)) if keys else out
