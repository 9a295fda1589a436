"""Landed tables, one Parquet dataset per table name inside a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# New files a stream takes in one micro-batch, so that a long backlog is read in several.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a landed table; filters and projections are pushed into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (not a folder) on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_parquet(spark: SparkSession, path: str, schema=None,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of a Parquet dataset: new files in its folder become new micro-batches.

    A dataset stored as one file is read through a glob that matches just that file, since the
    file source watches folders.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    watched = path[:-1] + "[" + path[-1] + "]" if is_file(spark, path) else path
    return reader.parquet(watched)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema=None,
                      max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of a landed table."""
    return stream_parquet(spark, table_path(data_dir, name), schema, max_files_per_trigger)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of a folder of text files, one ``value`` per line; only a line feed ends a line."""
    return spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", max_files_per_trigger).text(path)
