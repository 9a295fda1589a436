"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewire.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The plan starts anew from the files, which every executor can read, so a lost executor costs
    no recomputation.  Unlike a checkpoint, the files tell Spark their size, and it chooses
    between broadcast and shuffle joins by bytes.
    """
    spark = df.sparkSession
    path = job_dir(spark, name, "")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
