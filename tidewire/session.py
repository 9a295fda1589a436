"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables do so under the
folder named by ``spark.checkpoint.dir`` (the cluster's shared, fault-tolerant storage), or, where
that is not set, beside the tables in the session's warehouse.  Nothing here invents a
machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: adaptive execution (coalescing, skew splitting and
# runtime broadcast decisions), UTC for anything that renders times, Arrow for the few
# pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (seen post ids, running totals, open windows) can outgrow executor memory;
    # RocksDB keeps it on local disk with changelog checkpoints to the checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Target size of post-shuffle partitions when AQE coalesces them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewire",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the SparkContext checkpoint directory, else from ``spark.checkpoint.dir``, else a
    folder in the warehouse, which all executors share too.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    folder = spark.conf.get("spark.checkpoint.dir", None) or \
        _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def job_dir(spark: SparkSession, job: str, source: str, fresh: bool = True) -> str:
    """Folder for one job over one input folder.

    ``fresh=True`` gives a new folder per call (outputs of one run never mix with another's);
    ``fresh=False`` gives a stable folder, for streaming checkpoints that must survive restarts.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12] if source else "x"
    base = _join(checkpoint_root(spark), "tidewire", job, tag)
    return _join(base, "run-" + uuid.uuid4().hex[:12]) if fresh else base
