"""Fitted models kept in the shared folder, so that jobs on the same data share one fit."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.ml.clustering import LDAModel, LocalLDAModel
from pyspark.sql import SparkSession

from tidewire.streaming.sinks import committed, exists


def stored_topic_model(spark: SparkSession, folder: str, fit: Callable[[], LDAModel]) -> LocalLDAModel:
    """The topic model kept in ``folder``; where there is none, ``fit`` makes it and it is saved.

    Each attempt to save has a subfolder of its own.  One that was broken off has no committed data
    and is passed over.
    """
    for attempt in count():
        path = f"{folder}/{attempt}"
        if not exists(spark, path):
            fit().save(path)
        if committed(spark, path + "/data"):
            return LocalLDAModel.load(path)
