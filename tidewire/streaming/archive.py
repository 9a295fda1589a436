"""A stored archive with one row per article url, rewritten only where a batch touches it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.operators.news import flatten_articles, merge_versions, url_versions
from tidewire.streaming.sinks import batch_folder, committed, last_batch, remove_folder, write_batch


class UrlArchive:
    """``foreachBatch`` handler that merges each batch of polls into the archive in folder ``path``.

    Urls are dealt to ``parts`` by a hash.  A batch reads the parts that hold its urls, merges them
    with its own articles and writes them anew under ``versions``; the other parts stay where they
    are.  Then ``places`` records, in one row per part, which batch wrote it last.  As a batch starts
    from the places of the one before it, replaying it changes nothing, and a reader never sees half
    of it.  Parts that this handler wrote are deleted one batch after they were replaced.
    """

    def __init__(self, path: str, parts: int = 32):
        self.path, self.parts = path, parts
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def _folder(self, batch_id: int, part: int) -> str:
        return f"{batch_folder(self.path + '/versions', batch_id)}/part={part}"

    def _versions(self, spark: SparkSession, places: dict[int, int]) -> DataFrame:
        if not places:
            return spark.createDataFrame([], S.URL_VERSION)
        return spark.read.schema(S.URL_VERSION).parquet(*(self._folder(b, p) for p, b in places.items()))

    def __call__(self, polls: DataFrame, batch_id: int) -> None:
        spark = polls.sparkSession
        if committed(spark, batch_folder(self.path + "/places", batch_id)):
            return
        for folder in self._replaced:
            remove_folder(spark, folder)
        places = {}
        if batch_id:
            places = _places(spark.read.parquet(batch_folder(self.path + "/places", batch_id - 1)))
        part = F.pmod(F.xxhash64("url"), F.lit(self.parts)).cast("int")
        new = url_versions(flatten_articles(polls)).persist()
        touched = [r["part"] for r in new.select(part.alias("part")).distinct().collect()]
        held = {p: places[p] for p in touched if p in places}
        merged = merge_versions(new.unionByName(self._versions(spark, held))).withColumn("part", part)
        write_batch(merged.repartition("part"), self.path + "/versions", batch_id, partition_by=["part"])
        rows = [(p, batch_id if p in touched else places.get(p)) for p in range(self.parts)]
        write_batch(spark.createDataFrame(rows, "part int, written_by long").coalesce(1), self.path + "/places", batch_id)
        new.unpersist()
        self._replaced = [f for p, b in held.items() if (f := self._folder(b, p)) in self._written]
        self._written |= {self._folder(batch_id, p) for p in touched}

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per url, as the last batch left it."""
        return self._versions(spark, _places(last_batch(spark, self.path + "/places")))


def _places(rows: DataFrame) -> dict[int, int]:
    """The batch that last wrote each part with any urls; there is one row per part."""
    return {r["part"]: r["written_by"] for r in rows.where("written_by is not null").collect()}
