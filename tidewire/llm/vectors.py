"""Approximate nearest neighbours with an inverted multi-index.

Each half of the vectors has a codebook of its own, so two small codebooks cut the space into a
grid of cells.  A query walks the grid by the summed distance of its halves to the cell's two
centroids, nearest first, until the cells hold enough vectors, and these are ranked by their exact
distance.  Cells and queries are split into blocks, so a cell with many equal vectors is shared out
over tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.storage import stored

#: Centroids per half, vectors that the codebooks are fitted on, and rounds of fitting.
CENTROIDS, SAMPLE_VECTORS, FIT_ROUNDS = 32, 20_000, 12
#: Share of all vectors that a query is compared with.  Vectors that point in all directions alike
#: hardly gather in cells: a share of 0.6 finds 19 of 20 true neighbours among them.
SEARCH_SHARE = 0.60
#: Vectors and queries that meet in one task.
BLOCK_ROWS = 8_192


def _fit(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of k-means; fewer than ``k`` if there are fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(FIT_ROUNDS):
        nearest = _distances(points, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: dict[int, int], wanted: int) -> list[int]:
    """Filled cells in rising order of ``first[i] + second[j]`` until they hold ``wanted`` vectors."""
    a, b = first.argsort(), second.argsort()
    heap, cells, found = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if size := sizes.get(cell):
            cells.append(cell)
            found += size
        # Each pair is reached once: along its row, or down the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column.to_pylist()])


def _cells(books: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = books[0].shape[1]
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"))
                cell = (_distances(points[:, :half], books[0]).argmin(1) * len(books[1])
                        + _distances(points[:, half:], books[1]).argmin(1))
                yield batch.append_column("cell", pa.array(cell, pa.int64()))
    return run


def _probes(books: tuple[np.ndarray, np.ndarray], sizes: dict[int, int], wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = books[0].shape[1]
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"))
                near = zip(_distances(points[:, :half], books[0]), _distances(points[:, half:], books[1]), strict=True)
                yield batch.append_column("cells", pa.array([nearest_cells(a, b, sizes, wanted) for a, b in near], pa.list_(pa.int64())))
    return run


def _ranked(k: int):
    def run(key: tuple, queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` nearest of a block of vectors for each query of a block."""
        found = []
        if len(queries) and len(entries):
            ids, points = entries["vec_id"].to_numpy(), np.stack(entries["vector"]).astype(np.float64)
            for query, vector in zip(queries["query_id"], queries["vector"], strict=True):
                score = np.sqrt(((points - np.asarray(vector, np.float64))**2).sum(axis=1))
                score[ids == query] = np.inf
                if len(score) > 4 * k:
                    near = np.flatnonzero(score <= np.partition(score, k)[k])
                else:
                    near = np.arange(len(score))
                near = near[np.lexsort((ids[near], score[near]))][:k]
                found += [(query, ids[i], score[i]) for i in near if score[i] < np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def searchable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10,
                       share: float = SEARCH_SHARE) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of numbers, all of one length of 2 or more;
    ``is_query`` picks the queries among them.  The codebooks are fitted on ``SAMPLE_VECTORS`` rows
    chosen by a hash; every row is indexed.  Rows without an id, and vectors that are null, zero or
    hold null or non-finite components, take no part.  Returns ``query_id, rank, vec_id, score``,
    ties in score by smaller id; a query with fewer than ``k`` candidates gets all of them.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & searchable(F.col("vector"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"),
        is_query.alias("asks"))
    sample = valid.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points, rng = _matrix(sample.column("vector")), np.random.default_rng(42)
    half = points.shape[1] // 2
    books = _fit(points[:, :half], CENTROIDS, rng), _fit(points[:, half:], CENTROIDS, rng)

    fields = "vec_id long, vector array<double>, asks boolean"
    index = stored(valid.mapInArrow(_cells(books), f"{fields}, cell long"), "vector-index")
    # At most CENTROIDS^2 rows.
    sizes = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}
    total, asking = sum(sizes.values()), index.where("asks").count()
    query_blocks = -(-asking // BLOCK_ROWS) or 1

    probes = index.where("asks").drop("cell").mapInArrow(
        _probes(books, sizes, max(int(share * total), k + 1)), f"{fields}, cells array<long>")
    cells = index.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    queries = probes.select(
        F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks).cast("long")).alias("query_block"),
        F.explode("cells").alias("cell")).join(cells, "cell").withColumn("block", F.explode(numbers(F.col("blocks"))))
    entries = index.join(cells, "cell").select(
        "vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
        F.explode(numbers(F.lit(query_blocks).cast("long"))).alias("query_block"))
    keys = ["cell", "block", "query_block"]
    found = queries.groupBy(keys).cogroup(entries.groupBy(keys)).applyInPandas(
        _ranked(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
