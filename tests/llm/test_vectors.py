import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewire.llm.vectors import nearest_cells, nearest_neighbours

SCHEMA = "vec_id long, vector array<double>"


def neighbours(df, k=10, every=100, **kwargs):
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % every == 0, k, **kwargs).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    return found


def brute(ids, points, query, k=10):
    score = np.sqrt(((points - points[ids == query][0])**2).sum(1))
    return sorted((s, i) for s, i in zip(score, ids) if i != query)[:k]


def recall(rows, **kwargs):
    ids, points = map(np.array, zip(*[(r.vec_id, r.vector) for r in rows.collect()]))
    found, hits = neighbours(rows, **kwargs), 0
    assert len(found) == sum(ids % 100 == 0)
    for query, got in found.items():
        assert len(got) == 10 and got == sorted(got)
        hits += len({i for _, i in got} & {i for _, i in brute(ids, points, query)})
    return hits / (10 * len(found))


@pytest.fixture(scope="module")
def stored_vectors(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))


def test_recall_on_stored_vectors(stored_vectors):
    assert recall(stored_vectors) >= 0.9


def test_recall_on_many_vectors(spark, stored_vectors):
    # Vectors made up for the test, with the mean and covariance of the stored ones.
    points = np.array([r.vector for r in stored_vectors.collect()])
    drawn = np.random.default_rng(7).multivariate_normal(points.mean(0), np.cov(points.T), 20_000)
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(drawn)), "vector": list(drawn)}), SCHEMA)
    assert recall(rows) >= 0.9


def test_equal_vectors_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(300)] + [(None, [1.0, 2.0, 3.0]), (1000, None), (1001, [0.0, 0.0, 0.0]), (1002, [1.0, nan, 0.0]),
            (1003, [1.0, None, 0.0]), (1004, [inf, 1.0, 0.0]), (1100, [2.0, 2.0, 3.0])]
    found = neighbours(spark.createDataFrame(rows, SCHEMA), every=100)
    assert found[0] == [(0.0, i) for i in range(1, 11)]
    assert found[200] == [(0.0, i) for i in range(10)]
    assert found[1100] == [(1.0, i) for i in range(10)]
    assert set(found) == {0, 100, 200, 1100}


def test_few_or_no_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])]
    assert neighbours(spark.createDataFrame(rows, SCHEMA)) == {0: [(1.0, 2), (2**0.5, 1)]}
    assert neighbours(spark.createDataFrame(rows[:1], SCHEMA)) == {}
    assert neighbours(spark.createDataFrame([], SCHEMA)) == {}


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    first, second = rng.random(8), rng.random(8)
    order = nearest_cells(first, second, dict.fromkeys(range(64), 1), 64)
    sums = [first[c // 8] + second[c % 8] for c in order]
    assert sorted(order) == list(range(64)) and sums == sorted(sums)
