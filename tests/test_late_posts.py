"""Late posts are found whatever the number of slices, and a burst is shared out."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.operators.posts import _arrival_slice, late_posts

T0 = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def burst(spark):
    """Posts made up for the test: most arrive within one minute, many of them at the same instants."""
    rng, rows = random.Random(3), []
    for i in range(3_000):
        arrived = rng.choice([rng.randrange(60_000) // 50 * 50, rng.randrange(60_000), rng.randrange(86_400_000)])
        delay = rng.choice([0, 0, 0, rng.randrange(40_000), rng.randrange(7_200_000)])
        rows.append((i, T0 + dt.timedelta(milliseconds=arrived - delay), T0 + dt.timedelta(milliseconds=arrived), "a", "pt", None, None, "x"))
    return spark.createDataFrame(rows + rows[:50], S.POST), rows


@pytest.mark.parametrize("slices", [1, 2, 40])
def test_same_posts_as_a_pass_in_order_of_arrival(burst, slices):
    posts, rows = burst
    want, newest, waiting, instant = [], None, None, None
    for i, ts, at, *_ in sorted(rows, key=lambda r: r[2]):
        if at != instant:
            newest, instant = max(filter(None, (newest, waiting)), default=None), at
        if newest and ts < newest - dt.timedelta(seconds=30):
            want.append((i, (newest - dt.timedelta(seconds=30) - ts) // dt.timedelta(microseconds=1)))
        waiting = max(filter(None, (waiting, ts)))
    assert sorted((r.post_id, r.lateness_us) for r in late_posts(posts, slices=slices).collect()) == sorted(want)


def test_a_burst_is_shared_out(burst):
    posts, _ = burst
    sizes = [r["count"] for r in posts.groupBy(_arrival_slice(posts, 40).alias("slice")).count().collect()]
    assert len(sizes) >= 38 and max(sizes) < 2.5 * posts.count() / 40
    assert posts.groupBy("received_at").agg(F.count_distinct(_arrival_slice(posts, 40)).alias("n")).where("n > 1").count() == 0


def test_no_posts(spark):
    assert late_posts(spark.createDataFrame([], S.POST)).count() == 0
