"""Topics of a refitted model are matched to those of the stored one."""

import itertools
import math
import random

import pytest

from tidewire.operators import topics as TM
from tidewire.plans import topics

PHI = "topic int, term string, phi double"


def _divergence(p, q):
    parts = [(a, (a + b) / 2) for x in p | q for a, b in ((p.get(x, 0), q.get(x, 0)), (q.get(x, 0), p.get(x, 0)))]
    return sum(a * math.log(a / m) for a, m in parts if a) / 2


def test_distances_cover_terms_of_one_model_only(spark):
    # made-up topics; "gone" and "fresh" are each known to one model
    new = [{"x": .5, "y": .2, "fresh": .3}, {"x": .1, "y": .9}]
    old = [{"x": .1, "y": .9}, {"gone": 1.0}, {"x": .6, "gone": .4}]
    tables = [spark.createDataFrame([(i, w, p) for i, t in enumerate(m) for w, p in t.items()], PHI) for m in (new, old)]
    got = TM.model_distances(*tables)
    assert got == [pytest.approx([_divergence(p, q) for q in old], abs=1e-12) for p in new]
    assert got[0][1] == math.log(2) and got[1][0] == pytest.approx(0)


def test_matching_has_the_smallest_sum():
    draw = random.Random(5)
    for k in (1, 2, 5):
        cost = [[draw.random() for _ in range(k)] for _ in range(k)]
        best = min(itertools.permutations(range(k)), key=lambda p: sum(map(lambda r, j: r[j], cost, p)))
        assert TM.match_topics(cost) == list(best)


def test_every_topic_is_matched_once(spark, sf):
    rows = topics.update_topic_model(spark, sf).collect()
    assert {(r.new_topic, r.old_topic) for r in rows} == set(itertools.product(range(8), repeat=2))
    matched = [r for r in rows if r.matched]
    assert sorted(r.new_topic for r in matched) == sorted(r.old_topic for r in matched) == list(range(8))
    assert all(0 <= r.jsd <= math.log(2) for r in rows)
    assert len({(r.new_topic, tuple(r.new_terms)) for r in rows}) == len({(r.old_topic, tuple(r.old_terms)) for r in rows}) == 8
