import re

import numpy as np
import pytest

from tests.llm.conftest import prose
from tidewire.llm import near_duplicates as module
from tidewire.llm.components import connected_components
from tidewire.llm.near_duplicates import BINS, band_keys, band_rows, join_parts, near_duplicates, signature, with_leaders
from tidewire.llm.shingles import shingle_sets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows, percent=85):
    """Groups by comparing all pairs that share a shingle."""
    sets = {i: word_sets(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def grouped(docs, *args):
    return {r[0]: tuple(r[1:]) for r in near_duplicates(docs, *args).collect()}


def test_documents_match_all_pairs(sf_documents):
    rows = [(r.doc_id, r.text) for r in sf_documents.collect()]
    assert grouped(sf_documents) == expected(rows)


@pytest.mark.parametrize("percent", [80, 85])
def test_chains_of_edits_match_all_pairs(spark, percent):
    rng = np.random.default_rng(3)
    base, rows = prose(5, 150), []
    for i in range(250):
        words = list(base)
        for at in rng.choice(150, i % 7, replace=False):
            words[at] = f"w{rng.integers(10**9)}"
        rows.append((1000 - i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(docs, percent) == expected(rows, percent)


def test_groups_larger_than_a_block_match_all_pairs(spark, monkeypatch):
    """Copies of three texts with edits, in blocks of ten documents."""
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", 10)
    rng, rows = np.random.default_rng(5), []
    for i in range(180):
        words = prose(40 + i % 3, 150)
        for at in rng.choice(150, i % 6, replace=False):
            words[at] = f"w{rng.integers(10**9)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert grouped(docs) == expected(rows)


def compared_pairs(texts, percent=85):
    sets = list(shingle_sets(texts))
    bands = np.array([band_keys(signature(s), band_rows(percent)) for s in sets])
    each = np.arange(len(sets))
    links, compared = join_parts(sets, bands, each, each, np.zeros(len(sets)), percent)
    return len(links), compared


def test_half_alike_texts_are_rarely_compared():
    shared = prose(8, 200)
    texts = [" ".join(shared + prose(1000 + i, 100)) for i in range(400)]
    links, compared = compared_pairs(texts)
    assert links == 0
    assert compared < 400 * 399 / 2 / 4


def test_copies_are_compared_once():
    words = prose(9, 300)
    assert compared_pairs([" ".join(words + [f"w{i}"]) for i in range(400)]) == (399, 399)


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_pairs_at_the_threshold_share_a_bucket(percent):
    rng, missed = np.random.default_rng(4), 0
    for _ in range(5000):
        a, b = rng.integers(2**63, size=(2, BINS), dtype=np.uint64)
        b = np.where(rng.random(BINS) < percent / 100, a, b)
        missed += not (band_keys(a, band_rows(percent)) == band_keys(b, band_rows(percent))).any()
    assert missed <= 3


def test_documents_with_their_own_set_skip_the_join(spark):
    # Made-up profiles: two equal sets, one that shares a hash only, a repeated row and single ones.
    rows = [(3, 5, 7, 7), (4, 5, 7, 7), (5, 6, 7, 7), (6, 5, 8, 8), (6, 5, 8, 8), *((i, 5, i, i) for i in range(10, 200))]
    profiles = spark.createDataFrame(rows, "doc_id long, n_shingles long, set_a long, set_b long")
    classes = spark.createDataFrame([(5, 7, 7, 3), (5, 8, 8, 6)], "n_shingles long, set_a long, set_b long, leader long")
    found = with_leaders(profiles, classes)
    assert sorted((r.doc_id, r.leader) for r in found.collect()) == sorted((i, 3 if i == 4 else i) for i, *_ in rows)
    assert "Join LeftAnti" in found._jdf.queryExecution().optimizedPlan().toString()


def test_odd_rows(odd_documents):
    found = near_duplicates(odd_documents)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == odd_documents.count()
    assert {(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (8, 1, 4, False)} <= set(rows)
    assert [r[2:] for r in rows if r[0] is None] == [(None, True)] * 2
    assert rows.count((6, 296, 6, True)) == 2


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_do_not_depend_on_the_batch():
    texts = [" ".join(prose(i, i)) for i in range(30)]
    together = [s.tolist() for s in shingle_sets(texts)]
    assert together == [next(shingle_sets([t])).tolist() for t in texts]
    assert [len(s) for s in together] == [len(word_sets(t)) for t in texts]


def test_components_of_a_path(spark):
    edges = spark.range(1, 60).selectExpr("id u", "id - 1 v").union(spark.sql("select 100L, 200L"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 200: 100}
