"""Only terms that are frequent somewhere are counted, and the vocabulary stays the same."""

import random
from collections import Counter

import pytest

from tidewire.operators.documents import build_vocabulary, frequent_terms


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up documents over words of very unequal frequency, repeated and missing ones included.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3_000)]
    texts = [rng.choices(words, [1 / (i + 1) for i in range(3_000)], k=rng.randint(0, 12)) for _ in range(5_000)]
    # One term stands in exactly a hundredth of all documents, all of them at the end.
    texts = texts[:-50] + [t + ["last", "last"] for t in texts[-50:]]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, words array<string>").repartition(7, "doc_id").persist(), texts


@pytest.mark.parametrize("low,high", [(0.01, 0.98), (0.002, 0.05), (3, 40), (0, 1.0)])
def test_same_terms_as_counting_all(documents, low, high):
    docs, texts = documents
    tf, df = Counter(w for t in texts for w in t), Counter(w for t in texts for w in set(t))
    bound = lambda x: x if x >= 1 else x * len(texts)
    kept = sorted((-tf[w], w) for w, n in df.items() if bound(low) <= n <= bound(high))
    want = [(i, w, -n, df[w]) for i, (n, w) in enumerate(kept)]
    assert sorted(map(tuple, build_vocabulary(docs, low, high).collect())) == want
    if low == 0.01:
        assert "last" in {w for _, w, *_ in want}


def test_rare_terms_are_not_counted(spark, documents):
    docs, texts = documents
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    found = {r.term for r in frequent_terms(docs, 0.01).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    df = Counter(w for t in texts for w in set(t))
    assert found >= {w for w, n in df.items() if n >= 50} and len(found) < len(df) / 5
