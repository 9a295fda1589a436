"""Every table of the whole topic job, recomputed in plain Python from the tables it rests on."""

import math
from collections import Counter, defaultdict

import pytest

from tidewire.plans import topics


@pytest.fixture(scope="module")
def tables(spark, data_root):
    written = topics.topic_report(spark, f"{data_root}/sf0.001").collect()
    read = {r["table"]: spark.read.parquet(r["path"]).collect() for r in written}
    assert {r["table"]: r["rows"] for r in written} == {name: len(rows) for name, rows in read.items()}
    return read


def test_counts_and_weights_come_from_the_words(tables):
    terms, n = {r.term: r for r in tables["vocabulary"]}, len(tables["documents"])
    want = {(d.doc_id, terms[w].term_id): c for d in tables["documents"] for w, c in Counter(d.words).items() if w in terms}
    assert {(r.doc_id, r.term_id): r["count"] for r in tables["count_vectors"]} == want
    df = {t.term_id: t.df for t in terms.values()}
    assert {(r.doc_id, r.term_id): r.tfidf for r in tables["tfidf"]} == pytest.approx(
        {k: c * math.log((n + 1) / (df[k[1]] + 1)) for k, c in want.items()})
    split = {r.doc_id: r.split for r in tables["splits"]}
    tokens = Counter()
    for (doc, _), c in want.items():
        tokens[split[doc]] += c
    assert {r.split: r.n_tokens for r in tables["perplexity"]} == tokens
    assert all(0 < r.log_perplexity < 20 for r in tables["perplexity"])


def test_topics_are_distributions_with_their_heaviest_terms(tables):
    phi = defaultdict(dict)
    for r in tables["topic_terms"]:
        phi[r.topic][r.term] = r.phi
    assert len(phi) == topics.K and all(sum(p.values()) == pytest.approx(1) for p in phi.values())
    for r in tables["top_terms"]:
        assert r.terms == sorted(phi[r.topic], key=lambda w: (-phi[r.topic][w], w))[:topics.TOP_N]
    for r in tables["topic_distances"]:
        a, b = phi[r.topic_a], phi[r.topic_b]
        half = lambda p, q: sum(x * math.log(2 * x / (x + q[w])) for w, x in p.items() if x) / 2
        assert r.jsd == pytest.approx(half(a, b) + half(b, a), abs=1e-9)


def test_prevalence_weighs_valid_documents_by_their_length(tables):
    mixtures, length = defaultdict(dict), {}
    for r in tables["document_topics"]:
        mixtures[r.doc_id][r.topic], length[r.doc_id] = r.theta, r.n
    mass = Counter()
    for doc, theta in mixtures.items():
        if abs(sum(theta.values()) - 1) <= 1e-6:
            mass.update({k: x * length[doc] for k, x in theta.items()})
    total = sum(mass.values())
    assert {r.topic: (r.mass, r.share) for r in tables["prevalence"]} == {
        k: (pytest.approx(m), pytest.approx(m / total)) for k, m in mass.items()}
