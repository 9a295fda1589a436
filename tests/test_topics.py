"""Topic tables on a small fixed model with hand-computed values, and LDA laws."""

import math

import pytest
from pyspark.sql import functions as F

from tidewire.operators import documents as D
from tidewire.operators import topics as TM
from tidewire.sources.models import stored_topic_model


@pytest.fixture()
def fixed(spark):
    # a made-up two-topic model over the terms x, y, z
    phi = spark.createDataFrame(
        [(0, 0, "x", 0.6), (0, 1, "y", 0.3), (0, 2, "z", 0.1),
         (1, 0, "x", 0.1), (1, 1, "y", 0.2), (1, 2, "z", 0.7)], "topic int, term_id int, term string, phi double")
    mixtures = spark.createDataFrame([(0, [0.9, 0.1]), (1, [0.2, 0.8])], "doc_id long, mixture array<double>")
    lengths = spark.createDataFrame([(0, 10), (1, 30)], "doc_id long, n long")
    prev = TM.topic_prevalence(TM.filter_valid_docs(TM.attach_doc_lengths(mixtures, lengths)))
    return phi, prev


def test_prevalence(fixed):
    _, prev = fixed
    rows = {r["topic"]: (r["mass"], r["share"]) for r in prev.collect()}
    assert rows[0] == pytest.approx((15, 0.375)) and rows[1] == pytest.approx((25, 0.625))


def test_shares_saliency_relevance_distance(fixed):
    phi, prev = fixed
    shares = TM.term_topic_shares(phi, prev)
    pw = {r["term"]: r["p_w"] for r in shares.where("topic = 0").collect()}
    assert [pw[t] for t in "xyz"] == pytest.approx([0.2875, 0.2375, 0.475])
    ts = {r["term"]: r["term_share"] for r in shares.where("topic = 0").collect()}
    assert [ts[t] for t in "xyz"] == pytest.approx([0.782609, 0.473684, 0.078947], abs=1e-6)
    sal = {r["term"]: r["saliency"] for r in TM.salient_terms(shares, prev, 3).collect()}
    assert [sal[t] for t in "xyz"] == pytest.approx([0.099531, 0.004800, 0.111217], abs=1e-6)
    rel = TM.relevant_terms(phi, shares, 0.6, 3).where("topic = 0").orderBy("rank").collect()
    assert [r["relevance"] for r in rel] == pytest.approx([-0.012213, -0.628938, -2.004809], abs=1e-6)
    jsd = TM.topic_distances(phi).first()
    assert (jsd["topic_a"], jsd["topic_b"]) == (0, 1) and jsd["jsd"] == pytest.approx(0.230645, abs=1e-6)


def test_distances_of_many_topics(spark):
    # made-up topics that each put all their weight on one of three terms
    phi = spark.range(200).selectExpr("int(id) AS topic", "explode(sequence(0, 2)) AS term_id").selectExpr(
        "topic", "term_id", "double(int(topic % 3 = term_id)) AS phi")
    rows = TM.topic_distances(phi).collect()
    assert len(rows) == 200 * 199 // 2
    assert all(r["jsd"] == pytest.approx(0 if (r["topic_a"] - r["topic_b"]) % 3 == 0 else math.log(2)) for r in rows)


def test_valid_documents(spark):
    # made-up mixtures: two valid, three invalid
    rows = [(0, [0.5, 0.5]), (1, [0.0, 0.0]), (2, [0.5, 0.4]), (3, [float("nan"), 1.0]), (4, [0.5, 0.5000000001])]
    mixtures = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, mixture array<double>, n long")
    valid = TM.filter_valid_docs(mixtures)
    assert sorted(r["doc_id"] for r in valid.collect()) == [0, 4]
    assert TM.topic_prevalence(valid.where("n > 1")).count() == 0


def test_a_stored_model_is_fitted_once(spark, scratch):
    docs = spark.createDataFrame([(i, ["chuva", "voto"][i % 2:] * 3) for i in range(20)], "doc_id long, words array<string>")
    fits = []

    def fit():
        fits.append(1)
        return TM.fit_lda(TM.count_features(docs, ["chuva", "voto"]), k=2, max_iter=2)

    first, again = (stored_topic_model(spark, scratch + "/models", fit) for _ in range(2))
    assert len(fits) == 1
    assert first.topicsMatrix() == again.topicsMatrix()


def test_format_weights_rounds_half_even_on_binary_value(spark):
    top = spark.createDataFrame([(0, 1, 0, 0.03125), (0, 2, 1, 0.00015), (0, 3, 2, 0.12345)],
                                "topic int, rank int, term_id int, weight double")
    assert TM.format_weights(top).first()["weights"] == ["0.0312", "0.0001", "0.1235"]


def test_vocabulary_bounds_and_idf(spark):
    docs = spark.createDataFrame([(0, "a b c d".split()), (1, "a b c".split()), (2, "a b".split()), (3, ["a"])],
                                 "doc_id long, words array<string>")
    vocab = D.build_vocabulary(docs, min_df=0.0, max_df=0.75)
    assert [r["term"] for r in vocab.orderBy("term_id").collect()] == ["b", "c", "d"]
    idf = {r["term"]: r["idf"] for r in D.idf_weights(vocab, 4).collect()}
    assert [idf[t] for t in "bcd"] == pytest.approx([0.223144, 0.510826, 0.916291], abs=1e-6)


def test_split_is_reproducible_and_near_target(spark):
    docs = spark.range(20000).withColumnRenamed("id", "doc_id")
    a = D.split_train_test(docs).repartition(7)
    b = D.split_train_test(docs.repartition(3))
    assert a.exceptAll(b).count() == 0
    n = docs.count()
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.8) <= max(0.02, 3 * math.sqrt(0.16 / n))


def test_lda_laws_and_planted_topics(spark):
    # made-up corpus with two planted themes
    theme_a = ["chuva", "enchente", "barragem", "alerta"]
    theme_b = ["eleicao", "voto", "camara", "debate"]
    rows = [(i, [theme_a[(i + j) % 4] for j in range(6)] if i % 2 else [theme_b[(i + j) % 4] for j in range(6)])
            for i in range(200)] + [(200, [])]
    docs = spark.createDataFrame(rows, "doc_id long, words array<string>")
    vocab = D.build_vocabulary(docs, 0.0, 1000)  # bounds of 1 or more are document counts
    feats = TM.count_features(docs, TM.vocabulary_list(vocab))
    model = TM.fit_lda(feats, k=2, max_iter=30, seed=1)
    phi = TM.model_topic_terms(model, vocab)
    sums = [r["s"] for r in phi.groupBy("topic").agg(F.sum("phi").alias("s")).collect()]
    assert sums == pytest.approx([1.0, 1.0], abs=1e-6)
    theta = TM.spread_mixtures(TM.document_mixtures(model, feats))
    per_doc = {r["doc_id"]: r["s"] for r in theta.groupBy("doc_id").agg(F.sum("theta").alias("s")).collect()}
    assert per_doc[200] == 0.0
    assert all(abs(v - 1) < 1e-6 for d, v in per_doc.items() if d != 200)
    assert TM.topic_distances(phi).first()["jsd"] > 0.05
    assert math.isfinite(model.logPerplexity(feats)) and model.logPerplexity(feats) > 0
