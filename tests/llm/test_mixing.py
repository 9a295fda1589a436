import pytest
from pyspark.sql import functions as F

from tidewire.llm.mixing import _key, leaf_budgets, mix

SEP = "\x1f"


def budgets(spark, leaves, weights, target, epochs=1):
    rows = [(d, f"{d}{SEP}{s}", float(n)) for (d, s), n in leaves.items()]
    found = leaf_budgets(spark.createDataFrame(rows, "path_1 string, path_2 string, tokens double"), 2, weights, target, epochs)
    return {tuple(r.path_2.split(SEP)): r.budget for r in found.collect()}


def test_shortages_go_to_siblings_first(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "y"): 1000}
    assert budgets(spark, leaves, {}, 400) == pytest.approx({("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", "y"): 100})


def test_a_short_subtree_passes_its_rest_up(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000, ("b", "y"): 1000}
    found = budgets(spark, leaves, {("b", "x"): 3}, 430)
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 300, ("b", "y"): 100})


def test_epochs_raise_what_a_leaf_can_give_and_zero_leaves_it_out(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 1000}
    assert budgets(spark, leaves, {("b",): 0}, 10_000, 3) == pytest.approx({("a", "x"): 30, ("a", "y"): 60})


def corpus(spark, n=4000):
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("w "), F.repeat(F.lit("v "), (F.col("id") % 7).cast("int"))).alias("text"),
        F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"))


def test_leaves_meet_their_budgets_and_epochs_differ(spark):
    docs = corpus(spark)
    found = mix(docs, ["source"], {("big",): 0.5, ("small",): 0.5}, target_tokens=4000)
    words = F.size(F.split(F.trim("text"), " "))
    sums = {r.source: r.n for r in found.groupBy("source").agg(F.sum(words).alias("n")).collect()}
    assert all(2000 <= n < 2007 for n in sums.values())
    assert found.columns == [*docs.columns, "mix_epoch"]
    small = docs.where("source = 'small'").agg(F.sum(words)).first()[0]
    twice = mix(docs, ["source"], {("big",): 0}, target_tokens=1.5 * small, epochs=4).groupBy("mix_epoch").count().collect()
    assert {r.mix_epoch for r in twice} == {1, 2}
    assert max(r["count"] for r in twice) == 800


def test_the_choice_is_repeatable_and_seeded(spark):
    ids = lambda seed: {r.doc_id for r in mix(corpus(spark), ["source"], {}, 3000, seed=seed).collect()}
    assert ids(1) == ids(1) != ids(2)


def test_the_chosen_documents_match_plain_python(spark):
    docs, seed, weights = corpus(spark, 900), 5, {("big",): 3.0}
    identity = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", "source", F.size(F.split(F.trim("text"), " ")).alias("tokens"),
                       *(_key(identity, F.lit(e), seed).alias(f"key_{e}") for e in (1, 2, 3))).collect()
    for target in (700, 2500, 5000):
        wanted = []
        leaves = {("a", s): sum(r.tokens for r in rows if r.source == s) for s in ("big", "small")}
        given = budgets(spark, leaves, {("a", "big"): 3.0}, target, 3)
        for (_, source), budget in given.items():
            members = [r for r in rows if r.source == source]
            for epoch in (1, 2, 3):
                for r in sorted(members, key=lambda r: r[f"key_{epoch}"]):
                    if budget > 1e-6:
                        wanted.append((r.doc_id, epoch))
                        budget -= r.tokens
        found = mix(docs, ["source"], weights, target, epochs=3, seed=seed)
        assert sorted((r.doc_id, r.mix_epoch) for r in found.collect()) == sorted(wanted)


def test_columns_with_the_names_of_helpers_stay(spark):
    names = ["mix_leaf", "mix_whole", "mix_last", "identity", "document", "copies", "epoch", "budget", "mix_epoch"]
    docs = corpus(spark, 50).withColumns({c: F.lit("own") for c in names})
    found = mix(docs, ["source"], {})
    assert found.columns == docs.columns and {r.mix_epoch for r in found.collect()} == {1, 2}
    assert found.select(*names[:-1]).distinct().collect() == [("own",) * 8]
    assert mix(found, [F.upper("source")], {}, epoch_name="again").columns == [*docs.columns, "again"]


def test_odd_rows(odd_documents):
    found = mix(odd_documents, ["lang", "source"], {})
    assert {r.doc_id for r in found.where("text is not null and trim(text) != ''").collect()} >= {5, 6, 4, 7, 8}
    assert mix(odd_documents.limit(0), ["lang", "source"], {}).count() == 0
