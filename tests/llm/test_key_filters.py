from tidewire.llm.key_filters import possible_matches


def test_all_matches_and_few_others_stay(spark):
    rows, keys = spark.range(100_000), spark.range(0, 100_000, 10)
    maybe = {r.id for r in possible_matches(rows, "id", keys).collect()}
    others = {r.id for r in possible_matches(rows, "id", keys, others=True).collect()}
    assert set(range(0, 100_000, 10)) <= maybe
    assert len(maybe) < 10_200
    assert others == set(range(100_000)) - maybe


def test_no_keys(spark):
    assert possible_matches(spark.range(5), "id", spark.range(0)).count() == 0
    assert possible_matches(spark.range(5), "id", spark.range(0), others=True).count() == 5
