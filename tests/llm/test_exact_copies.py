import hashlib

import pytest

from tidewire.llm.exact_copies import add_new, copies, digests, mark_copies, open_index

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(found, key=repr)


def check(docs, path, arrivals=2):
    made = mark_copies(docs, path, arrivals)
    assert made.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in made.collect()), key=repr) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_documents_match_plain_python(sf_documents, scratch):
    check(sf_documents, scratch + "/index")


@pytest.mark.parametrize("arrivals", [1, 3])
def test_odd_rows(odd_documents, scratch, arrivals):
    check(odd_documents, scratch + "/index", arrivals)
    check(odd_documents.limit(0), scratch + "/other")


def test_common_texts(spark, scratch):
    rows = [(i, "Same" if i % 3 else f"text {i % 100}") for i in range(5_000)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/index")


def test_later_batches_keep_what_the_index_has(spark, scratch):
    batch = lambda *rows: digests(spark.createDataFrame(rows, "doc_id long, text string"))
    index = open_index(spark, scratch + "/index", buckets=4)
    first, second = batch((5, "a"), (7, "A"), (6, "b")), batch((9, "a"), (8, "c"), (10, "É"), (11, "é"))
    add_new(first, index)
    add_new(second, index)
    size = spark.table(index).count()
    add_new(second, index)
    assert (size, spark.table(index).count()) == (5, 5)
    kept = lambda found: sorted((r.doc_id, r.keep_id, r.kept) for r in copies(found, index).collect())
    assert kept(first) == [(5, 7, False), (6, 6, True), (7, 7, True)]
    assert kept(second) == [(8, 8, True), (9, 7, False), (10, 10, True), (11, 11, True)]


def test_another_session_finds_the_index_and_its_buckets(spark, scratch):
    path = scratch + "/index"
    add_new(digests(spark.createDataFrame([(1, "x")], "doc_id long, text string")), open_index(spark, path, buckets=3))
    # A table over files elsewhere leaves them where they are when it is dropped.
    spark.sql(f"DROP TABLE {open_index(spark, path)}")
    index = open_index(spark, path, buckets=99)
    assert spark.table(index).count() == 1
    assert "3" in [r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {index}").collect() if r.col_name == "Num Buckets"]


def test_the_index_is_not_shuffled(spark, scratch):
    index = open_index(spark, scratch + "/index", buckets=4)
    new = digests(spark.createDataFrame([(1, "x")], "doc_id long, text string"))
    add_new(new, index)
    joined = new.join(spark.table(index).hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
