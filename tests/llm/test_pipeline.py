from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from tests.llm.test_near_duplicates import expected as groups_of
from tests.llm.test_repetition import expected as measures_of


def text(seed, words=120):
    return " ".join(prose(seed, words))


@pytest.fixture(scope="module")
def documents(spark, odd_documents):
    """Documents made up for the tests: two share an id but not their text, and one of these is a copy."""
    rows = [(20, text(20)), (21, text(20)), (21, text(21)), (22, text(20) + " and more"), (23, text(23)), (23, text(23)),
            (24, "again and " * 60), (25, text(25)), (None, text(25)), (26, "short")]
    own = [c for c in odd_documents.columns if c not in ("doc_id", "text")]
    more = odd_documents.sparkSession.createDataFrame(rows, "doc_id long, text string")
    more = more.select("doc_id", "text", *(F.lit("1").cast(odd_documents.schema[c].dataType).alias(c) for c in own))
    return odd_documents.union(more).withColumns({c: F.lit("own") for c in ("domain", "mix_epoch", "rows", "stays", "epoch_0")})


def rows(df):
    return Counter((r.doc_id, r.text) for r in df.select("doc_id", "text").collect())


def test_quality_drops_only_documents_that_fail(spark, documents):
    kept = corpus_pipeline.quality(spark, documents, "")
    assert kept.schema == documents.schema
    assert rows(kept) == Counter({r: n for r, n in rows(documents).items() if not measures_of(r[1])[-1]})


def test_one_document_of_each_group_stays(spark, documents):
    kept = corpus_pipeline.deduplicate(spark, documents, "")
    assert kept.columns == documents.columns
    distinct = sorted(rows(documents), key=repr)
    group = {distinct[i]: g for i, (_, g, _) in groups_of([(i, t) for i, (_, t) in enumerate(distinct)], 80).items()}
    found = rows(kept)
    assert set(found.values()) == {1}
    assert Counter(group[r] for r in found) == dict.fromkeys(group.values(), 1)
    assert (21, text(21)) in found


def test_the_mixture_leaves_columns_alone(spark, documents):
    mixed = corpus_pipeline.mix(spark, documents, "")
    assert mixed.schema.names == documents.schema.names
    assert mixed.select("domain", "mix_epoch", "epoch_0").distinct().collect() == [("own", "own", "own")]
    own = rows(documents)
    assert all(n <= 2 * own[r] for r, n in rows(mixed).items())


def test_all_stages_run_one_after_another(spark, documents, scratch):
    documents.write.parquet(scratch + "/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in packed}
    assert 24 not in ids and 26 not in ids and {5, 6, 23} <= ids and len(ids & {20, 22}) <= 1
    assert all(r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length for r in packed)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near duplicates", "source mixture", "packing"]


def test_an_empty_table_gives_no_rows(spark, documents, scratch):
    documents.limit(0).write.parquet(scratch + "/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
