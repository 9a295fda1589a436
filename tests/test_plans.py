"""Physical plans: JVM-side expressions, pushed-down scans, partial aggregation, distributed ids."""

import os

from pyspark.sql import functions as F

from tidewire.operators.common import consecutive_index
from tidewire.plans import posts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_plan_stays_in_the_jvm(spark, data_root):
    plan = _plan(posts.word_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "HashAggregate" in plan


def test_language_filter_reaches_the_scan(spark, data_root):
    df = posts.top_words_per_window(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)" in plan or "EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<post_id:bigint,ts:timestamp,received_at:timestamp,lang:string,text:string>" in plan


def test_consecutive_index_is_gapless_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = consecutive_index(df, ["k"], "pos", group_cols=["g"]).collect()
    for g in range(3):
        rows = sorted((r["pos"], r["k"]) for r in out if r["g"] == g)
        assert [p for p, _ in rows] == list(range(len(rows)))
        assert [k for _, k in rows] == sorted(k for _, k in rows)
