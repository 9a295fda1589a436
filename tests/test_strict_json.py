"""Landed lines and messages must be one JSON value and nothing else; tracking has no size limit."""

from pyspark.sql import functions as F

from tidewire.functions import messages as M
from tidewire.streaming.sinks import batch_folder, write_batch

POST = '{"post_id": %s, "ts": "%s", "lang": "pt", "text": "Vale Serena tem chuva"}'
ISO = "2024-03-05T10:11:12Z"


def test_messages_with_trailing_text_do_not_decode(spark):
    values = ['"Vale Serena" tem chuva', '"Vale Serena\\n"', '{"number": "a"} b', '{"number": "a"}']
    rows = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    found = rows.select(M.decode_news("value"), M.decode_post("value")).collect()
    assert [tuple(r) for r in found] == [(None, None), ("Vale Serena", None), (None, None), (None, "a")]


def test_a_half_written_batch_is_replaced(spark, scratch):
    rows = spark.range(5).withColumn("topic", F.lit("a"))
    rows.write.partitionBy("topic").parquet(batch_folder(scratch, 3))
    (spark.sparkContext._jvm.java.io.File(batch_folder(scratch, 3) + "/_SUCCESS")).delete()
    write_batch(rows, scratch, 3, partition_by=["topic"])
    assert spark.read.parquet(batch_folder(scratch, 3)).count() == 5
