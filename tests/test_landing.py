"""Validation of landed post lines: every line lands in exactly one output."""

from pyspark.sql import functions as F

from tidewire import schemas as S
from tidewire.operators.fields import field_types
from tidewire.sources.files import read_json, write_json
from tidewire.sources.tables import read_table

# made-up landed lines, one per case
LINES = [
    ('{"post_id": 1, "ts": "2024-03-05T10:11:12Z", "text": "ok", "lang": "pt"}', None),
    ('{"post_id": 2, "ts": "Tue Mar 05 10:11:12 +0000 2024", "text": "", "extra": {"a": [1]}}', None),
    ('{"post_id": 3, "ts": "2024-03-05T10:11:12Z", "text": "a\\u00e7\\u00e3o"}', None),
    ('', "malformed"),
    ('[1, 2]', "malformed"),
    ('{"post_id": 4, "ts": "2024-03-05T10:1', "malformed"),
    ('{"post_id": "5", "ts": "2024-03-05T10:11:12Z", "text": "x"}', "malformed"),
    ('{"ts": "2024-03-05T10:11:12Z", "text": "x"}', "malformed"),
    ('{"post_id": 6, "ts": "2024-03-05 10:11:12", "text": "x"}', "bad_ts"),
    ('{"post_id": 7, "text": "x"}', "bad_ts"),
    ('{"post_id": 8, "ts": "2024-03-05T10:11:12Z"}', "null_text"),
    ('{"post_id": 9, "ts": "2024-03-05T10:11:12Z", "text": null}', "null_text"),
]


def test_json_with_differing_fields_is_read_without_loss(spark, scratch):
    # Made-up lines: fields that come and go, types that clash, odd names, and lines that aren't objects.
    lines = ['{"id": 1, "a": {"b": "x", "c d": [1, 2]}, "m": 1, "z": null}', '{"id": 2, "a": {"e": true}, "m": "one", "VOID": 3}',
             '{"id": 3, "m": [2.5], "a": {"c d": [0.5]}, "OBJECT<": "o"}', '{"id": 4', '[5]', '', '{"id": 6} {"id": 7}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(scratch + "/lines")
    got = read_json(spark, scratch + "/lines")
    types = {f.name: f.dataType.simpleString() for f in got.schema}
    assert types == {"OBJECT<": "string", "VOID": "bigint", "a": "struct<b:string,c d:array<decimal(21,1)>,e:boolean>", "id": "bigint",
                     "m": "variant", "z": "string", "_rest": "string"}
    rows = {r.id: r for r in got.withColumn("m", F.to_json("m")).collect() if r.id}
    assert {i: r.m for i, r in rows.items()} == {1: "1", 2: '"one"', 3: "[2.5]"}
    assert [float(x) for x in rows[1].a["c d"]] == [1, 2] and rows[2].a["e"] and rows[3]["OBJECT<"] == "o"
    assert sorted(r["_rest"] for r in got.where("id is null").collect()) == sorted(lines[3:])


def test_news_responses_read_alike_with_and_without_a_schema(spark, data_root, scratch):
    polls = read_table(spark, f"{data_root}/sf0.01", "news_polls")
    write_json(polls, scratch + "/news")
    given, inferred = read_json(spark, scratch + "/news", S.NEWS_POLL), read_json(spark, scratch + "/news")
    assert inferred.where("_rest is not null").count() == 0 and given.count() == inferred.count()
    fields = [f.name for f in S.ARTICLE.fields]
    flat = lambda df: df.select("poll_id", F.inline("articles")).select("poll_id", *fields).withColumn("source", F.struct("source.id", "source.name"))
    assert flat(given).exceptAll(flat(inferred)).count() == 0
    assert given.select("poll_id", "totalResults").exceptAll(inferred.select("poll_id", "totalResults")).count() == 0


def test_field_types_of_odd_documents(spark):
    docs = ['{"a": [1, "x", null, {"b": []}], "n": 1e999, "A": {}}', '{"a": [true, false], "n": ' + "9" * 5000 + "}", "{}"]
    got = {(r.path, r.json_type): (r.n_docs, r.n_values) for r in field_types(spark.createDataFrame([(d,) for d in docs], "t string")).collect()}
    assert got == {("a", "array"): (2, 2), ("a[]", "number"): (1, 1), ("a[]", "string"): (1, 1), ("a[]", "object"): (1, 1),
                   ("a[]", "boolean"): (1, 2), ("a[].b", "array"): (1, 1), ("n", "number"): (2, 2), ("A", "object"): (1, 1)}
