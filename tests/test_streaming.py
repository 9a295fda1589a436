"""Streams give the batch answer, survive restarts from their checkpoint and write once."""

import datetime as dt
import os

from tidewire import schemas as S
from tidewire.sources.tables import stream_parquet
from tidewire.streaming import counts as SC
from tidewire.streaming import sinks

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _land(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))


def _lines_stream(spark, folder):
    return spark.readStream.schema(S.RELAY_LINE).option("maxFilesPerTrigger", 1) \
        .parquet(os.path.join(folder, "*"))


def test_running_totals_survive_restarts(spark, scratch):
    src, out = scratch + "/src", scratch + "/out"
    # made-up relay lines, one landing per restart
    batches = [["#a x #b"], ["#a c#"], ["x"]]
    expected = [{"#a": 1, "#b": 1, "x": 1}, {"#a": 2, "#b": 1, "c#": 1, "x": 1},
                {"#a": 2, "#b": 1, "c#": 1, "x": 2}]
    for i, (lines, want) in enumerate(zip(batches, expected)):
        _land(spark, src, i, [(i, T0, v) for v in lines], S.RELAY_LINE)
        counts = SC.running_token_counts(_lines_stream(spark, src))
        sinks.run_stream(counts, out + "/cp", mode="complete", foreach_batch=sinks.BatchFolderSink(out + "/snap"))
        got = {r["token"]: r["n"] for r in sinks.last_batch(spark, out + "/snap", ["token"]).collect()}
        assert got == want


def _records(i, rows):
    return [("posts_en", 0, i * 10 + j, None, f'{{"number": "{t}"}}'.encode(), T0 + dt.timedelta(seconds=s))
            for j, (s, t) in enumerate(rows)]


def test_windowed_counts_cover_late_records_and_restarts(spark, scratch):
    src, out = scratch + "/src", scratch + "/out"
    files = [[(0, "a b a"), (14, "#x b")], [(15, "a #x c#")], [(120, "b")], [(135, "b")], [(1, "late")]]
    for i, rows in enumerate(files):
        _land(spark, src, i, _records(i, rows), S.TOPIC_RECORD)
        recs = spark.readStream.schema(S.TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        from tidewire.functions import messages as M
        texts = recs.select("topic", "timestamp", M.decode_post("value").alias("text"))
        sinks.run_stream(SC.windowed_word_counts(texts), out + "/cp", mode="update",
                         foreach_batch=sinks.BatchFolderSink(out + "/changes"))
    final = sinks.latest_by_key(spark, out + "/changes", ["topic", "window_start", "word"])
    got = {(int(r["window_start"].timestamp() - T0.timestamp()), r["word"]): r["n"] for r in final.collect()}
    assert got == {(0, "a"): 2, (0, "b"): 2, (0, "#x"): 1, (0, "late"): 1, (15, "a"): 1, (15, "#x"): 1,
                   (15, "c#"): 1, (120, "b"): 1, (135, "b"): 1}


def test_event_time_counts_drop_late_posts(spark, scratch):
    src, out = scratch + "/src", scratch + "/out"
    files = [[(0, "a b a"), (14, "x b")], [(15, "a x")], [(120, "b")], [(135, "b")], [(1, "late")]]
    pid = 0
    for i, rows in enumerate(files):
        data = []
        for s, t in rows:
            pid += 1
            ts = T0 + dt.timedelta(seconds=s)
            data.append((pid, ts, ts, "u", "en", None, None, t))
        _land(spark, src, i, data, S.POST)
    posts = spark.readStream.schema(S.POST).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    sinks.run_stream(SC.event_time_word_counts(posts), out + "/cp", mode="append", path=out + "/counts")
    got = {(int(r["window_start"].timestamp() - T0.timestamp()), r["word"]): r["n"]
           for r in spark.read.parquet(out + "/counts").collect()}
    assert got == {(0, "a"): 2, (0, "b"): 2, (0, "x"): 1, (15, "a"): 1, (15, "x"): 1}


def test_stream_dedupe_equals_batch_across_restarts(spark, scratch):
    src, out = scratch + "/src", scratch + "/out"
    post = lambda i: (i, T0, T0 + dt.timedelta(seconds=i), "u", "en", None, None, f"t{i}")
    landings = [[post(1), post(2)], [post(2), post(3)], [post(1), post(3), post(4)]]
    for i, rows in enumerate(landings):
        _land(spark, src, i, rows, S.POST)
        s = spark.readStream.schema(S.POST).parquet(src + "/*")
        sinks.run_stream(SC.dedupe_stream(s), out + "/cp", path=out + "/posts")
    ids = sorted(r["post_id"] for r in spark.read.parquet(out + "/posts").collect())
    assert ids == [1, 2, 3, 4]


def test_batch_written_once(spark, scratch):
    df = spark.range(5)
    sinks.write_batch(df, scratch + "/t", 0)
    sinks.write_batch(df, scratch + "/t", 0)
    sinks.write_batch(df, scratch + "/t", 1)
    assert sinks.read_batches(spark, scratch + "/t").count() == 10
    assert sinks.last_batch(spark, scratch + "/t").count() == 5


def test_single_file_table_streams(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "relay_lines.parquet")
    s = stream_parquet(spark, path)
    assert s.isStreaming and set(s.columns) == {"seq", "arrived_at", "value"}


def test_jobs_go_on_in_their_work_folder(spark, scratch):
    from tidewire.plans import streams
    # made-up relay lines that land between two runs of the job
    for i, (line, want) in enumerate([("a b a", {"a": 2, "b": 1}), ("b c", {"a": 2, "b": 2, "c": 1})]):
        spark.createDataFrame([(i, T0, line)], S.RELAY_LINE).coalesce(1).write.mode("append").parquet(
            scratch + "/relay_lines.parquet")
        totals = streams.running_token_counts(spark, scratch, scratch + "/work")
        assert {r["token"]: r["n"] for r in totals.collect()} == want
