"""Guessed languages: accuracy on posts that the model hasn't seen, and texts that tell nothing."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tidewire.operators.languages import language_marks, route_by_guess
from tidewire.plans.posts import detect_post_language
from tidewire.sources.tables import read_table


def test_unseen_posts_are_told_apart(spark, sf):
    got = detect_post_language(spark, sf).cache()
    assert got.count() == read_table(spark, sf, "feed_posts").select("post_id").distinct().count()
    unseen = got.where("post_id % 5 = 0 AND lang != 'und' AND guess IS NOT NULL")
    assert unseen.count() > 100
    assert unseen.agg(F.avg((F.col("guess") == F.col("lang")).cast("int"))).first()[0] >= 0.95


def test_texts_that_tell_nothing(spark):
    # made-up posts: two languages, and texts that are null, empty or without letters
    rows = [(i, "pt" if i % 2 else "en", "a chuva e o rio" if i % 2 else "the rain and the river") for i in range(1, 20)]
    rows += [(100, None, "chuva no rio"), (101, "und", "The River!"), (102, None, None), (103, None, ""), (104, "und", "123 #"),
             (105, "es", None), (106, "pt", "the river")]
    posts = spark.createDataFrame(rows, "post_id long, lang string, text string")
    routes = spark.createDataFrame([("pt", "post", "posts_pt"), ("en", "news", "news_en")], "lang string, kind string, topic string")
    got = {r.post_id: (r.guess, r.topic) for r in route_by_guess(posts, routes).collect()}
    assert {i: got[i] for i in range(100, 107)} == {
        100: ("pt", "posts_pt"), 101: ("en", None), 102: (None, None), 103: (None, None), 104: (None, None),
        105: (None, None), 106: ("en", "posts_pt")}
    unlabelled = route_by_guess(posts.where("post_id IN (100, 101)"), routes).collect()
    assert [(r.guess, r.topic) for r in unlabelled] == [(None, None)] * 2


def test_posts_are_prepared_once(spark):
    # made-up posts, counted whenever their text is computed
    computed = spark.sparkContext.accumulator(0)

    def text(i):
        computed.add(1)
        return "a chuva e o rio" if i % 2 else "the rain and the river"

    posts = spark.range(200).select(F.col("id").alias("post_id"), F.when(F.col("id") % 2 == 1, "pt").otherwise("en").alias("lang"),
                                    F.udf(text, "string")("id").alias("text"))
    routes = spark.createDataFrame([("pt", "post", "posts_pt")], "lang string, kind string, topic string")
    assert all(r.guess == r.lang for r in route_by_guess(posts, routes).collect())
    assert computed.value == 200


def test_marks_do_not_depend_on_neighbours():
    texts = ["o rio", None, "", "12 #", "água-viva a", "o rio"]
    marks, text_of = language_marks(texts)
    assert [int((text_of == i).sum()) for i in range(6)] == [6, 0, 0, 0, 12, 6]
    for i, t in enumerate(texts):
        assert marks[text_of == i].tolist() == language_marks([t])[0].tolist()


def test_marks_are_numbered_like_hashed_terms(spark):
    terms = ["água", "viva", "a", " ág", "águ", "gua", "ua ", " vi", "viv", "iva", "va ", " a "]
    hashed = HashingTF(numFeatures=1 << 18)
    assert language_marks(["água-viva a"])[0].tolist() == [hashed.indexOf(t) for t in terms]
