"""Text expressions on hand-made rows, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from tidewire.functions import messages as M
from tidewire.functions import text as T

# (input, cleaned) pairs for the post cleaner; the rows are made up for the test.
CLEAN_CASES = [
    ("RT @ana: Ação já! https://t.co/x", "@ana: Acao ja "),
    ("Água à vista", "Água a vista "),
    ("R$ 1.000,50 (+5%)", "reais 1000,50 5 "),
    ("R.$ R-$", "reais R$ "),
    ("R.T rt RT: HTTP ht-tp", "rt RT: HTTP "),
    ("#tag a  b", "tag a  b "),
    ("a\nb\tc\r", "a b\tc\r "),
    ('fim… "sim"...', "fim sim "),
    ("pingüim niño", "pingüim niño "),
    ("", " "),
    ("RT", ""),
    (None, None),
]


def _one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,cleaned", CLEAN_CASES)
def test_clean_text(spark, raw, cleaned):
    assert _one(spark, T.clean_text, raw) == cleaned


def test_fold_keeps_unlisted_letters(spark):
    assert _one(spark, T.fold_accents, "çÇÁàü ñ é") == "cCÁaü ñ é"


def test_strip_symbols_is_idempotent(spark):
    s = 'a…b.c?d!e{f}g%h*i(j)k+l-m=n/o#p"q @,:;\'$_ 1 “x”'
    once = _one(spark, T.strip_symbols, s)
    assert once == "abcdefghijklmnopq @,:;'$_ 1 “x”"
    assert _one(spark, T.strip_symbols, once) == once


def test_split_words_keeps_empty_pieces(spark):
    assert _one(spark, T.split_words, " a  b ") == ["", "a", "", "b", ""]
    assert _one(spark, T.split_words, "") == [""]


def test_hashtags_anywhere(spark):
    assert _one(spark, T.extract_hashtags, "#a c# x #a#b, #a") == ["#a", "c#", "#a#b,", "#a"]


@pytest.mark.parametrize("title,tokens", [
    ("Ações sobem 510% em 2019!", ["ações", "sobem"]),
    ("VOCÊ você", ["você"]),
    ("pingüim", ["ping"]),
    ("cívico-militares", ["cívico", "militares"]),
    ("depósito", ["depo", "sito"]),
    ("123 !!", []),
])
def test_headline_tokens(spark, title, tokens):
    assert _one(spark, lambda c: T.tokenize(T.normalize_headline(c)), title) == tokens


def test_track_tokens(spark):
    assert _one(spark, T.track_tokens, "Vale-Serena, #ValeSerena @Radar_1!") == \
        ["vale", "serena", "#valeserena", "@radar_1"]


def test_message_round_trip(spark):
    # made-up cleaned texts, including escapes and non-ASCII
    texts = ['ola mundo ', 'aspas " e \\ barra ', 'ação ', '']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    post = df.select(M.decode_post(F.encode(M.encode_post("t"), "UTF-8")).alias("d")).collect()
    news = df.select(M.decode_news(F.encode(M.encode_news("t"), "UTF-8")).alias("d")).collect()
    assert [r["d"] for r in post] == texts
    assert [r["d"] for r in news] == texts


def test_decode_rejects_wrong_shapes(spark):
    # made-up message payloads of the wrong shape
    bad = ['{"number": 5}', '{}', '"text"', 'not json', '']
    df = spark.createDataFrame([(b.encode(),) for b in bad] + [(None,)], "v binary")
    assert all(r["d"] is None for r in df.select(M.decode_post("v").alias("d")).collect())
    news = df.select(M.decode_news("v").alias("d")).collect()
    assert [r["d"] for r in news] == [None, None, "text", None, None, None]
