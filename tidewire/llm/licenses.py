"""Licence notices found through a positional index of their rarest words.

Each notice is indexed under its two words with the highest inverse document frequency over all
documents.  Where a text has both at the distance that the notice gives them, the place is a
candidate, and it counts if the notice's key phrase stands there word by word.  Most texts hold no
such pair, so their words are looked at once.  The other words of the notice only add to the score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence notice: its words, and the phrase within it that must stand in the text."""

    label: str
    words: str
    key: str


#: Short phrases of which every place is counted.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that name a licence or open its text.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright cc0 1 0 universal", "cc0 1 0"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license"),
)


def text_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all other characters beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(words, lambda w: w != "")


def word_rarity(docs: DataFrame, words: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency, over all of ``docs``, of each of the given words."""
    wanted = F.array(*map(F.lit, words))
    found = docs.select(F.explode(F.array_intersect(text_words(F.col("text")), wanted)).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # one row per given word
    total = docs.count()
    return {w: math.log(1 + total / (1 + counts.get(w, 0))) for w in words}


def _places(notice: Notice, rarity: Mapping[str, float]) -> Column:
    """Starts, in ``words``, of the key phrase of a notice."""
    key = notice.key.split()
    rare = sorted(range(len(key)), key=lambda i: (-rarity[key[i]], i))[:2]

    def starts_by(i: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == key[i]), lambda h: h["at"] - i)

    starts = F.array_intersect(starts_by(rare[0]), starts_by(rare[-1]))
    phrase = F.array(*map(F.lit, key))
    return F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(key)) == phrase))


def _coverage(notice: Notice, places: Column, rarity: Mapping[str, float]) -> Column:
    """Largest share of a notice's rarity, from 0 to 1, that stands in place around its key phrase."""
    words = notice.words.split()
    lead = next(i for i in range(len(words)) if words[i:i + len(notice.key.split())] == notice.key.split())
    total = sum(rarity[w] for w in words)
    share = lambda w: F.lit(rarity[w] / total if total else 1 / len(words))

    def at(start: Column) -> Column:
        found = F.lit(0.0)
        for i, w in enumerate(words):
            found = found + F.when(F.get("words", start + (i - lead)) == w, share(w)).otherwise(0.0)
        return F.least(found, F.lit(1.0))

    return F.coalesce(F.array_max(F.transform(places, at)), F.lit(0.0))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and each row gives one row.
    ``n_words`` counts words; ``n_base`` all places of ``phrases``, with ``first_word`` and
    ``last_word`` their smallest and largest start (from 0, null without any) and ``base_labels``
    their labels.  ``labels`` adds those of ``notices``; both are sorted, distinct and joined by
    commas.  ``score`` is 1 for a phrase, and for a notice the share of its words that stand in
    place, weighted by rarity; 0 without any.  A null text is an empty one.
    """
    short = [Notice(label, phrase, phrase) for phrase, label in phrases.items()]
    every = [*short, *notices]
    vocabulary = sorted({w for n in every for w in n.words.split()})
    rarity = word_rarity(docs, vocabulary)
    rare = {w for n in every for w in sorted(n.key.split(), key=lambda w: -rarity[w])[:2]}
    posted = F.array(*map(F.lit, sorted(rare)))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_words(F.col("text")).alias("words"))
    rows = rows.withColumn("hits", F.when(F.arrays_overlap("words", posted), F.filter(
        F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda h: F.array_contains(posted, h["word"]))).otherwise(F.array().cast("array<struct<word:string,at:int>>")))
    rows = rows.withColumns({f"places_{i}": _places(n, rarity) for i, n in enumerate(every)})
    found = [F.size(f"places_{i}") > 0 for i in range(len(every))]
    labels = lambda n: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(found[i], F.lit(every[i].label)) for i in range(n)])))), ",")
    base = F.concat(*[F.col(f"places_{i}") for i in range(len(short))])
    scores = [F.when(found[i], F.lit(1.0)).otherwise(0.0) if i < len(short)
              else _coverage(n, F.col(f"places_{i}"), rarity) for i, n in enumerate(every)]
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels(len(short)).alias("base_labels"), labels(len(every)).alias("labels"), F.greatest(*scores).alias("score"))
