"""Telling the language of a text from its words and their trigrams."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewire.llm.batches import parts
from tidewire.llm.storage import stored
from tidewire.operators.posts import post_routes

FEATURES = 1 << 18

#: Posts whose marks are computed together.
PART_POSTS = 2_048

_BLANK = 32


class LanguageModel(NamedTuple):
    """Naive Bayes over marks: log shares of the languages, and of each mark within a language."""

    languages: list[str]
    shares: np.ndarray
    marks: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)])


def _scrambled(block: np.ndarray) -> np.ndarray:
    block = block * np.uint32(0xCC9E2D51)
    return (block << 15 | block >> 17) * np.uint32(0x1B873593)


def murmur3(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """32-bit MurmurHash3 of the bytes ``data[start:end]`` for every span, as ``HashingTF`` hashes strings."""
    sizes, padded = ends - starts, np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    blocks = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    hashes, longer = np.full(len(starts), 42, np.uint32), np.arange(len(starts))
    for at in range(0, int(sizes.max(initial=0)) - 3, 4):
        longer = longer[sizes[longer] >= at + 4]
        mixed = hashes[longer] ^ _scrambled(blocks[starts[longer] + at])
        hashes[longer] = (mixed << 13 | mixed >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
    rest = sizes % 4
    hashes ^= _scrambled(blocks[ends - rest] & ((1 << 8 * rest) - 1).astype(np.uint32))
    hashes ^= sizes.astype(np.uint32)
    hashes = (hashes ^ hashes >> 16) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ hashes >> 13) * np.uint32(0xC2B2AE35)
    return hashes ^ hashes >> 16


def language_marks(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below ``FEATURES`` for the words of ``texts`` and the trigrams of each, and the text of each.

    Blanks around a word count in its trigrams.  Only letters count; a text without any has no
    marks, nor has a null.
    """
    texts = [t or "" for t in texts]
    codes = np.frombuffer("".join(t + " " for t in ["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text_of = np.repeat(np.arange(-1, len(texts)), [len(t) + 1 for t in ["", *texts]])
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(_BLANK))
    data = np.frombuffer(codes.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    edge, at = np.flatnonzero(np.diff(letter)) + 1, np.flatnonzero(letter)
    starts = np.concatenate([edge[::2], at - 1])
    ends = np.concatenate([edge[1::2], at + 2])
    marks = murmur3(data, offsets[starts], offsets[ends]) % FEATURES
    return marks.astype(np.int64), np.concatenate([text_of[edge[::2]], text_of[at]])


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, mark, n`` of a partition; the mark -1 counts the texts that have marks."""
    counts, texts = {}, Counter()
    for batch in parts(batches, PART_POSTS):
        marks, text_of = language_marks(batch.column("text").to_pylist())
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs[np.unique(text_of)]):
            own = (langs == lang)[text_of]
            counts[lang] = counts.get(lang, 0) + np.bincount(marks[own], minlength=FEATURES)
            texts[lang] += len(np.unique(text_of[own]))
    for lang, n in counts.items():
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(held) + 1), pa.string()), pa.array(np.append(held, -1)), pa.array(np.append(n[held], texts[lang]))],
            names=["lang", "mark", "n"])


def fit_languages(texts: DataFrame) -> LanguageModel | None:
    """A naive Bayes model of ``lang`` by the marks of lower-case ``text``; None without marks.

    Each partition counts its marks, so only sums are shuffled, and the model's size depends on the
    number of languages, not of texts.
    """
    sums = texts.select("lang", "text").mapInArrow(_count_marks, "lang string, mark long, n long").groupBy("lang", "mark").agg(
        F.sum("n").alias("n")).toPandas()
    totals = sums[sums["mark"] < 0].sort_values(["n", "lang"], ascending=[False, True])
    if totals.empty:
        return None
    languages, n_texts = totals["lang"].tolist(), totals["n"].to_numpy()
    counts = np.zeros((len(languages), FEATURES))
    seen = sums[sums["mark"] >= 0]
    counts[seen["lang"].map({lang: i for i, lang in enumerate(languages)}), seen["mark"]] = seen["n"]
    return LanguageModel(languages, np.log((n_texts + 1) / (n_texts.sum() + len(languages))),
                         np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + FEATURES)))


def _guesses(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, PART_POSTS):
            guess = np.full(batch.num_rows, None, object)
            if model:
                marks, text_of = language_marks(batch.column("text").to_pylist())
                scores = [share + np.bincount(text_of, weights[marks], batch.num_rows)
                          for share, weights in zip(model.shares, model.marks, strict=True)]
                marked = np.unique(text_of)
                guess[marked] = np.array(model.languages, object)[np.argmax(scores, axis=0)[marked]]
            yield batch.drop_columns(["text"]).append_column("guess", pa.array(guess, pa.string()))
    return run


def route_by_guess(posts: DataFrame, routes: DataFrame, held_out: int = 5) -> DataFrame:
    """``post_id, lang, guess, topic``: posts without a language are routed by a guessed one.

    ``posts`` has one row per post.  The model learns from those with a language, except every
    ``held_out``-th id, which is left for testing it.  Texts without letters get no guess.  Posts
    are stored first, as they are read for learning and for guessing.
    """
    known = F.col("lang").isNotNull() & (F.col("lang") != "und")
    posts = stored(posts.select("post_id", "lang", F.lower("text").alias("text")), "posts-to-guess")
    model = fit_languages(posts.where(known & (F.col("post_id") % held_out != 0)))
    guessed = posts.mapInArrow(_guesses(model), posts.drop("text").schema.add("guess", StringType()))
    by = post_routes(routes).withColumnRenamed("lang", "by")
    return guessed.withColumn("by", F.when(known, F.col("lang")).otherwise(F.col("guess"))).join(
        by, "by", "left").select("post_id", "lang", "guess", "topic")
