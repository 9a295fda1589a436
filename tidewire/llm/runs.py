"""Stretches of text in which a few words repeat over and over.

A run is a stretch of consecutive words that equal those ``period`` places on, as long as it can be,
with four periods or more.  Inside a run, every window of at least one period holds the same
smallest hash at the same places of each repetition.  So per scale K, a power of two:

1. K consecutive words have one hash, and positions whose hash is the smallest of some K neighbours
   are minimizers.  Few positions are: about two in K.
2. Two minimizers with equal hashes, one right after the other and K/2 to K words apart, seed a run
   with that distance as period.  Every run with a period of that size has such a pair.
3. A seed grows in both directions for as long as words agree with those one period on.

Periods too short for that are found by comparing all words with those 1 to 8 places on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import parts
from tidewire.llm.shingles import batches, byte_spans, mix, window_hashes, word_spans

#: Fewest words of a run, and fewest periods.
FEWEST_WORDS, FEWEST_PERIODS = 6, 4
#: Longest period that is found by direct comparison, a power of two.
SHORT_PERIOD = 8

_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from two passes over blocks of that width."""
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    to_here = np.minimum.accumulate(rows, axis=1).ravel()
    from_here = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:len(values) - width + 1], to_here[width - 1:len(values)])


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the smallest of some ``width`` consecutive ones; of equal ones, all."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    edge = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    largest_least = ~_least_of(np.concatenate([edge, ~_least_of(values, width), edge]), width)
    return np.flatnonzero(values == largest_least)


def seeds(words: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods, over half of ``scale`` up to all of it, at which runs may be."""
    first = np.arange(len(words) - scale + 1)
    hashes = window_hashes(words, first, first + scale)
    at = minimizers(hashes, scale)
    at = at[np.argsort(hashes[at], kind="stable")]
    period = np.diff(at)
    near = (hashes[at[1:]] == hashes[at[:-1]]) & (2 * period > scale) & (period <= scale)
    return at[:-1][near], period[near]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements agree before the first that don't, read in growing steps."""
    done, step, size = 0, 64, min(len(a), len(b))
    while done < size:
        differ = np.flatnonzero(a[done:min(done + step, size)] != b[done:min(done + step, size)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return size


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in a sequence of word hashes, in that order.

    No run is longer than ``longest`` words.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT_PERIOD, longest // FEWEST_PERIODS) + 1):
        ends = np.append(np.flatnonzero(words[:-period] != words[period:]), len(words) - period)
        starts = np.append(0, ends[:-1] + 1)
        long = ends - starts + period >= max(FEWEST_WORDS, FEWEST_PERIODS * period)
        for run in zip(starts[long].tolist(), (ends[long] + period).tolist(), strict=True):
            # A run also repeats at multiples of its period, which come later.
            found.setdefault(run, period)
    scale = 2 * SHORT_PERIOD
    while FEWEST_PERIODS * scale < 2 * longest:
        done: dict[int, int] = {}
        for at, period in sorted(zip(*(x.tolist() for x in seeds(words, scale)), strict=True)):
            if at >= done.get(period, 0):
                end = at + period + _agreeing(words[at:], words[at + period:])
                start = at - _agreeing(words[:at][::-1], words[:at + period][::-1])
                done[period] = end - period
                if end - start >= FEWEST_PERIODS * period:
                    found[start, end] = min(period, found.get((start, end), period))
        scale *= 2
    return np.array(sorted((a, b - a, p) for (a, b), p in found.items()), np.int64).reshape(-1, 3)


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The text's words, each run cut to its first period, with single spaces between them."""
    words = text.split()
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def runs_of_texts(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """For each text its number of words, its runs and the text without their repetitions."""
    for _, group in batches(texts):
        buffer = np.frombuffer(b"\n".join(group), np.uint8)
        starts, ends = word_spans(buffer)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in group]))
        words = byte_spans(buffer, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        # Between texts stands a word of its own, which no run can cross.
        ends_of_texts = mix(np.arange(1, len(group) + 1, dtype=np.uint64))
        words = np.insert(words, bounds[1:], ends_of_texts)
        first = bounds + np.arange(len(bounds))
        found = find_runs(words, int(np.diff(bounds).max()))
        of_text = np.searchsorted(found[:, 0], first)
        for i, text in enumerate(group):
            runs = found[of_text[i]:of_text[i + 1]] - [first[i], 0, 0]
            yield int(bounds[i + 1] - bounds[i]), runs, _collapsed(text, runs)


def _run_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(rows):
        if batch.num_rows:
            sizes, runs, texts = zip(*runs_of_texts(batch.column(1).to_pylist()), strict=True)
            values = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(runs).T], fields=list(_RUNS.value_type))
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, values),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every run of every text, and the text without its repetitions.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and each row gives one row:
    ``doc_id, n_words, runs, collapsed``.  Words are stretches without ASCII white space, numbered
    from 0.  ``runs`` holds ``start``, ``length`` and the smallest ``period`` of each run, by start
    and then period.  ``collapsed`` joins by single spaces all words but those that some run holds
    after its first period.  A null, empty or blank text has no words, no runs and an empty result.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _run_rows, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
