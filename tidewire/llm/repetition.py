"""Quality rules: how much of a text repeats itself, and how much of it is symbols.

All measures come from vectorised numpy passes over batches of texts.  Rolling hashes give each
word window a number; windows that repeat an earlier one of their text mark their words, and the share
of characters inside marked words is compared with a limit for each window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewire.llm.batches import parts
from tidewire.llm.shingles import batches, byte_spans, mix, window_hashes, word_spans

#: Largest share of a text's characters inside word windows that repeat an earlier one.
REPEATED_WINDOWS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters inside lines that repeat an earlier line.
REPEATED_LINES = 0.20
#: Most symbols per word.
SYMBOLS_PER_WORD = 0.10
#: Fewest words, and the largest share (percent) of words in repeated 8-word windows.
FEWEST_WORDS, REPEATED_WORDS, REPEAT_WIDTH = 20, 30, 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ", ".join(f"{name} long" for name in _MEASURES) + ", base_failed boolean, kept boolean"


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Words inside windows of ``width`` words that begin at ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, n), -1)
    return np.cumsum(steps[:-1]) > 0


def measure(texts: Sequence[str | None]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of ``MEASURES`` for batches of consecutive texts."""
    for _, group in batches(texts):
        n = len(group)
        buffer = np.frombuffer(b"\n".join(group), np.uint8)
        offsets = np.cumsum([0] + [len(x) + 1 for x in group])
        starts, ends = word_spans(buffer)
        text_of = np.searchsorted(offsets, starts, "right") - 1
        salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
        total = lambda mask, weight=None: np.bincount(
            text_of[mask], None if weight is None else weight[mask], n).astype(np.int64)
        counted = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.minimum(offsets, len(buffer))])

        characters = np.concatenate([[0], np.cumsum(_STARTS_CHARACTER[buffer])])
        chars = characters[ends] - characters[starts]
        every = np.ones(len(starts), bool)
        n_words, word_chars = total(every), total(every, chars)
        n_symbols = counted(_SYMBOL[buffer])

        breaks = np.flatnonzero(buffer == 10)
        line_starts, line_ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(buffer)]])
        first_word = np.searchsorted(starts, line_starts)
        spoken = first_word < np.searchsorted(starts, line_ends)
        line_starts, line_ends, first_word = line_starts[spoken], line_ends[spoken], first_word[spoken]
        line_text = text_of[first_word]
        _, copied = _repeats(byte_spans(buffer, line_starts, line_ends) ^ salt[line_text])
        n_dup_lines = np.bincount(line_text[copied], minlength=n)
        sums = np.concatenate([[0], np.cumsum(chars)])
        line_chars = sums[np.searchsorted(starts, line_ends)] - sums[first_word]
        in_lines = np.bincount(line_text[copied], line_chars[copied], n)

        failed = (n_symbols > SYMBOLS_PER_WORD * n_words) | (in_lines > REPEATED_LINES * word_chars)
        words = byte_spans(buffer, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        at, n_repeat_words = np.arange(len(words)), np.zeros(n, np.int64)
        for width, limit in sorted(REPEATED_WINDOWS.items()):
            # A window can only repeat where the shorter one that it begins with does.
            at = at[at + width <= len(words)]
            at = at[text_of[at] == text_of[at + width - 1]]
            if not len(at):
                break
            twice, later = _repeats(window_hashes(words, at, at + width) ^ salt[text_of[at]])
            failed |= total(_covered(at[later], width, len(words)), chars) > limit * word_chars
            at = at[twice]
            if width == REPEAT_WIDTH:
                n_repeat_words = total(_covered(at, width, len(words)))

        base_failed = (n_words < FEWEST_WORDS) | (100 * n_repeat_words > REPEATED_WORDS * n_words)
        yield dict(zip(_MEASURES, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), strict=True)) | {
            "base_failed": base_failed, "kept": ~base_failed & ~failed}


def _measured(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(rows):
        for_text = list(measure(batch.column(1).to_pylist()))
        columns = {k: pa.array(np.concatenate([x[k] for x in for_text])) for k in for_text[0]}
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], names=["doc_id", *columns])


def _passing(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(rows):
        kept = np.concatenate([x["kept"] for x in measure(batch.column("text").to_pylist())])
        yield batch.filter(pa.array(kept))


def repetition_measures(docs: DataFrame) -> DataFrame:
    """Measure every text and judge it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and each row gives one row.
    Words are runs without ASCII white space, and all counts of characters are of code points.
    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` counts
    words inside 8-word windows found twice or more in the text.  A null, empty or blank text has
    no words, fails ``base_failed`` for being short and is not kept.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        _measured, f"doc_id long, {MEASURES}")


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, with all their columns, unshuffled."""
    return docs.mapInArrow(_passing, docs.schema)
