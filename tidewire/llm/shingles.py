"""Word n-gram hashing over whole batches of texts, vectorised with numpy.

A batch of texts becomes one byte buffer.  Prefix sums of ``code[byte] * P**position`` (mod 2^64)
give the hash of any span as a difference of two entries times ``P**-start``; ``P`` is odd, so the
inverse exists.  The same trick one level up turns word hashes into hashes of word windows.  The
cost is a fixed number of passes over the bytes, whatever the lengths of words and texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text that are hashed together; a longer text forms a batch of its own.
BATCH_BYTES = 250_000

SPACES = b" \t\n\v\f\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_P = 0x9E3779B97F4A7C15
_Q = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """``base**i`` and its inverse mod 2^64, grown on demand."""

    def __init__(self, base: int):
        self._base, self._inverse = base, pow(base, -1, 2**64)
        self._up = self._down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self._up):
            size = max(n, BATCH_BYTES // 8)
            self._up, self._down = (
                np.cumprod(np.insert(np.full(size - 1, base, np.uint64), 0, 1))
                for base in (self._base, self._inverse))
        return self._up[:n], self._down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_P), _Powers(_Q)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Position-independent hash of ``codes[start:end]`` for every span."""
    up, down = powers.get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_spans(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``buffer[start:end]`` for every span of a byte buffer."""
    return span_hashes(_CODES[buffer], starts, ends, _BYTE_POWERS)


def window_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``words[start:end]`` for every window of a sequence of word hashes."""
    return span_hashes(words, starts, ends, _WORD_POWERS)


def word_spans(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without ASCII white space."""
    edge = np.flatnonzero(np.diff(_IS_SPACE[buffer], prepend=True, append=True))
    return edge[::2], edge[1::2]


def batches(texts: Sequence[str | None], limit: int = BATCH_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, at most ``limit`` bytes at once unless one alone is longer."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A-Z are lower-cased.  A text with fewer words has one shingle, its whole word sequence; a null
    text, or one without words, has none.
    """
    for _, group in batches(texts):
        joined = b"\n".join(group).translate(_LOWER)
        buffer = np.frombuffer(joined, np.uint8)
        starts, ends = word_spans(buffer)
        words = byte_spans(buffer, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        offsets = np.cumsum([0] + [len(x) + 1 for x in group])
        bounds = np.searchsorted(starts, offsets)
        at = np.arange(len(words))
        # Windows that run over a text's end are computed too and skipped below.
        windows = window_hashes(words, at, np.minimum(at + width, len(words))) if len(words) else words
        for i in range(len(group)):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= width:
                yield np.unique(windows[a:b - width + 1])
            elif b > a:
                yield window_hashes(words[a:b], np.array([0]), np.array([b - a]))
            else:
                yield np.zeros(0, np.uint64)
