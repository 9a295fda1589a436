"""Token counts that follow edits without encoding whole texts again.

A text is cut after spaces into segments of a few hundred characters.  Its segment tree keeps the
token count of each segment in the leaves and sums above them.  An edit replaces characters in
some segments; these, and the next one if the space between them goes, are encoded again, and only
their leaves and the sums on the way to the root change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewire.llm.tokenizing import WordEncoder, encoder

#: Characters after which a segment ends at the next space.
SEGMENT_CHARS = 512


def segments(text: str, size: int = SEGMENT_CHARS) -> list[int]:
    """Ends of the segments of a text; each but the last ends just after a space."""
    ends, at = [], 0
    while at < len(text):
        space = text.find(" ", at + size - 1)
        at = len(text) if space < 0 else space + 1
        ends.append(at)
    return ends


class CountTree:
    """Token counts of a text's segments, summed pairwise up to the root.

    ``sums[1]`` is the whole text's count; the children of node ``i`` are ``2i`` and ``2i + 1``.
    """

    def __init__(self, ends: list[int], sums: list[int]):
        self.ends, self.sums = ends, sums

    @classmethod
    def of(cls, text: str, words: WordEncoder) -> CountTree:
        ends = segments(text)
        leaves = 1 << max(0, len(ends) - 1).bit_length()
        sums = [0] * (2 * leaves)
        for i, (a, b) in enumerate(zip([0, *ends], ends)):
            sums[leaves + i] = _count(text[a:b], words)
        for i in reversed(range(1, leaves)):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls(ends, sums)

    @property
    def total(self) -> int:
        return self.sums[1]

    def put(self, leaf: int, count: int) -> None:
        """Set a leaf's count and correct the sums above it."""
        node = len(self.sums) // 2 + leaf
        change = count - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, edits: list[tuple[int, int, str]], words: WordEncoder) -> tuple[str, int]:
        """Apply edits ``(at, removed, inserted)`` in places of the old text; they may not overlap.

        Returns the new text and how many characters were encoded for it.
        """
        pieces, encoded, done, leaf, edits = [], 0, 0, 0, sorted(edits)
        ends, new_ends, length = np.array(self.ends or [0]), [], 0
        while edits:
            first = min(int(np.searchsorted(ends, edits[0][0], "right")), len(ends) - 1)
            last, inside = first, []
            while edits and (edits[0][0] < ends[last] or last == len(ends) - 1):
                at, removed, inserted = edits.pop(0)
                inside.append((at, removed, inserted))
                # Removing the space at a segment's end joins it to the next one.
                last = max(last, min(int(np.searchsorted(ends, at + removed, "right")), len(ends) - 1))
            start = int(ends[first - 1]) if first else 0
            new, at = [], start
            for place, removed, inserted in inside:
                new += [text[at:place], inserted]
                at = place + removed
            new = "".join([*new, text[at:int(ends[last])]])
            self.put(first, _count(new, words))
            for empty in range(first + 1, last + 1):
                self.put(empty, 0)
            encoded += len(new)
            pieces += [text[done:start], new]
            new_ends += [length + int(e) - done for e in ends[leaf:first]]
            length += start - done + len(new)
            new_ends += [length] * (last - first + 1)
            done, leaf = int(ends[last]), last + 1
        new_ends += [length + int(e) - done for e in ends[leaf:]]
        self.ends = new_ends
        return "".join([*pieces, text[done:]]), encoded


def _count(text: str, words: WordEncoder) -> int:
    return len(words.encode(text)) // words.dtype.itemsize


_TREE = "struct<ends:array<int>,sums:array<int>>"


def _trees(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        kind = pa.struct([("ends", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
        for batch in batches:
            trees = [vars(CountTree.of(t or "", words)) for t in batch.column("text").to_pylist()]
            yield batch.append_column("token_tree", pa.array(trees, kind))
    return run


def with_count_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_tree``, the count tree of ``text``; a null text counts as empty.

    All columns of ``docs`` stay, so the trees can be stored beside the texts.
    """
    kept = docs.drop("token_tree")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(_trees(vocabulary), f"{fields}, token_tree {_TREE}")


def _recounts(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            before, after, encoded, chars = [], [], [], []
            columns = [batch.column(x).to_pylist() for x in ("text", "token_tree", "edits")]
            for text, tree, edits in zip(*columns, strict=True):
                counts = CountTree(tree["ends"], tree["sums"])
                before.append(counts.total)
                new, n = counts.edit(text or "", [(e["at"], e["removed"], e["inserted"] or "") for e in edits or []], words)
                after.append(counts.total)
                encoded.append(n)
                chars.append(len(new))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (before, after, encoded, chars))],
                names=["doc_id", "tokens_before", "tokens_after", "encoded_chars", "chars_after"])
    return run


def recount_edited(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts after edits, from stored trees.

    ``docs`` has ``doc_id``, the old ``text``, its ``token_tree`` and ``edits``, an array of
    ``struct<at:int,removed:int,inserted:string>`` in places of the old text that don't overlap.
    Null edits, or none, leave the count as it is.  Returns one row per input row: ``doc_id,
    tokens_before, tokens_after, encoded_chars, chars_after``.
    """
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", "token_tree", "edits").mapInArrow(
        _recounts(vocabulary),
        "doc_id long, tokens_before long, tokens_after long, encoded_chars long, chars_after long")
