"""Token-id files with Elias-Fano coded document boundaries.

A file is a Parquet file whose rows are blocks of consecutive documents in ascending id order.  A
block holds the concatenated ids of its documents and their boundaries, a rising sequence of token
offsets.  Elias-Fano coding keeps the low bits of each offset in a packed array and the high bits
in unary in a bit vector, about two bits and the low bits per document.  ``select`` finds a
boundary from a count of ones per 512 bits, without a table of 64-bit offsets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.tokenizing import encoder

#: Ids after which a block is closed; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 18

BLOCK = "part int, block int, doc_ids array<long>, n_tokens long, id_bytes int, low_bits int, low binary, high binary, ids binary"


class Boundaries:
    """A rising sequence of offsets in Elias-Fano form."""

    SAMPLE = 512

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.bitwise_count(np.frombuffer(high, np.uint8))
        blocks = np.add.reduceat(ones, np.arange(0, len(ones), self.SAMPLE // 8), dtype=np.int64)
        self._before = np.concatenate([[0], np.cumsum(blocks)])

    @classmethod
    def of(cls, offsets: np.ndarray) -> Boundaries:
        """Code non-negative offsets that never fall; there must be at least one."""
        n, top = len(offsets), int(offsets[-1])
        low_bits = max(0, (top // n).bit_length() - 1)
        bits = offsets[:, None] >> np.arange(low_bits) & 1
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[(offsets >> low_bits) + np.arange(n)] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, low_bits, pack(bits), pack(high))

    def select(self, i: int) -> int:
        """The offset number ``i``."""
        block = int(np.searchsorted(self._before, i, "right")) - 1
        first = block * self.SAMPLE
        window = np.frombuffer(self.high, np.uint8)[first // 8:(first + self.SAMPLE) // 8]
        place = np.flatnonzero(np.unpackbits(window, bitorder="little"))[i - self._before[block]]
        at = i * self.low_bits
        end = at + self.low_bits
        low = int.from_bytes(self.low[at // 8:(end + 7) // 8], "little") >> at % 8 & ((1 << self.low_bits) - 1)
        return (first + int(place) - i << self.low_bits) + low

    def all(self) -> np.ndarray:
        """Every offset, decoded in one pass."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.count]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.count) << self.low_bits) + low


def _block(part: int, number: int, docs: list, ids: list[bytes], width: int) -> pa.RecordBatch:
    ends = np.cumsum([len(x) // width for x in ids])
    b = Boundaries.of(ends)
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 3]
    values = [part, number, docs, int(ends[-1]), width, b.low_bits, b.low, b.high, b"".join(ids)]
    names = [x.split()[0] for x in BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)


def _blocks(vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, number = encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], words.dtype).tobytes()
        docs, ids, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                encoded = words.encode(text) + end
                if docs and size + len(encoded) > BLOCK_TOKENS * words.dtype.itemsize:
                    yield _block(part, number, docs, ids, words.dtype.itemsize)
                    docs, ids, size, number = [], [], 0, number + 1
                docs.append(doc)
                ids.append(encoded)
                size += len(encoded)
        if docs:
            yield _block(part, number, docs, ids, words.dtype.itemsize)
    return run


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every document and write the ids in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``end_id`` closes each
    document, so a null or empty text is one id.  Rows without an id come first, and rows that
    repeat an id each keep their ids, in either order.  An empty table gives files without blocks.
    """
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(vocabulary, end_id), BLOCK).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            ends = Boundaries(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"]).all()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark, path: str) -> DataFrame:
    """Where each document's ids stand in the whole sequence, with a checksum of the ids.

    Returns ``doc_id, start, n_tokens, ids_crc32``: ids of all documents before it, its own with
    the end id, and the CRC-32 of these as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside")).join(
        parts, "part").select("part", "block", (F.col("part_start") + F.col("inside")).alias("before"))
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
