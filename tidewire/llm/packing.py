"""Training sequences of power-of-two lengths, none of which crosses documents.

A document's ids are cut into full sequences and then into the binary digits of what is left: with
a limit of 4096, 5000 ids give pieces of 4096, 512, 256, 128 and 8.  Every piece is a sequence of
its own and needs no padding.  Sequences are stored by length, so a training job takes batches of
equal length from one folder and varies the batch size with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import parts
from tidewire.llm.tokenizing import encoder
from tidewire.session import job_dir

SEQUENCE_TOKENS = 4_096


def piece_lengths(n: int, limit: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the pieces of ``n`` ids: full sequences, then falling powers of two."""
    rest = n % limit
    return [limit] * (n // limit) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _pieces(vocabulary: str, end_id: int, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        end = np.array([end_id], words.dtype).tobytes()
        for rows in parts(batches):
            source, start, length, total, ids = [], [], [], [], []
            for i, text in enumerate(rows.column(1).to_pylist()):
                encoded = np.frombuffer(words.encode(text) + end, words.dtype).astype("<u4")
                at = 0
                for n in piece_lengths(len(encoded), limit):
                    source.append(i)
                    start.append(at)
                    length.append(n)
                    total.append(len(encoded))
                    ids.append(encoded[at:at + n].tobytes())
                    at += n
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(source, pa.int32())), *(pa.array(x, pa.int64()) for x in (start, length, total)),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])
    return run


def pack(docs: DataFrame, vocabulary: str, end_id: int = 2, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode and pack every document; ``limit`` is a power of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``end_id`` closes each
    document, so a null or empty text gives one sequence of that id.  Returns one row per sequence:
    ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``; ``ids`` holds little-endian
    unsigned 32-bit integers, and ``offset`` is the place in the sequence, always 0.  Each input
    row is packed once, also if rows repeat or have no id.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(vocabulary, end_id, limit), "doc_id long, start long, length long, doc_tokens long, ids binary")
    return rows.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def stored_by_length(sequences: DataFrame) -> DataFrame:
    """Write sequences into one folder per length under the shared folder, and read them back."""
    spark = sequences.sparkSession
    path = job_dir(spark, "sequences", "")
    sequences.write.partitionBy("length").parquet(path)
    return spark.read.schema(sequences.schema).parquet(path).select(sequences.columns)
