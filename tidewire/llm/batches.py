"""Arrow batches in small parts, so that a Python worker holds few texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows that are turned into Python objects together.
PART_ROWS = 256


def parts(batches: Iterator[pa.RecordBatch], rows: int = PART_ROWS) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows, in order.

    After the last one, memory that Arrow keeps for later batches goes back to the system: workers
    outlive their tasks and share the executor's memory with stages that need no Python.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
