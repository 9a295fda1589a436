"""Which fields JSON documents hold, for data that comes without a schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean"}
_COUNTS = "path string, json_type string, n_docs long, n_values long"


def _values(document: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every value below the document, nulls left out."""
    open_values = [("", document)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for place, v in inner:
            if v is not None:
                yield place, _TYPES[type(v)]
                if isinstance(v, dict | list):
                    open_values.append((place, v))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, values = Counter(), Counter()
    for batch in batches:
        for text in batch.column(0):
            # Only types matter, and any number of digits makes a float.
            found = Counter(_values(json.loads(text.as_py(), parse_int=float)))
            values.update(found)
            docs.update(found.keys())
    rows = [{"path": p, "json_type": t, "n_docs": docs[p, t], "n_values": n} for (p, t), n in values.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema(
        [("path", pa.string()), ("json_type", pa.string()), ("n_docs", pa.int64()), ("n_values", pa.int64())]))


def field_types(documents: DataFrame) -> DataFrame:
    """``path, json_type, n_docs, n_values`` of all fields of the documents in a single text column.

    Each text is one JSON object.  Names are joined by ``.``, and ``[]`` stands for the elements of a
    list.  Each task sends one row per path and type, so the shuffle doesn't grow with the documents.
    """
    return documents.mapInArrow(_counts, _COUNTS).groupBy("path", "json_type").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_values").alias("n_values"))
