"""File formats used for exchange: CSV exports, JSON archives and responses, text logs.

Round trips must keep nulls apart from empty strings and keep quotes, commas and line breaks
inside values, so CSV is written with every value quoted, a quote-doubling escape, a distinct
null marker, multi-line records and no white-space trimming.  Text that starts with a backslash
gets another one, so that it never reads as the null marker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewire.functions.messages import parse_whole_json

# Marker written for a null value; an empty string is written as "".
CSV_NULL = "\\N"

CSV_WRITE = {
    "header": "true", "quoteAll": "true", "escape": '"', "nullValue": CSV_NULL,
    "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n",
}
CSV_READ = {
    "header": "true", "multiLine": "true", "escape": '"', "nullValue": CSV_NULL,
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "FAILFAST",
}

# Microsecond precision for timestamps inside JSON.
JSON_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header; one folder per value of ``partition_by``."""
    texts = [f.name for f in df.schema.fields if f.dataType == StringType() and f.name not in partition_by]
    marked = df.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
                             for c in texts})
    writer = marked.write.mode(mode).options(**CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str],
                     partition_cols: Sequence[str] = ()) -> DataFrame:
    """Read a CSV export with a header, every column as a string."""
    schema = StructType([StructField(c, StringType()) for c in [*columns, *partition_cols]])
    read = spark.read.options(**CSV_READ).schema(schema).csv(path)
    return read.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c))
                             for c in columns})


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write JSON lines; with ``partition_by`` and mode ``overwrite`` only the written
    partitions are replaced (dynamic partition overwrite)."""
    writer = df.write.mode(mode).option("timestampFormat", JSON_TS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines, with the given schema or with that of all lines together (``infer_json``)."""
    if schema is None:
        return infer_json(spark.read.option("lineSep", "\n").text(path))
    return spark.read.schema(schema).option("timestampFormat", JSON_TS).option("mode", "PERMISSIVE").json(path)


def infer_json(lines: DataFrame, text: str = "value", rest: str = "_rest") -> DataFrame:
    """JSON objects in a text column as typed columns, whatever fields each of them has.

    The schema is merged from every line.  Numbers of different kinds take the kind that holds both.
    Where types can't be merged, such as text and a list, the field is a VARIANT with each value as it
    was.  A field without any value is a null string.  ``rest`` keeps lines that aren't one whole
    JSON object, and is null for all others; names that differ only in case need
    ``spark.sql.caseSensitive``.
    """
    parsed = parse_whole_json(text)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    rows = lines.select(F.when(is_object, parsed).alias("object"), F.when(~is_object, F.col(text)).alias(rest))
    merged = rows.agg(F.schema_of_variant_agg("object")).first()[0]
    # Quoted names stay as they are; an unquoted name is followed by a colon.
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<|\bVOID\b(?!:)", lambda m: {"OBJECT<": "STRUCT<", "VOID": "STRING"}.get(m[0], m[0]), merged)
    if ddl in ("STRING", "STRUCT<>"):
        return rows.select(rest)
    return rows.select(F.variant_get("object", "$", ddl).alias("object"), rest).select("object.*", rest)


def append_text_log(lines: DataFrame, path: str) -> None:
    """Append one line per row of a single string column to a text log."""
    lines.write.mode("append").option("lineSep", "\n").text(path)


def read_text_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)
