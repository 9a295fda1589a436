"""Encoding and decoding of the two message kinds the topics carry.

* Post message: a UTF-8 JSON object ``{"number": <cleaned text>}``.
* News message: a bare JSON string holding the cleaned text plus one closing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POST_FIELD = "number"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def value_text(value: Column | str) -> Column:
    """UTF-8 text of a binary value; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_c(value).cast("string"))


def parse_whole_json(text: Column | str) -> Column:
    """The VARIANT of a text that is one JSON value and nothing else, or null.

    Spark's parser ignores what follows a value.  Inside an array and inside an object only a
    single whole value leaves valid JSON in both.
    """
    t = _c(text)
    alone = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.when(alone, F.try_variant_get(inside, "$.v", "variant"))


def decode_post(value: Column | str) -> Column:
    """Text of a post message, or null unless it is an object whose field is a JSON string."""
    parsed = parse_whole_json(value_text(value))
    field = F.try_variant_get(parsed, f"$.{POST_FIELD}", "variant")
    is_obj = F.schema_of_variant(parsed).startswith("OBJECT")
    is_str = F.schema_of_variant(field) == F.lit("STRING")
    return F.when(is_obj & is_str, F.try_variant_get(field, "$", "string"))


def decode_news(value: Column | str) -> Column:
    """Text of a news message without its one closing newline, or null unless a JSON string."""
    parsed = parse_whole_json(value_text(value))
    text = F.when(F.schema_of_variant(parsed) == F.lit("STRING"),
                  F.try_variant_get(parsed, "$", "string"))
    return _strip_one_newline(text)


def _strip_one_newline(text: Column) -> Column:
    n = F.char_length(text)
    return F.when(text.endswith("\n"), F.substring(text, F.lit(1), n - 1)).otherwise(text)


def encode_post(text: Column | str) -> Column:
    """Post message JSON for a cleaned text."""
    return F.to_json(F.struct(_c(text).alias(POST_FIELD)))


def encode_news(text: Column | str) -> Column:
    """News message JSON: the cleaned text plus one newline, as a JSON string."""
    return F.to_json(F.concat(_c(text), F.lit("\n")).cast("variant"))
