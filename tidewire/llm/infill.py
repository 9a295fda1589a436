"""Rearranges texts for training on filling in a middle part.

A text is cut into units, each a word with the white space before it.  Two cuts drawn from the
document's id divide them into prefix, middle and suffix.  One match of a pattern made for the row
finds all three: ``unit{a}`` and ``unit{b-a}`` are counted and possessive, so the engine steps over
each unit once and never goes back, however long the text is.  Marks say which part is which, and
``restore`` turns an output back into its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"\x20\x09-\x0D"
UNIT = rf"(?:[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+)"

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = "|".join([PREFIX, SUFFIX, MIDDLE])

#: How the parts, numbered by their place in the text, are ordered in each form.
_ORDER = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draw(doc_id: Column, seed: int, i: int) -> Column:
    """The ``i``-th of eight numbers below 2^32 that belong to a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def _parts(output: Column) -> Column:
    """The three marked parts of an output in their order there, after an empty first element."""
    return F.split(output, _ANY_MARK, -1)


def restore(output: Column, form: Column) -> Column:
    """The text that an output of this form was made from."""
    parts = _parts(output)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the documents, and ``suffix_first`` percent of those as ``spm``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and each row gives one row:
    ``doc_id, n, form, output, prefix_chars, middle_chars``, where ``n`` counts units.  In the form
    ``plain`` the output is the text itself and both lengths are null.  Texts that are null or empty,
    or hold one of the marks, are always plain; a null text counts as empty.  Rows with equal ids
    draw the same numbers, and all rows without an id draw those of an empty one.
    """
    doc_id, text = F.col("doc_id"), F.col("text")
    draws = [_draw(doc_id, seed, i) for i in range(4)]
    rows = docs.select(doc_id, F.coalesce(text, F.lit("")).alias("text"))
    plain = (text == "") | text.rlike(_ANY_MARK) | (draws[2] % 100 >= percent)
    rows = rows.select(
        doc_id, text, F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"),
        F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    first, second = (draws[i] % (F.col("n") + 1) for i in (0, 1))
    low, high = F.least(first, second).cast("string"), F.abs(first - second).cast("string")
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), low, F.lit(rf"}}+)({UNIT}{{"), high, F.lit(r"}+)(.*)\z"))
    replaced = {form: F.regexp_replace(text, pattern, F.lit(order)) for form, order in _ORDER.items()}
    rows = rows.select(doc_id, "n", "form", F.when(F.col("form") == "psm", replaced["psm"]).when(
        F.col("form") == "spm", replaced["spm"]).otherwise(text).alias("output"))
    form, parts = F.col("form"), _parts(F.col("output"))
    prefix = F.when(form == "psm", parts[1]).when(form == "spm", parts[2])
    return rows.select(doc_id, "n", "form", "output", F.length(prefix).cast("long").alias("prefix_chars"),
                       F.when(form != "plain", F.length(parts[3])).cast("long").alias("middle_chars"))
