"""Text expressions for post cleaning, word splitting and headline tokenising.

All functions take and return ``pyspark.sql.Column`` objects built from Spark's native
string, regex and higher-order array functions, so they stay inside whole-stage codegen or
JVM-side interpretation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters the post cleaner folds to ASCII, position by position (case kept).
# Letters outside this set, such as Á, ü and ñ, are left as they are.
FOLD_FROM = "çÇáÀàãÃâÂèÈéÉẽẼêÊìÌíÍĩĨîÎòÒóÓõÕôÔùÙúÚũŨûÛ"
FOLD_TO = "cCaAaaAaAeEeEeEeEiIiIiIiIoOoOoOoOuUuUuUuU"

# Characters the cleaner deletes before expanding the currency sign ...
EARLY_SYMBOLS = "….?!"
# ... and the ones it deletes after it.  The double quote is the last one.
LATE_SYMBOLS = '{}%*()+-=/#"'

# Letters a headline keeps; every other character becomes a space.
HEADLINE_LETTERS = "A-Za-záàâãéèêíïóôõöúçñÁÀÂÃÉÈÍÏÓÔÕÖÚÇÑ"

CURRENCY_SIGN = "R$"
CURRENCY_WORD = "reais"
REPOST_MARKER = "RT"
LINK_MARK = "http"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold_accents(text: Column | str, src: str = FOLD_FROM, dst: str = FOLD_TO) -> Column:
    """Map each character of ``src`` to the one at the same position of ``dst``."""
    return F.translate(_c(text), src, dst)


def delete_chars(text: Column | str, chars: str) -> Column:
    """Delete every occurrence of the given characters, leaving nothing in their place."""
    return F.translate(_c(text), chars, "")


def strip_symbols(text: Column | str) -> Column:
    """Delete the cleaner's full punctuation and symbol set in one pass."""
    return delete_chars(text, EARLY_SYMBOLS + LATE_SYMBOLS)


def expand_currency(text: Column | str) -> Column:
    """Replace each literal ``R$`` (left to right, non-overlapping) by ``reais``."""
    return F.replace(_c(text), F.lit(CURRENCY_SIGN), F.lit(CURRENCY_WORD))


def flatten_newlines(text: Column | str) -> Column:
    """Turn line feeds into spaces; carriage returns and tabs stay."""
    return F.translate(_c(text), "\n", " ")


def split_words(text: Column | str) -> Column:
    """Split on the single space character, keeping order, repeats and empty pieces."""
    return F.split(_c(text), " ", -1)


def drop_noise_tokens(tokens: Column | str) -> Column:
    """Remove pieces equal to ``RT`` or containing ``http`` (case-sensitive)."""
    return F.filter(_c(tokens), lambda w: (w != F.lit(REPOST_MARKER)) & ~w.contains(LINK_MARK))


def clean_text(text: Column | str) -> Column:
    """The post cleaner.

    Fold accents, delete ``… . ? !``, expand ``R$``, delete ``{ } % * ( ) + - = / #`` and the
    double quote, turn line feeds into spaces, split on single spaces, drop repost markers and
    link pieces, and write each remaining piece followed by one space.  The order of the steps
    defines the result (``R.$`` becomes ``reais``), so the cleaner is applied exactly once.
    Null stays null.
    """
    step = fold_accents(text)
    step = delete_chars(step, EARLY_SYMBOLS)
    step = expand_currency(step)
    step = delete_chars(step, LATE_SYMBOLS)
    step = flatten_newlines(step)
    kept = drop_noise_tokens(split_words(step))
    return F.array_join(F.transform(kept, lambda w: F.concat(w, F.lit(" "))), "")


def words(text: Column | str) -> Column:
    """Non-empty pieces of a single-space split: the unit the word counters count."""
    return F.filter(split_words(text), lambda w: w != F.lit(""))


def extract_hashtags(text: Column | str) -> Column:
    """Single-space pieces of raw text that contain ``#`` anywhere (``c#`` counts)."""
    return F.filter(split_words(text), lambda w: w.contains("#"))


def frame_lines(text: Column | str) -> Column:
    """Pieces of ``text + ' '`` split on line feeds, as a line relay delivers a post."""
    return F.split(F.concat(_c(text), F.lit(" ")), "\n", -1)


def normalize_headline(title: Column | str, letters: str = HEADLINE_LETTERS) -> Column:
    """Every character outside ``letters`` becomes a space; trim spaces; lower-case."""
    return F.lower(F.trim(F.regexp_replace(_c(title), f"[^{letters}]", " ")))


def tokenize(text: Column | str, min_length: int = 4) -> Column:
    """Lower-case, split on runs of white space, keep pieces of ``min_length`` code points."""
    return F.filter(F.split(F.lower(_c(text)), r"\s+", -1),
                    lambda w: F.char_length(w) >= F.lit(min_length))


def remove_words(tokens: Column | str, stop: Iterable[str]) -> Column:
    """Drop tokens found in ``stop``; order and repeats of the rest are kept."""
    stop_list = sorted(set(stop))
    if not stop_list:
        return _c(tokens)
    return F.filter(_c(tokens), lambda w: ~w.isin(stop_list))


# Characters that separate tracking tokens: anything but a letter, a decimal digit, _, @ or #.
TRACK_SPLIT = r"[^\p{L}\p{Nd}_@#]+"


def track_tokens(text: Column | str) -> Column:
    """Lower-cased tokens used to match tracked phrases, handles and hashtags."""
    return F.filter(F.split(F.lower(_c(text)), TRACK_SPLIT, -1), lambda w: w != F.lit(""))
