"""Reusable SQL fragments (DuckDB dialect) for the reference queries."""

from tidewire.functions.text import EARLY_SYMBOLS, FOLD_FROM, FOLD_TO, LATE_SYMBOLS


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def clean_sql(col: str) -> str:
    """The post cleaner as a DuckDB expression."""
    step = f"translate({col}, {q(FOLD_FROM)}, {q(FOLD_TO)})"
    step = f"translate({step}, {q(EARLY_SYMBOLS)}, '')"
    step = f"replace({step}, 'R$', 'reais')"
    step = f"translate({step}, {q(LATE_SYMBOLS)}, '')"
    step = f"replace({step}, chr(10), ' ')"
    kept = f"list_filter(string_split({step}, ' '), lambda x: x <> 'RT' AND NOT contains(x, 'http'))"
    return f"array_to_string(list_transform({kept}, lambda x: x || ' '), '')"


def words_sql(col: str) -> str:
    return f"list_filter(string_split({col}, ' '), lambda x: x <> '')"


def floor_sql(col: str, seconds: int) -> str:
    return f"to_timestamp(((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})::DOUBLE)"


# Distinct posts: the copy received first, then the smallest text (nulls last).
UNIQUE_POSTS = """
posts AS (
  SELECT * FROM feed_posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, text NULLS LAST) = 1
)"""
