"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
ISO_DATE = "yyyy-MM-dd"
MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC, exact)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit("UTC"), _c(ts).cast("timestamp_ntz"))


def format_timestamp(ts: Column | str, with_time: bool = True) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` (fraction dropped, no zone) or ``yyyy-MM-dd``, in UTC."""
    return F.date_format(utc_wall(ts), ISO_SECONDS if with_time else ISO_DATE)


def lookback_start(as_of: Column | str, minutes: int = 15) -> Column:
    """Start of the half-open range ``[as_of - minutes, as_of)``."""
    return _c(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` strictly; anything else is null."""
    t = _c(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    return F.when(ok, F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def parse_provider_time(text: Column | str) -> Column:
    """Parse the provider's long form ``Tue Mar 05 10:11:12 +0000 2024`` strictly."""
    t = _c(text)
    ok = t.rlike(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")
    return F.when(ok, F.try_to_timestamp(F.substring(t, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")))


def parse_post_time(text: Column | str) -> Column:
    """Either accepted post time form, as a UTC instant; null when neither parses."""
    return F.coalesce(parse_iso_utc(text), parse_provider_time(text))


def parse_published(text: Column | str) -> Column:
    """An article's ISO ``publishedAt`` string as an instant (null when absent or unparsable)."""
    return F.try_to_timestamp(_c(text), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
