"""Strict date parsing and formatting. Timestamps have no time zone (``timestamp_ntz``)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with an optional HH:mm:ss, and M/d/yyyy. The calendar has no year 0.
_YEAR_FIRST = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
_MONTH_FIRST = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def parse_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse the entire untrimmed string as a timestamp, returning null if it is invalid.

    ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and ``M/d/yyyy`` are always supported. ``other_formats`` are
    fallback Spark datetime patterns. The format is validated first because a plain cast also accepts
    padding, partial dates and time zones.
    """
    year_first = F.when(text.rlike(_YEAR_FIRST), text).when(
        text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2")
    )
    return F.coalesce(
        year_first.try_cast("timestamp_ntz"),
        *(_parse_as(text, fmt) for fmt in other_formats),
    )


def _parse_as(text: Column, pattern: str) -> Column:
    """Parse text with ``pattern``. ``try_to_timestamp`` returns an instant, so parse as UTC to avoid DST gaps."""
    instant = F.try_to_timestamp(F.concat(text, F.lit("|Z")), F.lit(f"{pattern}'|'X"))
    timestamp_ntz = timestamp_literal(datetime(1970, 1, 1)) + F.unix_micros(
        instant
    ) * F.expr("INTERVAL 1 MICROSECOND")
    return F.when(F.year(timestamp_ntz).between(1, 9999), timestamp_ntz)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would convert from the system to the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_year(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 4)


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``. Unlike ``date_format``, this is independent of the session time zone."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_start(year_month: Column) -> Column:
    """Return midnight on the first day of a ``yyyy-MM`` month."""
    return F.concat(year_month, F.lit("-01")).cast("timestamp_ntz")


def month_index(timestamp: Column) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_month_index(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour days between two timestamps."""
    return F.extract(F.lit("DAY"), end - start).cast("long")
