"""Trimming, name normalization and pattern matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's ``trim`` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Fast path: most values start and end with visible ASCII, and checking that is much cheaper than trimming.
    encoded = text.cast("binary")
    edge_bytes = F.substring(encoded, 1, 1), F.substring(encoded, -1, 1)
    is_trimmed = (F.least(*edge_bytes) >= F.lit(b"!")) & (
        F.greatest(*edge_bytes) <= F.lit(b"~")
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Fast path: most text is pure ASCII, where ``lower`` gives the same result several times faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def column_name(heading: Column) -> Column:
    """A file's heading as a column name: ``' Total Laid Off '`` becomes ``total_laid_off``."""
    return F.replace(F.lower(strip(heading)), F.lit(" "), F.lit("_"))


def match_key(name: Column) -> Column:
    """Build a match key: lowercase ASCII letters and remove whitespace and ASCII punctuation. Return null if empty."""
    return F.nullif(
        F.regexp_replace(ascii_lower(name), r"[\p{IsWhite_Space}\p{Punct}]", ""),
        F.lit(""),
    )


def pattern_to_regex(pattern: Column) -> Column:
    """Convert a LIKE-style slice pattern to a regular expression.

    Patterns match the entire value and ignore ASCII case. ``%`` matches any sequence of characters, ``_`` matches one,
    and there is no escape character. Spark's ``ilike`` differs: it also ignores non-ASCII case and escapes with backslash.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    partial_regex = F.replace(escaped, F.lit("_"), F.lit("."))
    # The earliest match of each inner segment is sufficient, so use atomic groups to prevent backtracking.
    atomic_regex = F.regexp_replace(partial_regex, r"%([^%]*)(?=%)", "(?>.*?$1)")
    return F.concat(
        F.lit(r"(?is)\A"),
        F.replace(atomic_regex, F.lit("%"), F.lit(".*")),
        F.lit(r"\z"),
    )


def matches_pattern(text: Column, pattern: str | None) -> Column:
    """Check whether the text matches a slice pattern; see :func:`pattern_to_regex`. ``None`` matches nothing."""
    return F.rlike(text, pattern_to_regex(F.lit(pattern).cast("string")))
