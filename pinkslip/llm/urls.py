"""URL parsing, tokenization, and matching against small curated blocklists and allowlists."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinkslip.functions.rows import make_struct
from pinkslip.functions.text import ascii_lower

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult content, drug sales or advertising.
BLOCKED_TOPICS = """ads adserver adult bets betting casino escort gambling jackpot payday pills poker porn slots spam
viagra warez xxx""".split()

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST, _PATH, _QUERY = 1, 2, 3


class CuratedRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return ascii_lower(_extract_url_part(url, _HOST))


def extract_path(url: Column) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, _PATH)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def tokenize_url(url: Column) -> Column:
    """Return the distinct words of the host, path and query, prefixed with their URL part, as in ``host:casino``."""

    def tokenize_part(name: str, group: int) -> Column:
        return F.transform(
            _extract_words(_extract_url_part(url, group)),
            lambda word: F.concat(F.lit(f"{name}:"), word),
        )

    return F.array_distinct(
        F.concat(
            tokenize_part("host", _HOST),
            tokenize_part("path", _PATH),
            tokenize_part("query", _QUERY),
        )
    )


def host_contains_topic(url: Column, topics: Sequence[str] = BLOCKED_TOPICS) -> Column:
    """Check whether the host contains any of ``topics`` as a whole word."""
    return F.arrays_overlap(
        _extract_words(_extract_url_part(url, _HOST)), F.lit(list(topics))
    )


def match_curated_rule(
    host: Column, path: Column, rules: Sequence[CuratedRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""

    def match_rule(rule: CuratedRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match, make_struct(rule=rule.host + rule.path, verdict=rule.verdict)
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
