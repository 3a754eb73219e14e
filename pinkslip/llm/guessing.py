"""Estimate how many guesses an attacker who knows the common patterns needs to crack a password.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Each substring that matches a dictionary
word, date, repeat or keyboard walk is assigned a cost in bits. Dynamic programming then finds the minimum-cost
segmentation in a single pass over the value, scoring the remaining characters as brute force.
"""

import heapq
import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

# Well-known passwords and placeholder words, most common first.
COMMON_WORDS = """password 123456 qwerty admin letmein welcome iloveyou monkey dragon abc123 login master secret pass
sunshine princess football baseball shadow trustno1 hello freedom whatever superman summer winter spring autumn root
user guest default test example sample demo dummy changeme change your here insert enter replace placeholder redacted
hidden required optional missing invalid none null undefined true false string value token access private api key
this the""".split()

SHORTEST_WORD, LONGEST_WORD = 3, 24

# QWERTY keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD)
    for keys in layers
    for column, key in enumerate(keys)
}
_SHIFTED_KEYS = {key for _, keys in _KEYBOARD for key in keys}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak characters back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")

_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
_OTHER_ALPHABET_SIZE = 100

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_DAY_AND_MONTH = rf"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})"

# Search space size for each date pattern: years * days * field orders * separators.
_DATE_PATTERN_GUESSES = {
    _YEAR: 200,
    rf"{_YEAR}[-./_]?{_MONTH}[-./_]?{_DAY}": 200 * 366 * 5,
    rf"{_DAY_AND_MONTH}[-./_]?{_YEAR}": 200 * 366 * 2 * 5,
    rf"{_DAY_AND_MONTH}[-./_]?\d\d": 100 * 366 * 2 * 5,
}

_REPEAT = re.compile(r"(.{1,32}?)\1++", re.DOTALL)

# Per-segment penalty, because the attacker also has to guess each segment's pattern type.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class _Cover(NamedTuple):
    """A segmentation of the prefix up to ``end``, with its total cost, last segment and a backpointer."""

    bits: float = 0.0
    end: int = 0
    last: Segment | None = None
    before: "_Cover | None" = None


def _extend_cover(cover: _Cover, segment: Segment) -> _Cover:
    return _Cover(cover.bits + segment.bits + SEGMENT_BITS, segment.end, segment, cover)


def build_word_ranks(extra_words: Iterable[str] = ()) -> dict[str, int]:
    """Rank ``COMMON_WORDS`` followed by ``extra_words``, starting at 1. Prefixes that are not words get rank 0."""
    vocabulary = dict.fromkeys([*COMMON_WORDS, *extra_words])
    prefixes = {
        word[:end]: 0 for word in vocabulary for end in range(SHORTEST_WORD, len(word))
    }
    return prefixes | {word: rank for rank, word in enumerate(vocabulary, 1)}


def _match_dictionary_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(value)):
        for end in range(start + SHORTEST_WORD, len(value) + 1):
            token = value[start:end]
            lower = token.lower()
            word = lower if ranks.get(lower) else lower.translate(_LEET_SUBSTITUTIONS)
            if lower not in ranks and word not in ranks:
                break
            if ranks.get(word):
                leet_bits = sum(a != b for a, b in zip(word, lower, strict=True))
                has_common_casing = token.isupper() or token == lower.capitalize()
                case_bits = (
                    0 if token == lower else 1 if has_common_casing else len(word)
                )
                yield Segment(
                    "word", start, end, math.log2(ranks[word]) + leet_bits + case_bits
                )


def _match_dates(value: str, pattern: str) -> Iterator[Segment]:
    for match in re.finditer(f"(?=({pattern}))", value, re.ASCII):
        yield Segment("date", *match.span(1), math.log2(_DATE_PATTERN_GUESSES[pattern]))


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT.finditer(value):
        unit_bits = estimate_guess_bits(match[1], ranks) - SEGMENT_BITS
        yield Segment(
            "repeat",
            *match.span(),
            unit_bits + math.log2(len(match[0]) // len(match[1])),
        )


def _get_adjacent_key_offset(key: str, next_key: str) -> tuple[int, int] | None:
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[key],
        _KEY_POSITIONS[next_key],
    )
    offset = next_row - row, next_column - column
    return offset if offset in _ADJACENT_KEY_OFFSETS else None


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys, scored by starting key, length, direction changes and use of Shift."""
    start = 0
    for is_walk, run in groupby(
        (_get_adjacent_key_offset(*keys) for keys in pairwise(value)), bool
    ):
        steps = list(run)
        if is_walk and len(steps) >= 2:
            end = start + len(steps) + 1
            straight_runs = len(list(groupby(steps)))
            shift_runs = sum(
                is_shifted
                for is_shifted, _ in groupby(
                    value[start:end], _SHIFTED_KEYS.__contains__
                )
            )
            run_bits = math.log2(
                len(_ADJACENT_KEY_OFFSETS) * len(steps) / straight_runs
            )
            yield Segment(
                "walk",
                start,
                end,
                math.log2(len(_SHIFTED_KEYS))
                + straight_runs * run_bits
                + 2 * shift_runs,
            )
        start += len(steps)


def find_pattern_matches(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Return all pattern matches in ``value``, ordered by start index. ``ranks`` comes from :func:`build_word_ranks`."""
    date_matches = (_match_dates(value, pattern) for pattern in _DATE_PATTERN_GUESSES)
    return heapq.merge(
        _match_dictionary_words(value, ranks),
        *date_matches,
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
        key=attrgetter("start"),
    )


def bits_per_character(value: str) -> float:
    """Return the brute-force cost per character, based on the combined size of the character classes in ``value``."""
    chars = set(value)
    charset_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if chars.intersection(alphabet)
    )
    return math.log2(
        max(
            charset_size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)), 1
        )
    )


def find_min_cost_segmentation(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the segments that cover ``value`` at the lowest total cost. Their ``bits`` include ``SEGMENT_BITS``."""
    char_bits = bits_per_character(value)
    covers_by_end = defaultdict(list)
    matches = find_pattern_matches(value, ranks)
    match = next(matches, None)
    best = brute_force_base = _Cover()
    for pos in range(len(value)):
        while match and match.start == pos:
            covers_by_end[match.end].append(_extend_cover(best, match))
            match = next(matches, None)
        # The brute-force cost per character is constant, so only the best starting point needs to be tracked.
        if best.bits < brute_force_base.bits + char_bits * (pos - brute_force_base.end):
            brute_force_base = best
        brute_force = Segment(
            "brute",
            brute_force_base.end,
            pos + 1,
            char_bits * (pos + 1 - brute_force_base.end),
        )
        best = min(
            [
                *covers_by_end.pop(pos + 1, ()),
                _extend_cover(brute_force_base, brute_force),
            ],
            key=attrgetter("bits"),
        )
    segments = []
    while best.last:
        segments.append(best.last._replace(bits=best.last.bits + SEGMENT_BITS))
        best = best.before
    return segments[::-1]


def estimate_guess_bits(value: str, ranks: Mapping[str, int]) -> float:
    """Return log2 of the estimated number of guesses needed for ``value``, or 0 for an empty string."""
    return sum(segment.bits for segment in find_min_cost_segmentation(value, ranks))
