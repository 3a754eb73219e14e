"""Greedy string tiling of two sequences of word hashes.

Implements Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993). The longest
common substring is marked as a tile, then the longest among the unmarked words, and so on. Tiles never overlap and
may appear in any order.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from pinkslip.llm.arrays import lengths_to_offsets
from pinkslip.llm.words import mix64

# Any odd number has an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def karp_rabin(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the rolling hash of each window of ``length`` words as the difference of two polynomial prefix sums."""
    num_windows = max(len(words) - length + 1, 0)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(
        words * np.cumprod(np.full(len(words), _HASH_BASE, np.uint64)), out=sums[1:]
    )
    return mix64(
        (sums[length:] - sums[:num_windows])
        * np.cumprod(np.full(num_windows, _HASH_BASE_INVERSE, np.uint64))
    )


def _iter_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    """Iterate over the start position and hash of each window that does not overlap a tile."""
    unmarked_before = lengths_to_offsets(unmarked)
    starts = np.flatnonzero(
        unmarked_before[length:] - unmarked_before[:-length] == length
    )
    return zip(starts.tolist(), karp_rabin(words, length)[starts].tolist(), strict=True)


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    length: int,
) -> Iterator[Tile]:
    """Yield matches of at least ``length`` unmarked words that cannot be extended at either end."""
    item_starts = defaultdict(list)
    for i, window_hash in _iter_unmarked_windows(item, item_unmarked, length):
        item_starts[window_hash].append(i)
    for j, window_hash in (
        _iter_unmarked_windows(doc, doc_unmarked, length) if item_starts else ()
    ):
        for i in item_starts.get(window_hash, ()):
            if (
                i
                and j
                and item_unmarked[i - 1]
                and doc_unmarked[j - 1]
                and item[i - 1] == doc[j - 1]
            ):
                continue
            max_length = min(len(item) - i, len(doc) - j)
            item_slice = slice(i, i + max_length)
            doc_slice = slice(j, j + max_length)
            is_match = (
                (item[item_slice] == doc[doc_slice])
                & item_unmarked[item_slice]
                & doc_unmarked[doc_slice]
            )
            if (match_length := int(np.append(is_match, False).argmin())) >= length:
                yield Tile(i, j, match_length)


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Return tiles of at least ``min_match`` words, longest first, breaking ties by item then document position.

    The search starts with long windows, which rarely collide, and halves the window length on each pass.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles, length = [], 2 * max(_INITIAL_SEARCH_LENGTH, min_match)
    while length > min_match and item_unmarked.sum() >= min_match:
        length = max(length // 2, min_match)
        queue = sorted(
            (-match.length, match)
            for match in _find_maximal_matches(
                item, doc, item_unmarked, doc_unmarked, length
            )
        )
        while queue:
            _, (item_start, doc_start, size) = heapq.heappop(queue)
            unmarked = (
                item_unmarked[item_start : item_start + size]
                & doc_unmarked[doc_start : doc_start + size]
            )
            if unmarked.all():
                tiles.append(Tile(item_start, doc_start, size))
                item_unmarked[item_start : item_start + size] = doc_unmarked[
                    doc_start : doc_start + size
                ] = False
                continue
            # This match overlaps an earlier tile, so requeue its unmarked segments.
            for is_unmarked, run in groupby(unmarked.tolist()):
                size = len(list(run))
                if is_unmarked and size >= length:
                    heapq.heappush(queue, (-size, Tile(item_start, doc_start, size)))
                item_start = item_start + size
                doc_start = doc_start + size
    return tiles
