"""Vectorized tokenization of a batch of texts into 64-bit word hashes.

A word is a lowercased run of letters and digits. All non-ASCII characters count as letters, except those in the
Unicode blocks for spaces and punctuation.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pinkslip.llm.arrays import lengths_to_offsets, flatten_bytes

_IS_WORD_BYTE = bytes(code >= 0x80 or chr(code).isalnum() for code in range(256))

# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation. Each is followed by one more byte.
_PUNCTUATION_PREFIXES = (b"\xc2", b"\xe2\x80", b"\xe3\x80")

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    first_eight_bytes: np.ndarray
    bounds: np.ndarray

    def beginnings(self, length: int) -> np.ndarray:
        """Hash each word's prefix of ``length`` bytes (at most seven). Each length uses a different hash function."""
        return mix64(
            self.first_eight_bytes & _PREFIX_BYTE_MASKS[length]
            | np.uint64(length << 56)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize the texts and hash each word. A null text yields no words."""
    delimited = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, text_offsets = flatten_bytes(delimited)
    padded = bytes(data) + bytes(8)
    boundaries = np.flatnonzero(np.diff(_word_mask(padded), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    prefixes = uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)

    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    chunk_offsets = lengths_to_offsets(extra_chunk_counts)
    byte_pos = 8 * (
        np.arange(len(word_idx)) - np.repeat(chunk_offsets[:-1], extra_chunk_counts) + 1
    )
    chunks = (
        uint64_view[starts[word_idx] + byte_pos]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
    )
    hashes[long_word_idx] += np.add.reduceat(
        mix64(chunks ^ mix64(byte_pos.view(np.uint64))), chunk_offsets[:-1]
    )
    return HashedWords(hashes, prefixes, np.searchsorted(starts, text_offsets))


def _word_mask(padded: bytes) -> np.ndarray:
    codes = np.frombuffer(padded, np.uint8)
    in_word = np.frombuffer(padded.translate(_IS_WORD_BYTE), bool).copy()
    for prefix in _PUNCTUATION_PREFIXES:
        positions = np.flatnonzero(codes == prefix[0])
        positions = positions[codes[positions + len(prefix) - 1] == prefix[-1]]
        in_word[positions[:, None] + np.arange(len(prefix) + 1)] = False
    return in_word
