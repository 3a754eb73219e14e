"""Tokenize documents and split them into chunks that fit a training sequence."""

import re
import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pinkslip.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    flatten_bytes,
    map_text_batches,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Maximum number of words in each worker's token id cache, at about 40 bytes per entry.
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 2_000
_SEPARATOR = "\x01"

# A plain word is a run of Latin letters, optionally followed by one of these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_TRAILING_PUNCTUATION = ".,;:!?"


class _NormalizationRules(NamedTuple):
    """A pattern for words normalized per character, their translation table, and trailing punctuation token ids."""

    plain: re.Pattern
    symbols: dict[int, str]
    endings: dict[str, list[int]]


def _infer_normalization_rules(tokenizer: Tokenizer) -> _NormalizationRules | None:
    """Probe which letters stay within a word and which punctuation is split off. Return None if no word is plain."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}
    letters = "".join(
        c
        for c, norm in char_map.items()
        if pre_tokenize(f"{c}a{c}") == [norm + char_map["a"] + norm]
    )
    suffixes = [
        "",
        *(
            c
            for c in _TRAILING_PUNCTUATION
            if pre_tokenize(f"a{c}") == pre_tokenize(f"a {c}")
        ),
    ]
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not letters or any(
        set(token) <= {*_LETTERS, *suffixes} for token in added_tokens
    ):
        return None
    suffix_ids = {
        suffix: tokenizer.encode(suffix, add_special_tokens=False).ids
        for suffix in suffixes
    }
    return _NormalizationRules(
        re.compile(f"([{letters}]++)({'|'.join(map(re.escape, suffixes))})"),
        str.maketrans(char_map),
        suffix_ids,
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Return each word's token ids. One call on the separator-joined words costs half as much as one call per word."""
    encoding = tokenizer.encode(
        f" {_SEPARATOR} ".join([*words, ""]), add_special_tokens=False
    )
    ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    is_separator = np.isin(ids, separator_ids)
    if len(separator_ids) != 1 or is_separator.sum() != len(words):
        return pa.array(_encode_each(tokenizer, words), pa.binary())
    offsets = (
        np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        * _TOKEN_ID_DTYPE.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(ids[~is_separator]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _encode_new_words(
    tokenizer: Tokenizer, spelling: _NormalizationRules | None, words: pa.Array
) -> pa.Array:
    """Encode each word. Plain words go straight to the model, since preprocessing costs more than subword merging."""
    if spelling is None:
        return _encode_words(tokenizer, words.to_pylist())
    tokenize, (plain_pattern, char_map, suffix_ids) = tokenizer.model.tokenize, spelling

    def encode(stem: str, suffix: str) -> bytes:
        ids = [token.id for token in tokenize(stem.translate(char_map))] + suffix_ids[
            suffix
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    matches = map(plain_pattern.fullmatch, words.to_numpy(zero_copy_only=False))
    encoded = pa.array(
        [match and encode(*match.groups()) for match in matches], pa.binary()
    )
    fallback_mask = encoded.is_null()
    return pc.replace_with_mask(
        encoded,
        fallback_mask,
        _encode_words(tokenizer, words.filter(fallback_mask).to_pylist()),
    )


def _encode_by_word(
    encode: Callable[[pa.Array], pa.Array], cache: dict[str, pa.Array], texts: pa.Array
) -> Iterator[bytes]:
    """Return each text's token ids, encoding only the words missing from ``cache`` and adding them to it."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    # Look up cached words in the batch's vocabulary, since a hash table of the far larger cache is memory-intensive.
    vocab_indices = pc.index_in(cache["words"], words.dictionary)
    cache_indices = np.full(len(words.dictionary), -1)
    cache_indices[vocab_indices.drop_null()] = np.flatnonzero(vocab_indices.is_valid())
    new_words = words.dictionary.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(len(new_words))
    word_batches = (
        new_words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(new_words), _WORDS_PER_CALL)
    )
    ids = pa.concat_arrays([cache["ids"], *map(encode, word_batches)])
    # When the cache is full, keep its older half, since frequent words tend to be seen first.
    cache_size = len(ids) if len(ids) <= _REMEMBERED_WORDS else _REMEMBERED_WORDS // 2
    cache.update(
        words=pa.concat_arrays([cache["words"], new_words])[:cache_size],
        ids=ids[:cache_size],
    )

    data, word_offsets = flatten_bytes(ids.take(cache_indices).take(words.indices))
    text_offsets = word_offsets[
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    return (bytes(data[start:end]) for start, end in pairwise(text_offsets.tolist()))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split only overlong texts into chunks of ``max_tokens``.

    Each chunk has its ``doc_id``, its index ``piece``, its token offset ``start`` in the document, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token. Every
    row produces its own chunks, even with a null or duplicate id. Other columns are ignored.

    ``by_word`` produces the same ids many times faster by encoding each distinct word once per worker. It is only
    valid for tokenizers that drop whitespace and never let a token span it.
    """
    driver_tokenizer = Tokenizer.from_file(tokenizer_path)
    normalization_rules = (
        _infer_normalization_rules(driver_tokenizer) if by_word else None
    )
    # Workers retain broadcast values, so the word cache persists across tasks.
    empty_cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (driver_tokenizer, empty_cache)
    )
    eos = np.array([eos_token_id], _TOKEN_ID_DTYPE).tobytes()
    chunk_bytes = max_tokens * _TOKEN_ID_DTYPE.itemsize

    def split_into_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for chunk_index, start in enumerate(range(0, len(ids), chunk_bytes)):
            chunk_ids = ids[start : start + chunk_bytes]
            yield doc_id, chunk_index, chunk_index * max_tokens, len(
                chunk_ids
            ) // _TOKEN_ID_DTYPE.itemsize, chunk_ids

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        (tokenizer, cache), texts = broadcast_state.value, batch["text"].fill_null("")
        encode = partial(_encode_new_words, tokenizer, normalization_rules)
        encoded = (
            _encode_by_word(encode, cache, texts)
            if by_word
            else _encode_each(tokenizer, texts.tolist())
        )
        documents = zip(batch["doc_id"].to_pylist(), encoded, strict=True)
        chunks = [
            chunk
            for doc_id, ids in documents
            for chunk in split_into_chunks(doc_id, ids + eos)
        ]
        return pa.record_batch(list(zip(*chunks, strict=True)), _PIECES_SCHEMA)

    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    return map_text_batches(
        input_df,
        tokenize,
        "doc_id long, piece int, start long, length long, ids binary",
        2 * BATCH_BYTES,
    )
