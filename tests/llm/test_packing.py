"""Tests for tokenization and sequence packing against the reference tokenizer and serial best-fit packing."""

import bisect
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pinkslip.llm import queries, tokens
from pinkslip.llm.packing import pack_best_fit, build_packed_sequences
from pinkslip.llm.tables import DOCUMENTS
from tests.llm.support import documents, generate_text, add_clashing_columns
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    create_df,
    simulate_executor_loss,
    read_table,
    settings,
    collect_tuples,
)

# Synthetic texts covering whitespace, combining marks, special tokens and the word separator used in batch encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ İ\t\u0301e\u0301 a\xa0b\x1cc",
    "x<|endoftext|>y 1.5%語🚀\x00",
    "a \x01 b\x01",
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, tokenizer_path, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), chunk_size):
            chunk = token_ids[start : start + chunk_size]
            yield doc_id, start // chunk_size, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunk_token_ids_match_reference_tokenizer(spark, monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(9000, 1),
                generate_text(40, 2),
                generate_text(60, 2),
            ]
        ),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        chunks_df = tokens.tokenize_and_split(
            documents(spark, rows).coalesce(1), get_tokenizer_path(name), 64, 0, by_word
        )
        assert_same_rows(
            chunks_df, list(reference_chunks(rows, get_tokenizer_path(name), 64))
        )


@pytest.mark.parametrize("added", [[], ["ab"]])
def test_word_encoding_fast_path_matches_full_tokenizer(added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rng = random.Random(0)
    tokenizer.add_tokens(added)
    alphabets = [tokens._LETTERS, "abSsTtßİǅéÑ", "abst'.,1Σ\u0301"]
    stems = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 8)))
        for alphabet in alphabets * 3000
    ]
    words = [
        stem + rng.choice(["", "", "...", "'s", *tokens._TRAILING_PUNCTUATION])
        for stem in [*tokens._LETTERS, *stems]
    ]
    rules = tokens._infer_normalization_rules(tokenizer)
    assert rules is None if added else rules.plain.fullmatch("Señor,")
    for batch in (words, ["plain"], ["1"]):
        encoded = tokens._encode_new_words(tokenizer, rules, pa.array(batch))
        assert encoded.to_pylist() == list(tokens._encode_each(tokenizer, batch))


LENGTH_DISTRIBUTIONS = {
    "none": [],
    "just over a third": [683] * 301,
    "uniform": [random.Random(seed).randint(1, 2048) for seed in range(2000)],
    "mostly single tokens": [1] * 5000 + [2048, 1500, 1500, 700],
}


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_serial_best_fit(spark, shape):
    rows = [
        (None if length % 7 == 0 else length, length)
        for length in LENGTH_DISTRIBUTIONS[shape]
    ]
    chunks_df = add_clashing_columns(create_df(spark, "doc_id long, length long", rows))
    with settings(spark, LARGE_DATA_SPARK_CONF):
        packed_df = pack_best_fit(chunks_df, 2048)
        simulate_executor_loss(spark)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert Counter(collect_tuples(packed_df, "doc_id", "length")) == Counter(rows)
    assert count_valid_sequences(packed_df, 2048) <= 1.005 * count_best_fit_bins(
        LENGTH_DISTRIBUTIONS[shape], 2048
    )


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    rows = [
        (doc_id, 0, length, bytes([doc_id]) * 4 * length)
        for doc_id, length in enumerate([9, 7, 6, 4, 3, 1])
    ]
    chunks_df = create_df(
        spark, "doc_id long, piece int, length long, ids binary", rows
    )
    sequences_df = build_packed_sequences(chunks_df, 10).drop("sequence_id")
    expected_pairs = [(0, 5), (1, 4), (2, 3)]
    assert_same_rows(
        sequences_df,
        [(rows[a][3] + rows[b][3], [a, b], [0, rows[a][2]]) for a, b in expected_pairs],
    )


@pytest.mark.parametrize(
    "contents", [[], [*[(1, b"a")] * 3, (1, b"b"), (None, b"c"), (None, b"d")]]
)
def test_packs_each_chunk_once_with_duplicate_or_null_doc_ids(spark, contents):
    rows = [(doc_id, 5, letter * 4 * 5) for doc_id, letter in contents]
    sequences = build_packed_sequences(
        add_clashing_columns(
            create_df(spark, "doc_id long, length long, ids binary", rows)
        ),
        10,
    ).collect()
    assert [(len(sequence.ids), sequence.offsets) for sequence in sequences] == [
        (40, [0, 5])
    ] * (len(rows) // 2)
    unpacked = (
        (doc_id, 5, sequence.ids[4 * offset : 4 * (offset + 5)])
        for sequence in sequences
        for doc_id, offset in zip(sequence.doc_ids, sequence.offsets, strict=True)
    )
    assert Counter(unpacked) == Counter(rows)


def test_raises_when_chunk_exceeds_sequence_capacity(spark):
    with pytest.raises(Exception, match="lengths must be 1 to 10"):
        pack_best_fit(create_df(spark, "length long", [(11,)]), 10)


def test_packs_sample_data_losslessly_and_efficiently(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_data, DOCUMENTS)]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(rows, get_tokenizer_path(), 2048)
    ]
    packed_df = queries.packed_documents(spark, small_data)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_valid_sequences(packed_df, 2048)
        <= count_best_fit_bins([chunk[3] for chunk in expected], 2048) + 1
    )
