"""Tests for batch tokenization and word hashing."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pinkslip.llm.arrays import split_text_batches
from pinkslip.llm.words import hash_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "É",
    "é",
    "abcdefgh",
    "7",
    "語",
    " ",
    ".",
    "\n",
    "\x00",
    "’",
    "\xa0",
    "。",
]
TEXT_STRATEGY = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    assert [end - start for start, end in pairwise(words.bounds)] == [
        len(tokens) for tokens in expected
    ]
    pairs = set(
        zip(
            (word for tokens in expected for word in tokens),
            words.hashes.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_batch_splitting_preserves_all_rows_without_truncation():
    texts = ["x" * 5, None, "y" * 50, "", "z" * 7, "w" * 7]
    batches = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert len(batches) > 1 and sum(batches, []) == texts
