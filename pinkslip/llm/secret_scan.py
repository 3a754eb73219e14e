"""Detection and redaction of credentials in text.

Three fixed patterns detect secrets by their format. Other candidates are found by context: after "the password is",
in a URL, or after ``Bearer``. Most of those are prose or placeholders that are easy to guess, so such a value counts
as a secret only if even its minimum-cost segmentation has high entropy.
"""

import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pinkslip.llm.arrays import BATCH_BYTES, limit_arrow_batch_size, map_text_batches
from pinkslip.llm.guessing import (
    LONGEST_WORD,
    SHORTEST_WORD,
    find_min_cost_segmentation,
    build_word_ranks,
)
from pinkslip.scaling.reuse import checkpoint_reliably

# Fixed patterns in order of precedence: kind -> (regex whose last group is the secret, minimum secret length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
HIGH_ENTROPY_KIND = "costly"

_SECRET_KEYWORD = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[ _-]?key)"
_UNQUOTED_VALUE = r"""([^\s"'<>]*[^\s"'<>.,;:)])"""

# Other contexts where a credential can appear. Whichever group matches captures the value.
_CONTEXT_PATTERNS = (
    rf"""{_SECRET_KEYWORD}["']?(?:[ \t]*(?:=>|:=|[:=])| is:? )[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|{_UNQUOTED_VALUE})""",
    rf"--{_SECRET_KEYWORD} +{_UNQUOTED_VALUE}",
    r"(?:Bearer|Authorization: *Basic) +([\w+/=.~-]*[\w=])",
    r"://[^\s/:@]*:([^\s/@]+)@",
)

_OFFSET_FIELDS = dict.fromkeys(("start", "value_start", "end"), pa.int32())
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **_OFFSET_FIELDS,
            "bits": pa.float64(),
            "shape": pa.string(),
        }
    )
)


def get_frequent_words(
    docs: DataFrame, limit: int = 30_000, min_count: int = 5
) -> list[str]:
    """Return the most frequent words in the corpus, most frequent first, to model an attacker's dictionary.

    Only lowercase words are counted, so a secret in a heavily duplicated text is not mistaken for a word.
    At most ``limit`` words are returned, and words tied on frequency are included or excluded together.
    """
    word_pattern = rf"^\p{{Ll}}{{{SHORTEST_WORD},{LONGEST_WORD}}}$"

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = pc.ascii_split_whitespace(batch["text"]).flatten()
        counts = pa.RecordBatch.from_struct_array(
            pc.ascii_trim(tokens, string.punctuation).value_counts()
        )
        return counts.filter(
            pc.match_substring_regex(counts["values"], word_pattern)
        ).rename_columns(["word", "count"])

    counts = map_text_batches(
        docs.select("text"), count_words, "word string, count long", 2 * BATCH_BYTES
    )
    totals = counts.groupBy("word").agg(F.sum("count").alias("uses"))
    totals = checkpoint_reliably(totals.where(F.col("uses") >= min_count))
    # A plain top-N would gather N rows from every task. There are few distinct counts, so find the cutoff first.
    ranks = (
        totals.groupBy("uses")
        .count()
        .withColumn("rank", F.sum("count").over(Window.orderBy(F.desc("uses"))))
    )
    cutoff = ranks.where(F.col("rank") <= limit).agg(F.min("uses")).first()[0]
    frequent_words = totals.where(F.col("uses") >= cutoff).select(
        -F.col("uses"), "word"
    )
    return [word for _, word in sorted(frequent_words.collect())]


def _find_candidates(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``(kind, start, value_start, end)`` for each match: fixed patterns first, then context patterns."""
    seen = set()
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                seen.add(match.span(1))
                yield kind, match.start(), *match.span(1)
    matches = (
        match
        for context in _CONTEXT_PATTERNS
        for match in re.finditer(context, text, re.ASCII)
    )
    for start, end in sorted({match.span(match.lastindex) for match in matches} - seen):
        yield HIGH_ENTROPY_KIND, start, start, end


def _find_secret_spans(
    text: str, word_ranks: Mapping[str, int], min_bits: float
) -> list[tuple]:
    spans = []
    for kind, start, value_start, end in sorted(
        _find_candidates(text), key=lambda candidate: candidate[1]
    ):
        segments = find_min_cost_segmentation(text[value_start:end], word_ranks)
        bits = sum(segment.bits for segment in segments)
        if kind != HIGH_ENTROPY_KIND or bits >= min_bits:
            spans.append(
                (
                    kind,
                    start,
                    value_start,
                    end,
                    bits,
                    "+".join(segment.kind for segment in segments),
                )
            )
    return spans


def _apply_secrets_udf(
    docs: DataFrame,
    words: Sequence[str] | None,
    min_bits: float,
    result_fn: Callable,
    result_type: pa.DataType,
) -> Column:
    """Return a column that applies ``result_fn`` to each text and its secret spans, or is null if there are none."""
    word_ranks = docs.sparkSession.sparkContext.broadcast(
        build_word_ranks(get_frequent_words(docs) if words is None else words)
    )
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in _SECRET_PATTERNS.values()), *_CONTEXT_PATTERNS]
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def find_secrets(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        # Arrow's linear-time regex engine filters out most texts before they reach Python.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            text = texts[row].as_py()
            if spans := _find_secret_spans(text, word_ranks.value, min_bits):
                results[row] = result_fn(text, spans)
        return pa.array(results, result_type)

    limit_arrow_batch_size(docs.sparkSession)
    return find_secrets("text")


def scan_secrets(
    docs: DataFrame, words: Sequence[str] | None = None, min_bits: float = 30.0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start and then by kind (assign, access, hex, costly).

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. An assignment's span includes its
    key, so ``value_start`` marks where the credential begins. ``bits`` is the credential's guessing cost, and
    ``shape`` is its minimum-cost segmentation, such as ``word+date``. ``words`` is the dictionary, most frequent
    first; by default it is built from the documents.

    A null or empty text gives an empty list. Rows with null or duplicate ids are preserved, other columns are
    ignored, and empty input gives empty output.
    """
    secrets = _apply_secrets_udf(
        docs, words, min_bits, lambda _, spans: spans, _SPANS_TYPE
    )
    return docs.select("doc_id", F.coalesce(secrets, F.array()).alias("secrets"))


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, value_start, end, *_ in spans
    ):
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    words: Sequence[str] | None = None,
    min_bits: float = 30.0,
    mask: str = "<redacted>",
) -> DataFrame:
    """Mask every secret that :func:`scan_secrets` finds in ``text``, preserving all rows and columns.

    Only the value of an assignment is masked, and overlapping secrets share one mask. Texts without secrets,
    including nulls, are unchanged.
    """
    redacted = _apply_secrets_udf(
        docs, words, min_bits, partial(_mask_spans, mask=mask), pa.string()
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))
