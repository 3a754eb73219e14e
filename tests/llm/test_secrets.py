"""Tests for password strength estimation and secret detection. All credentials are fake."""

import hashlib
import random
import re
from functools import cache

import pytest

from pinkslip.llm import guessing, queries
from pinkslip.llm.secret_scan import get_frequent_words, redact_secrets, scan_secrets
from pinkslip.llm.tables import DOCUMENTS
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, collect_tuples, values, append_to_table

WORD_RANKS = guessing.build_word_ranks()
HEX_SECRET = "0f3a9c1d7e5b2a8c4d6e1f90"


@pytest.mark.parametrize(
    ("value", "shape"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon14.07.1989", ["word", "date"]),
        ("xk9xk9xk9xk9", ["repeat"]),
        ("asdfghjklmonkey", ["walk", "word"]),
        ("g7#Vq2Lmsummer", ["brute", "word"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, shape):
    assert [
        segment.kind
        for segment in guessing.find_min_cost_segmentation(value, WORD_RANKS)
    ] == shape


def test_segmentation_has_minimum_cost():
    rng = random.Random(1)
    for _ in range(300):
        value = "".join(
            rng.choices(
                ["pass", "word", "1987", "0", "12", "aaa", "qwe", "rty", "Z", "é", "-"],
                k=5,
            )
        )
        matches, bits_per_char = list(
            guessing.find_pattern_matches(value, WORD_RANKS)
        ), guessing.bits_per_character(value)

        @cache
        def min_cost(
            start,
            matches=tuple(matches),
            bits_per_char=bits_per_char,
            length=len(value),
        ):
            candidates = [
                (end, bits_per_char * (end - start))
                for end in range(start + 1, length + 1)
            ]
            candidates += [
                (segment.end, segment.bits)
                for segment in matches
                if segment.start == start
            ]
            return min(
                (
                    bits + guessing.SEGMENT_BITS + min_cost(end)
                    for end, bits in candidates
                ),
                default=0,
            )

        segments = guessing.find_min_cost_segmentation(value, WORD_RANKS)
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )
        assert guessing.estimate_guess_bits(value, WORD_RANKS) == pytest.approx(
            min_cost(0)
        )


def test_flags_only_high_entropy_values_in_credential_contexts(spark):
    cases = {
        "the password is g7#Vq2Lm.": ["g7#Vq2Lm"],
        "pwd => 'k9 $x!Tq 4z'": ["k9 $x!Tq 4z"],
        "🚀 postgres://ada:Zx81%qLp@db.example/": ["Zx81%qLp"],
        "Authorization: Bearer eyJ0x.Qm9ndXM.k3J9": ["eyJ0x.Qm9ndXM.k3J9"],
        "run --passphrase Vb7q-Kd93x now": ["Vb7q-Kd93x"],
        "the password is required": [],
        "pwd: xxxxxxxxxxxxxxxx": [],
        "pwd = changeme2024": [],
        "the secret is friendship": [],
        "g7#Vq2Lm stands in no context": [],
    }
    result_df = scan_secrets(
        documents(spark, enumerate(cases)), ["friendship"]
    ).orderBy("doc_id")
    detected_secrets = [
        [text[span.start : span.end] for span in spans]
        for text, spans in zip(cases, values(result_df, "secrets"))
    ]
    assert detected_secrets == list(cases.values())


def find_fixed_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def test_fixed_patterns_match_reference_regexes_on_edge_case_rows(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "TOKEN",
        "to\u212aen",
        "api_key",
        "secret",
        ":",
        " = ",
        '"',
        "AKIA",
        "ABCDEF12",
        HEX_SECRET[:12],
        HEX_SECRET,
        "🚀",
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=14))) for doc_id in range(400)]
    rows += [
        (None, None),
        (1, ""),
        *[(2, f"token={HEX_SECRET}")] * 2,
        (3, f"{generate_text(150_000, 1)} {HEX_SECRET * 400}"),
    ]
    append_to_table(tmp_path, DOCUMENTS, rows)
    expected = []
    for doc_id, text in rows:
        spans = find_fixed_pattern_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )

    result_df = queries.document_secrets(spark, str(tmp_path))
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)
    for digest, spans in collect_tuples(result_df, "base_sha256", "spans"):
        fixed_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("costly")
        )
        assert hashlib.sha256(fixed_spans.encode()).hexdigest() == digest


def test_assignment_span_includes_key_but_only_value_is_scored(spark):
    [[span]] = values(
        scan_secrets(documents(spark, [(1, "é Token = 'dragon'")]), []), "secrets"
    )
    assert (span.kind, span.start, span.value_start, span.end, span.shape) == (
        "assign",
        2,
        11,
        17,
        "word",
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        f'🚀 token = "{HEX_SECRET}" é {HEX_SECRET}': '🚀 token = "*" é *',
        "secret: abcdef#Vq2Lm!": "secret: *",
    }
    cases |= {"": "", None: None, f"{HEX_SECRET}\n" * 3000: "*\n" * 3000}
    docs_df = documents(spark, enumerate(cases))
    assert_same_rows(
        redact_secrets(docs_df, mask="*"), documents(spark, enumerate(cases.values()))
    )


def test_dictionary_contains_frequent_lowercase_words(spark):
    docs_df = documents(
        spark,
        [(1, "été, (été) tea. Zx81q Tea a"), (2, None), (3, "été tea Zx81q rare a")],
    )
    assert get_frequent_words(docs_df, min_count=2) == ["été", "tea"]
    assert scan_secrets(docs_df.limit(0)).collect() == []
