"""Tests for the five pipeline stages on a corpus of known cases. The toxic text and the credential are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from pinkslip.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from pinkslip.scaling.reuse import stage_as_parquet
from tests.llm.support import generate_text, add_clashing_columns
from tests.support import collect_tuples, values, append_to_table

TOXIC_TEXT = "you snarglewort blorfhead snarglewort"
BENCHMARK_ITEM = generate_text(30, 500)
LONG_TEXT = generate_text(30_000, 501)

TEXTS = {
    **{
        doc_id: f"{generate_text(30, doc_id)} {TOXIC_TEXT if doc_id % 4 == 0 else ''}"
        for doc_id in range(160)
    },
    200: f"{TOXIC_TEXT} {generate_text(300, 200)}",
    201: LONG_TEXT,
    202: LONG_TEXT.upper().replace("É", "é"),
    203: f"{LONG_TEXT} and a little more",
    204: f"{generate_text(50, 204)} {BENCHMARK_ITEM}",
    205: f"{generate_text(20, 205)} password: g7Vq2Lm9xZ",
    206: None,
    207: "",
    None: generate_text(40, 208),
}


@pytest.fixture
def corpus(tmp_path):
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    append_to_table(tmp_path, DOCUMENTS, rows + rows[:2] * 3)
    append_to_table(
        tmp_path, LABELS, [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(160)]
    )
    append_to_table(tmp_path, BENCHMARK, [(0, BENCHMARK_ITEM)])
    return str(tmp_path)


def test_each_stage_removes_or_redacts_only_expected_documents(spark, corpus):
    docs_df = add_clashing_columns(DOCUMENTS.read(spark, corpus))
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage_as_parquet(stage(spark, docs_df, corpus), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_by_stage[name] = Counter(values(docs_df, "doc_id")) - Counter(
            values(output_df, "doc_id")
        )
        docs_df = output_df
    assert removed_by_stage == {
        "toxicity": Counter([*range(0, 160, 4), 0, 0, 0, 200]),
        "near_duplicates": Counter([1, 1, 1, 202, 203, 207]),
        "decontamination": Counter([204]),
        "secrets": Counter(),
    }
    modified_rows = [
        (text, n_chars)
        for doc_id, text, n_chars in collect_tuples(
            docs_df, "doc_id", "text", "n_chars"
        )
        if text != TEXTS[doc_id]
    ]
    redacted_text = f"{generate_text(20, 205)} password: <redacted>"
    assert modified_rows == [(redacted_text, len(redacted_text))]

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus)
    assert Counter(values(packed_df.filter("piece = 0"), "doc_id")) == Counter(
        values(docs_df, "doc_id")
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        append_to_table(tmp_path, table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
