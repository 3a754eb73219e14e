"""Tests for the CNN toxicity classifier, its held-out accuracy and threshold calibration. Insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pinkslip.llm import queries, text_cnn
from pinkslip.llm.tables import LABELS
from pinkslip.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    fit_toxicity,
    classify_toxicity,
)
from pinkslip.llm.words import hash_words
from tests.llm.support import documents, generate_text
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    create_df,
    read_table,
    settings,
    collect_tuples,
)

SMALL_MODEL_SETTINGS = text_cnn.TextCnnConfig(table_bits=16, min_steps=80)


def rows_of(texts):
    return text_cnn.get_embedding_indices(
        hash_words(pa.array(texts)), SMALL_MODEL_SETTINGS.table_bits
    )


def test_gradients_match_finite_differences():
    sequences = rows_of([generate_text(12, seed) for seed in range(4)])
    fitted = text_cnn.train(
        sequences, [0, 1, 0, 1], SMALL_MODEL_SETTINGS._replace(min_steps=5)
    )
    model = text_cnn.TextCnn(
        *(weights.astype(float) for weights in vars(fitted).values())
    )
    dense_grads, row_indices, row_grads = model.gradients(sequences[1], 1)
    embedding_grad = np.zeros_like(model.table)
    np.add.at(embedding_grad, row_indices, row_grads)
    rng = np.random.default_rng(0)
    for weights, gradient in zip(
        [*model.dense(), model.table[1:]],
        [*dense_grads, embedding_grad[1:]],
        strict=True,
    ):
        delta = 1e-8 * rng.standard_normal(weights.shape)
        base_loss = np.logaddexp(0, -model.logit(sequences[1]))
        weights += delta
        assert np.logaddexp(0, -model.logit(sequences[1])) - base_loss == pytest.approx(
            np.vdot(gradient, delta), rel=1e-3
        )


def test_long_text_logit_is_independent_of_window_batch_size(monkeypatch):
    sequences = rows_of([generate_text(500, seed) for seed in range(2)])
    model = text_cnn.train(
        sequences, [0, 1], SMALL_MODEL_SETTINGS._replace(min_steps=5)
    )
    single_batch_logit = model.logit(sequences[0])
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 2)
    assert model.logit(sequences[0]) == pytest.approx(single_batch_logit, abs=1e-5)


def test_wide_filters_learn_word_order():
    rng = random.Random(1)
    filler = [
        " ".join(rng.choices(["so", "and", "well", "then", "very"], k=4))
        for _ in range(401)
    ]
    sequences = rows_of(
        [
            f"{filler[n]} {'you grump' if n % 2 else 'grump you'} {filler[n + 1]}"
            for n in range(400)
        ]
    )
    model = text_cnn.train(
        sequences[:300],
        [n % 2 for n in range(300)],
        SMALL_MODEL_SETTINGS._replace(min_steps=200),
    )
    assert [model.logit(sequence) > 0 for sequence in sequences[300:]] == [
        False,
        True,
    ] * 50


def test_classifies_held_out_documents_accurately(spark, medium_data):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table(medium_data, LABELS)
    }
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if labels_by_id.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.85 and np.mean(clean_preds) <= 0.03
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, medium_data).collect()
    }
    assert training_ids == labels_by_id.keys() - {row.doc_id for row in held_out}


def test_edge_case_scores_depend_only_on_full_text(spark):
    insult = "you snarglewort blorfhead snarglewort"
    training_rows = [
        (n, f"{generate_text(30, n)} {insult if n % 4 == 0 else ''}", "en")
        for n in range(160)
    ]
    edge_cases = [
        (900, f"{generate_text(120_000, 900)} {insult}"),
        (901, None),
        (902, "", "xx"),
        *[(None, training_rows[0][1])] * 2,
    ]
    docs_df = documents(spark, training_rows + edge_cases)
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [*((n, int(n % 4 == 0)) for n in range(160)), (0, 0), (1, None)],
    )
    limits = SampleLimits(documents=60, text_bytes=12_000)
    model = fit_toxicity(docs_df, labels_df, limits, SMALL_MODEL_SETTINGS)
    with settings(spark, LARGE_DATA_SPARK_CONF):
        assert np.array_equal(
            model.table,
            fit_toxicity(
                docs_df.repartition(5), labels_df, limits, SMALL_MODEL_SETTINGS
            ).table,
        )
        rows = classify_toxicity(docs_df, labels_df, model=model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == len(training_rows + edge_cases)
        and scores[None] == scores[0]
        and scores[901] == scores[902]
    )
    assert {row.doc_id for row in rows if row.rejected} == {
        *range(0, 160, 4),
        900,
        None,
    }


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_nothing_is_rejected_without_toxic_examples(spark, labels):
    docs_df = documents(spark, [(1, generate_text(20, 1)), (2, None)])
    assert (
        collect_tuples(
            classify_toxicity(
                docs_df, create_df(spark, "doc_id long, toxic int", labels)
            ),
            "rejected",
        )
        == [(False,)] * 2
    )


def test_calibration_adjusts_threshold_only_with_enough_supporting_labels(spark):
    samples = [
        ("high", 0.455, 0),
        ("high", 0.9, 1),
        ("low", 0.02, 0),
        ("low", 0.155, 1),
        (None, 0.1, 0),
        (None, 1.0, 1),
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*samples * 20, ("few", 0.6, 0)])
    ]
    scored_df = create_df(
        spark, "doc_id long, lang string, score double, toxic int", rows
    )
    thresholds_df = calibrate_thresholds(
        scored_df.drop("toxic"), scored_df.select("doc_id", "toxic"), 0.3
    )
    assert dict(collect_tuples(thresholds_df)) == {
        "high": 0.46,
        "low": 0.15,
        None: 0.3,
        "few": 0.3,
    }
