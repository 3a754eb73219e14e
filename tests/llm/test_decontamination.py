"""Tests for greedy string tiling and benchmark contamination detection against a brute-force reference."""

import random
from itertools import product

import numpy as np
import pytest

from pinkslip.llm import decontamination
from pinkslip.llm.tables import BENCHMARK
from pinkslip.llm.tiling import greedy_string_tiling
from tests.llm.support import documents, generate_text, add_clashing_columns
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    create_df,
    simulate_executor_loss,
    settings,
    collect_tuples,
)


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_start, doc_start):
        length = 0
        while (
            item_start + length < len(item)
            and doc_start + length < len(doc)
            and item[item_start + length] == doc[doc_start + length]
        ):
            length += 1
        return length

    while item and doc:
        item_start, doc_start = max(
            product(range(len(item)), range(len(doc))),
            key=lambda starts: match_length(*starts),
        )
        if (max_length := match_length(item_start, doc_start)) < min_match:
            break
        tiles.append((item_start, doc_start, max_length))
        (
            item[item_start : item_start + max_length],
            doc[doc_start : doc_start + max_length],
        ) = ["item tile"] * max_length, ["doc tile"] * max_length
    return tiles


def run_contamination_check(spark, rows, items, **options):
    benchmark_df = add_clashing_columns(create_df(spark, BENCHMARK.schema, items))
    return decontamination.detect_contamination(
        documents(spark, rows), benchmark_df, **options
    )


def test_tiling_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        item = rng.choices(range(1, rng.randint(2, 5)), k=rng.randint(0, 45))
        spans = [sorted(rng.choices(range(46), k=2)) for _ in range(3)]
        doc = [word for start, end in spans for word in item[start:end]]
        min_match = rng.choice([1, 2, 3, 5, 20])
        actual = greedy_string_tiling(
            np.array(item, np.uint64), np.array(doc, np.uint64), min_match
        )
        assert actual == reference_tiles(item, doc, min_match)


def test_detects_reordered_and_recased_items_but_ignores_short_quotes(spark):
    item = generate_text(40, 1).split()
    first = " ".join(item[:10])
    second = " ".join(item[10:25])
    third = " ".join(item[25:])
    rows = [
        (1, f"{generate_text(150_000, 2)} {' '.join(item)}"),
        (
            2,
            f"{third.upper()}. {generate_text(7, 3)} “{first}” — {second.replace(' ', ', ')}",
        ),
        (3, f"{second} {generate_text(30, 4)} {second}"),
        (4, " ".join(reversed(item))),
        (5, None),
        (6, ""),
        *[(None, f"{first} {second}")] * 2,
    ]
    result_df = run_contamination_check(
        spark, rows, [*[(7, " ".join(item))] * 2, (8, None), (9, item[0])]
    )
    assert_same_rows(
        result_df,
        [
            (1, True, 1, 7, 1.0, [(0, 150_000, 40)]),
            (2, True, 1, 7, 1.0, [(0, 22, 25), (25, 0, 15)]),
            *((doc_id, False, 0, None, 0.0, None) for doc_id in range(3, 7)),
            *[(None, True, 1, 7, 0.625, [(0, 0, 25)])] * 2,
        ],
    )


@pytest.mark.parametrize("filter_bits", [1, 22])
def test_excerpting_and_pruning_cause_no_false_negatives(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(2)
    items, docs = (
        [rng.choices("abcde", k=rng.randint(3, max_words)) for _ in range(30)]
        for max_words in (16, 40)
    )
    expected = []
    for doc_id, doc in enumerate(docs):
        coverages = [
            sum(tile[2] for tile in reference_tiles(item, doc, 3)) / len(item)
            for item in items
        ]
        above_threshold = [coverage for coverage in coverages if coverage >= 0.7]
        expected.append(
            (
                doc_id,
                len(above_threshold),
                coverages.index(max(above_threshold)) if above_threshold else None,
                max(above_threshold, default=0.0),
            )
        )
    assert 5 < sum(row[1] > 0 for row in expected) < 25

    with settings(spark, LARGE_DATA_SPARK_CONF):
        tables = (enumerate(map(" ".join, texts)) for texts in (docs, items))
        result_df = run_contamination_check(
            spark, *tables, min_match=3, min_coverage=0.7
        )
        simulate_executor_loss(spark)
        assert_same_rows(result_df.drop("contaminated", "tiles"), expected)


def test_phrase_shared_by_all_items_yields_no_candidate_pairs(spark):
    items = [
        (item_id, 12, start, start if start < 2 else 100 * item_id + start)
        for item_id in (1, 2, 3)
        for start in range(9)
    ]
    item_seeds_df = create_df(
        spark, "item long, words int, start int, seed long", items
    )
    doc_seeds_df = create_df(
        spark, "doc long, seed long", [*product(range(20), (0, 1)), (7, 202)]
    )
    assert collect_tuples(
        decontamination._find_candidate_pairs(doc_seeds_df, item_seeds_df, 4, 0.5),
        "doc",
        "item",
    ) == [(7, 2)]


def test_shared_instructions_still_count_towards_coverage(spark):
    instruction = generate_text(9, 1)
    questions = [generate_text(11, seed) for seed in range(2, 8)]
    rows = [
        (1, instruction),
        (2, f"{instruction} {questions[3].split()[0]}"),
        (3, questions[5]),
    ]
    result_df = run_contamination_check(
        spark, rows, enumerate(f"{instruction} {question}" for question in questions)
    )
    assert_same_rows(
        result_df.select("doc_id", "item_id", "coverage"),
        [(1, None, 0.0), (2, 3, 0.5), (3, 5, 0.55)],
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_tuples(
        run_contamination_check(spark, [(1, generate_text(9, 1))], []),
        "doc_id",
        "contaminated",
    ) == [(1, False)]
