"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import pytest

from pinkslip.llm import queries
from pinkslip.llm.search import TilingConfig, top_k
from pinkslip.llm.tables import EMBEDDINGS
from tests.llm.support import add_clashing_columns
from tests.support import assert_same_rows, create_df, read_table, append_to_table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(query_ids, vectors, k, exclude_self=True):
    rows = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id for vec_id in vectors if vec_id != query_id or not exclude_self
        ]
        scores = {
            vec_id: sum(
                x * y for x, y in zip(vectors[query_id], vectors[vec_id], strict=False)
            )
            for vec_id in candidate_ids
        }
        scores = {
            vec_id: max(min(score, 2**63 - 1), -(2**63))
            for vec_id, score in scores.items()
        }
        top_ids = sorted(candidate_ids, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("largest", "skip_own"), [(1, True), (10**5, False), (10**9, True), (10**10, True)]
)
def test_top_k_is_exact_with_many_tiles_and_deep_merge_tree(spark, largest, skip_own):
    rng = random.Random(largest)
    lengths = rng.choices([0, 3, 4, 4], k=90)
    vectors = {
        vec_id: [rng.randint(-largest, largest) for _ in range(length)]
        for vec_id, length in enumerate(lengths)
    }
    vectors_df = add_clashing_columns(create_df(spark, VECTOR_SCHEMA, vectors.items()))
    result_df = top_k(
        vectors_df.filter("vec_id < 25"),
        vectors_df,
        4,
        skip_own,
        TilingConfig(30, 35, 20, 3),
    )
    assert_same_rows(result_df, brute_force_knn(range(25), vectors, 4, skip_own))


def test_matches_brute_force_on_sample_data(spark, small_data):
    rows = read_table(small_data, EMBEDDINGS)
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_knn(
        [vec_id for vec_id in vectors if vec_id % 50 == 0], vectors, 5
    )
    assert_same_rows(queries.nearest_vectors(spark, small_data), expected)


def test_skips_invalid_vectors_and_deduplicates_rows(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (2, [math.nan, 1.0]),
        (3, [1.0, -math.inf]),
        (None, [9.0, 9.0]),
    ]
    append_to_table(
        tmp_path,
        EMBEDDINGS,
        [*invalid_rows, *[(0, [1.0, -0.001]), (1, [0.5, 0.5])] * 2, (4, [3e38, 0.0])],
    )
    expected = [(0, 1, 4, 2**63 - 1), (0, 2, 1, 256 * 128 - 128)]
    assert_same_rows(queries.nearest_vectors(spark, str(tmp_path)), expected)


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    for queries_df, candidates_df in (
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries_df, candidates_df, 5).collect() == []
