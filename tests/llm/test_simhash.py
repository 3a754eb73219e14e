"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from pinkslip.llm import queries
from pinkslip.llm.simhash import (
    compute_fingerprints,
    find_fingerprint_edges,
    near_duplicates,
)
from pinkslip.llm.tables import DOCUMENTS
from tests.llm.support import documents, generate_text
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    create_df,
    simulate_executor_loss,
    read_table,
    settings,
    collect_tuples,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * bits[position::64].count("1") > len(shingles)]
            for position in range(64)
        ),
        2,
    )


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "two Words",
        "ÉÀ a\xa0b\x1cc\vd\fe",
        "a b c d e",
        "x " * 9,
        generate_text(140_000, 1),
    ]
    fingerprints = dict(
        collect_tuples(compute_fingerprints(documents(spark, enumerate(texts))))
    )
    assert [fingerprints[doc_id] & UINT64_MASK for doc_id in range(len(texts))] == [
        reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_variants"),
    [(4, 2_000_000), (4, 4_000), (3, 2_000_000), (1, 100)],
)
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, cell_variants
):
    rng = random.Random(max_distance)
    fingerprints = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    similar_pairs = [
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    ]

    distinct_df = create_df(spark, "fingerprint long", zip(signed))
    edges = collect_tuples(
        find_fingerprint_edges(distinct_df, max_distance, cell_variants)
    )
    assert len(edges) == len(set(edges)) and all(
        0 < hamming_distance(*edge) <= max_distance for edge in edges
    )
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, similar_pairs)


def test_near_duplicate_groups_match_brute_force(spark, medium_data):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table(medium_data, DOCUMENTS)
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, medium_data), expected)


def test_grouping_handles_identical_texts_nulls_and_duplicate_rows(spark):
    text = generate_text(3000, 2)
    rows = [
        *((doc_id, text) for doc_id in range(10, 40)),
        (9, text + " more"),
        (None, text),
        (None, "alone"),
    ]
    rows += [(50, None), (51, ""), (60, "twice"), (60, "twice")]
    with settings(spark, LARGE_DATA_SPARK_CONF):
        groups_df = near_duplicates(documents(spark, rows)).drop("fingerprint")
        simulate_executor_loss(spark)
        expected_edge_cases = [
            (None, 9),
            (None, None),
            (50, 50),
            (51, 50),
            (60, 60),
            (60, 60),
        ]
        assert_same_rows(
            groups_df, [*((doc_id, 9) for doc_id in range(9, 40)), *expected_edge_cases]
        )
