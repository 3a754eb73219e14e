"""Tests for deterministic shuffling and sharding."""

import statistics
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pinkslip.llm import queries
from pinkslip.llm.sharding import assign_shards, permute_index, write_shards
from pinkslip.llm.tables import DOCUMENTS
from tests.llm.support import documents
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_same_rows,
    simulate_executor_loss,
    settings,
    collect_tuples,
    values,
    append_to_table,
)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 962])
def test_permutation_is_bijective_and_round_trips(spark, count):
    permuted_df = spark.range(count).withColumn(
        "position", permute_index(F.col("id"), count, 7)
    )
    rows = collect_tuples(
        permuted_df.withColumn(
            "back", permute_index(F.col("position"), count, 7, inverse=True)
        )
    )
    assert sorted(position for _, position, _ in rows) == list(range(count))
    assert all(original == restored for original, _, restored in rows)


def test_permuted_indices_stay_in_range_for_large_row_count(spark):
    count = 10**12 + 1
    permuted_df = spark.range(count - 50, count).withColumn(
        "position", permute_index(F.col("id"), count, 0)
    )
    assert all(0 <= position < count for position in values(permuted_df, "position"))
    assert values(
        permuted_df, permute_index(F.col("position"), count, 0, inverse=True)
    ) == list(range(count - 50, count))


def test_different_seeds_produce_uncorrelated_permutations(spark):
    first_order, second_order = (
        values(spark.range(5000), permute_index(F.col("id"), 5000, seed))
        for seed in (1, 2)
    )
    for other_order in (range(5000), second_order, first_order[1:] + first_order[:1]):
        assert abs(statistics.correlation(first_order, list(other_order))) < 0.05


def test_edge_case_rows_get_balanced_shards_regardless_of_partitioning(spark):
    rows = [
        *((doc_id, f"text {doc_id}") for doc_id in range(60)),
        *[(5, "copy")] * 30,
        (None, None),
        (None, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"tags": F.create_map(F.lit("a"), "text"), "shard": F.lit("old")}
    )
    with settings(spark, LARGE_DATA_SPARK_CONF):
        sharded_df = assign_shards(docs_df.repartition(5), "doc_id", 7)
        simulate_executor_loss(spark)
    assert sorted(
        slot * 7 + shard for shard, slot in collect_tuples(sharded_df, "shard", "slot")
    ) == list(range(len(rows)))
    assert Counter(collect_tuples(sharded_df, "doc_id", "text")) == Counter(rows)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert_same_rows(
        sharded_df.drop("tags"),
        assign_shards(docs_df.orderBy(F.desc("text")), "doc_id", 7).drop("tags"),
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with settings(spark, LARGE_DATA_SPARK_CONF):
        write_shards(assign_shards(spark.range(90), "id", 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


@pytest.mark.parametrize("texts", [[], [None, "", "né" * 500_000]])
def test_document_size_and_checksum_use_utf8_bytes(spark, tmp_path, texts):
    append_to_table(tmp_path, DOCUMENTS, enumerate(texts))
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text_bytes) + 16, zlib.crc32(text_bytes), "rows", None)
        for doc_id, text_bytes in enumerate(encoded_texts)
    ]
    assert_same_rows(
        queries.document_shards(spark, str(tmp_path)).drop("shard", "slot"), expected
    )
