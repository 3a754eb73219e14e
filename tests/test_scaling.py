"""Tests for the scaling utilities, checked against single-machine reference implementations."""

import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pinkslip.scaling.components import connected_components
from pinkslip.scaling.concurrency import (
    for_each_table,
    coalesce_small_partitions,
    repartition_to_cores,
)
from pinkslip.scaling.joins import (
    fits_broadcast,
    join_lookup,
    prefilter_if_broadcastable,
)
from pinkslip.scaling.ordering import order_by_total_desc, rank_all, with_running_sum
from pinkslip.scaling.reuse import unique_scratch_path, get_scratch_dir
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    SimulatedJobFailure,
    assert_same_rows,
    create_df,
    settings,
    collect_tuples,
    values,
)


def get_largest_partition_share(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key and some keys are null."""
    keys = ["hot"] * 300 + [f"k{i % 90}" for i in range(290)] + [None] * 10
    return create_df(
        spark, "key string, id long", [(key, row_id) for row_id, key in enumerate(keys)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_join_matches_regular_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("other", 4), (None, 5)],
    )
    with settings(spark, LARGE_DATA_SPARK_CONF):
        assert_same_rows(
            join_lookup(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_SPARK_CONF):
        assert (
            get_largest_partition_share(
                join_lookup(skewed, skewed.select("key").distinct(), ["key"])
            )
            < 0.25
        )


def test_non_broadcast_lookup_join_supports_map_columns(spark, skewed):
    tagged_df = skewed.withColumn("tags", F.create_map(F.lit("key"), "key"))
    with settings(spark, LARGE_DATA_SPARK_CONF):
        joined_df = join_lookup(
            tagged_df, create_df(spark, "key string", [("hot",)]), ["key"]
        )
        assert values(joined_df, "tags") == [{"key": "hot"}] * 300


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        join_lookup(skewed, skewed, ["key"], "full")


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with settings(spark, {"spark.pinkslip.maxBroadcastBytes": "1000"}):
        assert fits_broadcast(create_df(spark, "x array<string>", [(["a"],)] * 10))
        assert not fits_broadcast(
            create_df(spark, "x array<string>", [(["a" * 1000],)])
        )


def test_prefilter_is_skipped_when_keys_exceed_broadcast_threshold(spark, skewed):
    keys_df = create_df(spark, "key string", [("hot",), ("hot",)])
    assert prefilter_if_broadcastable(skewed, keys_df).count() == 300
    with settings(spark, LARGE_DATA_SPARK_CONF):
        assert prefilter_if_broadcastable(skewed, keys_df) is skewed


def test_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=cores)
    assert repartition_to_cores(partitioned_df, "id") is partitioned_df
    assert (
        repartition_to_cores(
            spark.range(1000, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )


def test_running_sums_accumulate_across_range_partitions(spark, skewed):
    expected = []
    for key in set(values(skewed, "key")):
        ids = sorted(
            row_id for row_key, row_id in collect_tuples(skewed) if row_key == key
        )
        expected += [
            (key, *pair, sum(ids))
            for pair in zip(ids, itertools.accumulate(ids), strict=True)
        ]
    with settings(spark, LARGE_DATA_SPARK_CONF):
        assert_same_rows(
            with_running_sum(skewed, F.col("id"), [F.asc("id")], ["key"]), expected
        )


def test_full_ranking_avoids_skew_when_all_totals_tie(spark):
    tied_df = create_df(spark, "name int, total int", [(i, 7) for i in range(2000)])
    with settings(
        spark, LARGE_DATA_SPARK_CONF | {"spark.sql.shuffle.partitions": "24"}
    ):
        ranked_df = rank_all(tied_df, order_by_total_desc("total", "name"))
        assert_same_rows(ranked_df, [(i, 7, i + 1) for i in range(2000)])
        assert get_largest_partition_share(ranked_df.filter("rank > 0")) < 0.25


def get_components(spark, edges):
    return dict(
        collect_tuples(connected_components(create_df(spark, "a long, b long", edges)))
    )


def test_long_path_graph_forms_single_component(spark):
    nodes = random.Random(1).sample(range(200), 200)
    assert get_components(spark, itertools.pairwise(nodes)) == dict.fromkeys(
        range(1, 200), 0
    )


def test_connected_components_match_reference_on_random_graph(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(5, 5)]
    labels = list(range(300))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    assert get_components(spark, edges) == {
        node: label for node, label in enumerate(labels) if node != label
    }


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = unique_scratch_path(spark, "x")
    second_path = unique_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)


def test_coalesced_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism

    def get_partitions_per_core(rows_per_core):
        df = spark.range(rows_per_core * cores, numPartitions=10 * cores)
        return (
            coalesce_small_partitions(df, rows_per_core * cores).rdd.getNumPartitions()
            / cores
        )

    assert [
        get_partitions_per_core(row_count) for row_count in (10, 100_000, 1_000_000)
    ] == [1, 4, 10]


def test_for_each_table_raises_failure_after_other_actions_finish(skewed):
    completed_row_counts = []

    def count_or_fail(name, df):
        if name == "bad":
            raise SimulatedJobFailure
        completed_row_counts.append(df.count())

    with pytest.raises(SimulatedJobFailure):
        for_each_table({"bad": skewed, "good": skewed}, count_or_fail)
    assert completed_row_counts == [600]
