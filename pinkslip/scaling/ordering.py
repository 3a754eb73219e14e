"""Ranking and running sum implementations for different data volumes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.scaling.reuse import checkpoint_reliably

# Largest N for which Spark pushes a per-group top-N limit below the shuffle.
MAX_TOP_N = 1000


def order_by_total_desc(total_col: str, *tiebreakers: str) -> list[Column]:
    """Return the sort order used by all rankings: total descending, tiebreakers ascending, nulls last."""
    return [
        F.desc_nulls_last(total_col),
        *(F.asc_nulls_last(name) for name in tiebreakers),
    ]


def row_number_by(
    order_by: Sequence[Column], partition_by: Sequence[str] = ()
) -> Column:
    """Return the 1-based row number. One task sorts each group, so groups must be small or limited to a top N."""
    return (
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .cast("long")
    )


def rank_small_table(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``rank`` and sort by it. For small inputs, such as one row per country or industry, or a top-N result."""
    return df.withColumn("rank", row_number_by(order_by)).orderBy("rank")


def rank_top(
    df: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, with their ``rank``.

    Each task keeps only its local top rows, which avoids sorting or shuffling the full table.
    """
    if not partition_by:
        return rank_small_table(df.orderBy(*order_by).limit(limit), order_by)
    # Spark pushes the limit below the shuffle only if the filter is on the uncast row number.
    ranked = df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked.filter(F.col("rank") <= limit).withColumn(
        "rank", F.col("rank").cast("long")
    )


def rank_all(
    df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, overall or per group, scaling to tables and groups of any size."""
    running_counts = with_running_sum(df, F.lit(1), order_by, partition_by)
    return running_counts.withColumnRenamed("running_sum", "rank").drop("group_sum")


def with_running_sum(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_sum``, the cumulative sum of ``value``, and ``group_sum``, the total for the group.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned evenly, each
    partition is summed independently, and the subtotals of preceding partitions are added as an offset. Spark
    samples the data to pick range boundaries, so a checkpoint keeps them consistent across both passes.
    """
    repartitioned = df.repartitionByRange(*partition_by, *order_by)
    checkpointed = checkpoint_reliably(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    join_key = F.struct(*partition_by, "_range").alias("_piece")

    group_window = Window.partitionBy(*partition_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = checkpointed.groupBy(*partition_by, "_range").agg(
        F.sum(value).alias("_subtotal")
    )
    offsets = subtotals.select(
        join_key,
        F.coalesce(F.sum("_subtotal").over(preceding_window), F.lit(0)).alias(
            "_carried"
        ),
        F.sum("_subtotal").over(group_window).alias("group_sum"),
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = (F.col("_carried") + F.sum(value).over(running_window)).alias(
        "running_sum"
    )
    return (
        checkpointed.select("*", join_key)
        .join(offsets, "_piece")
        .select(*df.columns, running_sum, "group_sum")
    )
