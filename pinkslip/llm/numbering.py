"""Assign global row numbers in sort order without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.scaling.reuse import checkpoint_reliably


def with_row_identity(df: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct and add a unique ``copy`` ID to distinguish duplicates.

    The struct prevents column name collisions. The IDs are checkpointed so that they are stable across task
    retries.
    """
    return checkpoint_reliably(
        df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("copy")
        )
    )


def tie_breakers() -> list[Column]:
    """Return sort keys that define a total order on the output of :func:`with_row_identity`.

    Rows are ordered by a content hash, which works for any column type, and then by ``copy``.
    """
    return [F.xxhash64(F.col("row").cast("string")), F.col("copy")]


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into evenly sized range partitions.

    Adds ``range`` (the partition ID) and ``place`` (an ID that is consecutive within each partition). Spark samples
    the data to choose range boundaries, so the result is checkpointed to keep them stable across later passes.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    return checkpoint_reliably(indexed_df)


def with_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, zero-based ``row_number``. Only one summary row per partition is gathered and broadcast."""
    indexed_df = range_partition_and_sort(df, order_by)
    partition_stats = indexed_df.groupBy("range").agg(
        F.count("*").alias("rows"), F.min("place").alias("first")
    )
    preceding_row_count = F.sum("rows").over(Window.orderBy("range")) - F.col("rows")
    partition_offsets = partition_stats.select(
        "range", (preceding_row_count - F.col("first")).alias("shift")
    )
    row_number = (F.col("place") + F.col("shift")).alias("row_number")
    return indexed_df.join(F.broadcast(partition_offsets), "range").select(
        *df.columns, row_number
    )
