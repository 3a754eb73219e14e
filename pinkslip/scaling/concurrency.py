"""Partition sizing and concurrent actions that improve core utilization without creating tiny tasks."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

Result = TypeVar("Result")

# A few megabytes of rows. Below this, the overhead of launching a task and opening its output dominates.
_MIN_ROWS_PER_TASK = 25_000


def repartition_to_cores(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition across all cores before expensive work, skipping the shuffle if there are enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, unique_key)
    )


def coalesce_small_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached DataFrame's nearly empty partitions without a shuffle, keeping at least one per core.

    Scanning small files produces such partitions, and every later pass would launch a task for each one.
    """
    target_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _MIN_ROWS_PER_TASK),
    )
    return (
        df.coalesce(target_partitions)
        if df.rdd.getNumPartitions() > 2 * target_partitions
        else df
    )


def for_each_table(
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run ``action(name, table)`` concurrently for all tables and return the results by name.

    The final stages of an aggregation are too small to saturate a cluster, so the jobs run in parallel. Actions
    inherit the caller's job group and scheduler pool. All of them finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(table.sparkSession)(action), name, table
            )
            for name, table in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
