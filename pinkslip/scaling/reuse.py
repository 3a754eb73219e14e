"""Checkpointing, staging and caching helpers that avoid recomputation."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory for intermediate data, shared by all executors.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="pinkslip-")
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the scratch directory so they survive executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_aggregate(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate, marking a single-partition result so Spark can group and sort it without a shuffle."""
    checkpointed = checkpoint_reliably(rows)
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def stage_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Stage the rows as Parquet in the scratch directory. Unlike a checkpoint, this supports column pruning."""
    staging_dir = unique_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    Columns produced by a single-row generator are not inlined, while filters on all other columns are still
    pushed down to the scan.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    exploded = rows.select("*", F.explode(F.array(values)).alias("_once"))
    return exploded.withColumns({name: F.col("_once")[name] for name in columns}).drop(
        "_once"
    )
