"""Deduplication for streams with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_timestamp() -> Column:
    """Return the timestamp that identifies the current micro-batch. Spark logs it, so it is stable across replays.

    Timestamps are only compared for equality, so setting the clock back is safe. Two batches cannot share a
    millisecond, because each commits several files before the next starts.
    """
    return F.current_timestamp()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit one row per distinct key, in the micro-batch where the key first appears. Requires update output mode.

    ``agg_exprs`` are aggregates over the key's rows in that batch.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to the same task, whereas an aggregation
    combines duplicates map-side. A key is new as long as its first and latest batch are the same.
    """
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    aggregated = (
        stream.withColumn("_batch", batch_timestamp())
        .groupBy(*keys)
        .agg(is_new, *agg_exprs)
    )
    return aggregated.filter("_is_new").drop("_is_new")
