"""Time-based holdout split shared by the imputation models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.dates import timestamp_literal, parse_date
from pinkslip.functions.rows import named
from pinkslip.operators.cleaning import drop_duplicate_rows
from pinkslip.scaling.reuse import stage_as_parquet, with_columns_once


def split_by_time(
    raw: DataFrame, has_label: Column, cutoff: datetime, training_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct dated events into a training set and a scoring set.

    The training set holds labelled events before ``cutoff``. The scoring set holds the rest: unlabelled
    events, and recent events held out for evaluation. Training rows make up most of the table,
    so only their ``training_cols`` are stored and returned.
    """
    is_before_cutoff = parse_date(F.col("date")) < timestamp_literal(cutoff)
    events = with_columns_once(
        drop_duplicate_rows(raw), {"_is_early": is_before_cutoff}
    )
    is_training = F.col("_is_early") & F.coalesce(has_label, F.lit(False))
    projection = (
        (
            named(name)
            if name in training_cols
            else F.when(~is_training, named(name)).alias(name)
        )
        for name in raw.columns
    )
    dated = events.filter(F.col("_is_early").isNotNull()).select(
        *projection, is_training.alias("_teaches")
    )
    staged = stage_as_parquet(dated, "dated-events")
    return staged.filter("_teaches").select(*training_cols), staged.filter(
        "NOT _teaches"
    ).drop("_teaches")
