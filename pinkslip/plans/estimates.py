"""Sketch-based approximate queries and model-based imputation of missing values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pinkslip.models import headcount, industry
from pinkslip.operators import sketches
from pinkslip.plans.inputs import raw, load_reporting_events
from pinkslip.scaling.reuse import stage_as_parquet

# Training cutoff. Later events are held out for model evaluation.
LEARN_BEFORE = datetime(2025, 1, 1)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of each raw numeric column per industry, with a rank error of at most 0.1%."""
    return sketches.approx_quartiles(raw(spark, data_dir))


def approx_companies_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies over the industry and year cube by merging stored sketches."""
    stored_sketches = stage_as_parquet(
        sketches.company_sketches(load_reporting_events(spark, data_dir)),
        "company-sketches",
    )
    return sketches.approx_companies_affected(stored_sketches)


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with at least 0.5% of the raw events, without computing a count for every company."""
    return sketches.approx_frequent_companies(raw(spark, data_dir))


def estimate_missing_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the headcount for events that lack one or are in the holdout set."""
    return headcount.estimate_missing_headcount(raw(spark, data_dir), LEARN_BEFORE)


def predict_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the industry for events that lack one or are in the holdout set."""
    return industry.predict_missing_industry(raw(spark, data_dir), LEARN_BEFORE)
