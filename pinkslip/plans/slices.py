"""Self-serve slices, run with default parameters and for all saved analyst requests."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators import saved_requests, slices
from pinkslip.plans.inputs import facts, load_facts_for_years
from pinkslip.sources.tables import SLICE_REQUESTS

YEARS = (2022, 2023)


def slice_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten Hardware companies by layoffs."""
    return slices.slice_by_sector(facts(spark, data_dir), "Hardware", top_n=10)


def slice_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layoffs in the United States by industry, for 2022 and 2023."""
    return slices.slice_by_region(
        load_facts_for_years(spark, data_dir, *YEARS), "United States", *YEARS
    )


def slice_by_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly layoffs and companies affected by industry for 2022 and 2023."""
    return slices.slice_by_timeline(
        load_facts_for_years(spark, data_dir, *YEARS), *YEARS
    )


def slice_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly company totals for 2022 and 2023 in countries whose name starts with "United"."""
    return slices.slice_combined(
        load_facts_for_years(spark, data_dir, *YEARS), "%", "united%", *YEARS
    )


def slice_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothed monthly trend of Hardware in the United States."""
    return slices.slice_rolling_trend(
        facts(spark, data_dir), "United States", "hardware"
    )


def requested_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top companies in each saved request's industry, limited to its ``top_n``."""
    requests = SLICE_REQUESTS.read(spark, data_dir)
    return saved_requests.requested_sector_leaders(facts(spark, data_dir), requests)


def requested_slice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, company count and total layoffs for each saved request."""
    requests = SLICE_REQUESTS.read(spark, data_dir)
    return saved_requests.requested_slice_totals(facts(spark, data_dir), requests)
