"""Individual cleaning steps, applied in isolation to show their effect on the raw events."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip import schemas
from pinkslip.operators import cleaning
from pinkslip.plans.inputs import raw


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw events."""
    return cleaning.drop_duplicate_rows(raw(spark, data_dir))


def drop_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw events where both headcount and percentage are null."""
    return cleaning.drop_all_null(raw(spark, data_dir))


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw events with a non-null headcount and a non-null date string."""
    return cleaning.require_not_null(raw(spark, data_dir), ["date", "total_laid_off"])


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing industry, country and stage values in the raw events with ``Unknown``."""
    return cleaning.fill_categories(raw(spark, data_dir))


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing ``funds_raised`` values in the raw events with 0."""
    return cleaning.fill_numeric(raw(spark, data_dir), ["funds_raised"])


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all string columns in the raw events."""
    return cleaning.strip_strings(raw(spark, data_dir))


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate headcounts in the raw events to integers."""
    return cleaning.truncate_to_int(raw(spark, data_dir))


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw event dates and add year and month columns."""
    return cleaning.add_calendar(cleaning.parse_dates(raw(spark, data_dir)))


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact mart columns that already exist in the raw events."""
    return cleaning.select_existing(raw(spark, data_dir), schemas.MART_FACT.names)
