"""Queries over the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators import cleaning
from pinkslip.sources import deliveries


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from all files into one typed event table, regardless of header differences."""
    return deliveries.filter_accepted_events(
        deliveries.parse_records(deliveries.open_delivery(spark, data_dir))
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed records with their source file, raw text and rejection reason."""
    return deliveries.rejected(
        deliveries.parse_records(deliveries.open_delivery(spark, data_dir))
    )


def clean_for_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered events that have a date and a headcount, cleaned for the marts."""
    return cleaning.clean_for_reporting(read_csv_files(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's raw headers and their normalized column names."""
    return deliveries.header_columns(deliveries.open_delivery(spark, data_dir).files)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw string in the numeric columns with its frequency and parsed value, if any."""
    return deliveries.profile_numeric_parsing(deliveries.open_delivery(spark, data_dir))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per file that are malformed, have invalid numbers or dates, or are usable."""
    return deliveries.delivery_quality(deliveries.open_delivery(spark, data_dir))
