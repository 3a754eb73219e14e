"""Data quality profiles and audits for raw events, cleaned events and late-arriving change feed data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pinkslip.jobs.analysis import audit_missing_metrics
from pinkslip.operators import audits, cleaning, corrections, profiling
from pinkslip.plans.inputs import load_clean_events, raw
from pinkslip.scaling.reuse import unique_scratch_path
from pinkslip.sources.tables import CHANGE_FEED


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw table."""
    return profiling.table_shape(raw(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's shape and each column's position, data type and non-null count."""
    return profiling.column_info(raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the ten largest raw events."""
    return profiling.preview(raw(spark, data_dir), largest="total_laid_off")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles for each raw numeric column."""
    return profiling.describe_numeric(raw(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns that contain nulls, sorted by null count descending."""
    return profiling.null_report(raw(spark, data_dir))


def missing_metrics_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows missing both headcount and percentage, and save ten examples."""
    return audit_missing_metrics(
        raw(spark, data_dir), unique_scratch_path(spark, "missing-metrics")
    )


def missing_metrics_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten raw rows missing both headcount and percentage."""
    return profiling.all_null_examples(raw(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its row count and parsed timestamp, if any."""
    return audits.audit_date_parsing(raw(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return industry, country and stage spelling variants with their row counts and canonical spellings."""
    return audits.category_spellings(raw(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each step of the two cleaning flows."""
    return audits.cleaning_funnel(raw(spark, data_dir))


def remaining_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that still contain nulls after the analysis flow."""
    return profiling.remaining_nulls(load_clean_events(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the cleaned events. Deduplication is skipped because it cannot affect the range."""
    return profiling.date_coverage(
        cleaning.standardize_for_analysis(raw(spark, data_dir))
    )


def flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly analysis and reporting totals, attributing differences to duplicates and truncation."""
    return audits.flow_reconciliation(raw(spark, data_dir))


def double_reported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with likely near-duplicate reports, and the resulting overcount."""
    return audits.double_reported_events(raw(spark, data_dir))


def restated_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly totals as of the end of January 2023 with the current totals."""
    return corrections.restated_monthly_totals(
        CHANGE_FEED.read(spark, data_dir), datetime(2023, 2, 1)
    )


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports entered within 1, 7 and 30 days of their event, per month."""
    return corrections.reporting_delays(CHANGE_FEED.read(spark, data_dir))
