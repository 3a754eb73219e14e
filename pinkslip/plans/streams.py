"""Streaming tables, each starting from empty state and processing all available input."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.scaling.reuse import unique_scratch_path
from pinkslip.sources.tables import CHANGE_FEED, DELIVERED_RECORDS, RAW_EVENTS
from pinkslip.streaming.deliveries import LiveDeliveredFacts
from pinkslip.streaming.events import (
    LiveCleanTable,
    LiveCompanyRankings,
    LiveCountrySummary,
    LiveRollingTrend,
)
from pinkslip.streaming.feed import LiveCorrectedTotals, LiveFeedMonitor


def stream_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean table, dropping duplicates no matter how late they arrive."""
    table = LiveCleanTable(spark, unique_scratch_path(spark, "clean-table"))
    return table.catch_up(RAW_EVENTS.stream(spark, data_dir))


def stream_delivered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream delivered records into reporting facts, quarantining malformed records."""
    table = LiveDeliveredFacts(
        spark, unique_scratch_path(spark, "delivered-facts"), data_dir
    )
    return table.catch_up(DELIVERED_RECORDS.stream(spark, data_dir))


def stream_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the monthly rolling trend mart and its peak, including late-arriving events."""
    table = LiveRollingTrend(spark, unique_scratch_path(spark, "rolling-trend"))
    return table.catch_up(RAW_EVENTS.stream(spark, data_dir))


def stream_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the country summary mart with exact distinct company counts."""
    table = LiveCountrySummary(spark, unique_scratch_path(spark, "country-summary"))
    return table.catch_up(RAW_EVENTS.stream(spark, data_dir))


def stream_company_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ranking of the top 30 companies by layoffs."""
    table = LiveCompanyRankings(spark, unique_scratch_path(spark, "company-rankings"))
    return table.catch_up(RAW_EVENTS.stream(spark, data_dir))


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream totals by industry and year, applying all corrections and retractions."""
    table = LiveCorrectedTotals(spark, unique_scratch_path(spark, "corrected-totals"))
    return table.catch_up(CHANGE_FEED.stream(spark, data_dir))


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily volume and completeness metrics for the change feed."""
    table = LiveFeedMonitor(spark, unique_scratch_path(spark, "feed-monitor"))
    return table.catch_up(CHANGE_FEED.stream(spark, data_dir))
