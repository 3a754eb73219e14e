"""The analysis pipeline and its standard reports."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators import analysis
from pinkslip.plans.inputs import load_clean_events, facts


def clean_for_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events that have a layoff metric, with nulls filled, dates parsed and text trimmed."""
    return load_clean_events(spark, data_dir)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 company and country pairs by total layoffs."""
    return analysis.top_companies(load_clean_events(spark, data_dir))


def totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 known countries by total layoffs."""
    return analysis.totals_by_country(load_clean_events(spark, data_dir))


def totals_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known industries, ordered by total layoffs descending."""
    return analysis.totals_by_industry(load_clean_events(spark, data_dir))


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 known industries by total layoffs."""
    return analysis.top_industries(load_clean_events(spark, data_dir))


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs and event count per year."""
    return analysis.yearly_totals(load_clean_events(spark, data_dir))


def rolling_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly layoffs and their three-month rolling sum."""
    return analysis.rolling_total(load_clean_events(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top country, company, year and months by layoffs, and the most and least severely hit industries."""
    return analysis.key_findings(facts(spark, data_dir))
