"""The five semantic layer views and the ranked exports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators import rankings, views
from pinkslip.plans.inputs import facts


def fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events that have a date and a headcount, with calendar columns."""
    return facts(spark, data_dir)


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event count, layoff size, date range and percentage laid off by company, country and industry."""
    return views.company_summary(facts(spark, data_dir))


def industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event count, companies affected, layoff size, percentage laid off and date range by industry."""
    return views.industry_summary(facts(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event count, companies affected, total layoffs and share of global layoffs by country."""
    return views.country_summary(facts(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly layoffs and the three-month rolling average."""
    return views.monthly_trend(facts(spark, data_dir))


def ranked_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 (company, country, industry) groups by layoffs."""
    return rankings.ranked_companies(facts(spark, data_dir))


def ranked_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all countries in rank order, with their share of global layoffs."""
    return rankings.ranked_countries(facts(spark, data_dir))


def ranked_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all industries in rank order, with layoff size and percentage laid off."""
    return rankings.ranked_industries(facts(spark, data_dir))


def ranked_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all funding stages in rank order, with layoff size and company shutdowns."""
    return rankings.ranked_stages(facts(spark, data_dir))


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly layoffs and the year-over-year change."""
    return rankings.yearly_change(facts(spark, data_dir))


def monthly_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend in chronological order, using the export's column names."""
    return rankings.monthly_rolling(facts(spark, data_dir))
