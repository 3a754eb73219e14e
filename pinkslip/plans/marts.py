"""Reporting marts built from the raw events, and the chart datasets derived from them."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators import marts
from pinkslip.plans.inputs import load_reporting_events
from pinkslip.scaling.reuse import unique_scratch_path
from pinkslip.sources.csv_marts import load_marts, write_marts


def mart_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact mart as the report loads it: written to CSV and read back with its declared schema."""
    output_dir = unique_scratch_path(spark, "marts")
    write_marts(
        spark,
        {"mart_fact": marts.mart_fact(load_reporting_events(spark, data_dir))},
        output_dir,
    )
    return load_marts(spark, output_dir, ["mart_fact"])["mart_fact"]


def mart_company_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 companies by layoffs, each with its most frequent industry and country."""
    return marts.mart_company_rankings(load_reporting_events(spark, data_dir))


def full_company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company rankings mart without the top-N limit."""
    return marts.full_company_ranking(load_reporting_events(spark, data_dir))


def mart_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country with its share of global layoffs and its rank."""
    return marts.mart_country_summary(load_reporting_events(spark, data_dir))


def mart_industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every industry with its layoff size, percentage laid off and rank."""
    return marts.mart_industry_summary(load_reporting_events(spark, data_dir))


def mart_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly layoffs, companies and countries affected, and year-over-year growth."""
    return marts.mart_yearly_trend(load_reporting_events(spark, data_dir))


def mart_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly layoffs and the three-month rolling average, with its peak flagged."""
    return marts.mart_rolling_trend(load_reporting_events(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries for the bar chart, flagging the top five for the donut chart."""
    return marts.top_countries(mart_country_summary(spark, data_dir))


def frequency_vs_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and average event size for each industry."""
    return marts.frequency_vs_severity(mart_industry_summary(spark, data_dir))
