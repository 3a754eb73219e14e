"""Load events from a data directory at each processing stage used as query input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.functions.dates import parse_date
from pinkslip.operators.cleaning import clean_for_analysis, clean_for_reporting
from pinkslip.operators.views import fact_view
from pinkslip.sources.tables import RAW_EVENTS


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events."""
    return RAW_EVENTS.read(spark, data_dir)


def load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events and clean them for analysis."""
    return clean_for_analysis(raw(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean events that have a date and a headcount."""
    return fact_view(load_clean_events(spark, data_dir))


def load_facts_for_years(
    spark: SparkSession, data_dir: str, year_start: int, year_end: int
) -> DataFrame:
    """Load the facts for a year range. Duplicates share a date, so it is safe to filter before the shuffle."""
    in_year_range = F.year(parse_date(F.col("date"))).isin(
        *range(year_start, year_end + 1)
    )
    return fact_view(clean_for_analysis(raw(spark, data_dir).filter(in_year_range)))


def load_reporting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events and clean them for reporting."""
    return clean_for_reporting(raw(spark, data_dir))
