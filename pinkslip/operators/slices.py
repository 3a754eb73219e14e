"""Self-serve slices of the facts by industry, country and year range.

Year ranges are inclusive. Where an industry or country is a *pattern*, ``%`` matches any sequence of
characters, ``_`` matches a single character, and ASCII case is ignored. Otherwise it must match exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.numbers import HALF_UP
from pinkslip.functions.text import matches_pattern
from pinkslip.operators.totals import avg_per_event, company_count, totals_by
from pinkslip.operators.views import monthly_trend
from pinkslip.scaling.ordering import order_by_total_desc


def _in_year_range(year_start: int, year_end: int) -> Column:
    return F.col("year").between(year_start, year_end)


def _matches_segment(industry: str, country: str) -> Column:
    return matches_pattern(F.col("industry"), industry) & matches_pattern(
        F.col("country"), country
    )


def slice_by_sector(facts: DataFrame, industry: str, top_n: int) -> DataFrame:
    """Return an industry's ``top_n`` company and country pairs by layoffs, or all pairs if ``top_n`` is negative."""
    keys = ["company", "country"]
    totals = totals_by(
        facts.filter(F.col("industry") == industry),
        keys,
        HALF_UP(F.avg("total_laid_off"), 0).alias("avg_per_event"),
        F.min("date").alias("first_event"),
        F.max("date").alias("last_event"),
    ).orderBy(*order_by_total_desc("total_laid_off", *keys))
    return totals if top_n < 0 else totals.limit(top_n)


def slice_by_region(
    facts: DataFrame, country: str, year_start: int, year_end: int
) -> DataFrame:
    """Aggregate one country's layoffs by industry and year, ordered by year, then layoffs descending."""
    filtered = facts.filter(
        (F.col("country") == country) & _in_year_range(year_start, year_end)
    )
    totals = totals_by(filtered, ["industry", "year"]).withColumn(
        "avg_per_event", avg_per_event(HALF_UP)
    )
    return totals.orderBy("year", *order_by_total_desc("total_laid_off", "industry"))


def slice_by_timeline(facts: DataFrame, year_start: int, year_end: int) -> DataFrame:
    """Return layoffs and company counts per quarter and industry, ordered by quarter, then layoffs descending."""
    keys = ["year", "quarter", "industry"]
    filtered = facts.filter(_in_year_range(year_start, year_end))
    return (
        totals_by(filtered, keys, company_count().alias("companies_affected"))
        .select(*keys, "total_laid_off", "companies_affected", "layoff_events")
        .orderBy("year", "quarter", *order_by_total_desc("total_laid_off", "industry"))
    )


def slice_combined(
    facts: DataFrame, industry: str, country: str, year_start: int, year_end: int
) -> DataFrame:
    """Return quarterly company totals matching the industry and country patterns, ordered by layoffs descending."""
    keys = ["company", "industry", "country", "year", "quarter"]
    filtered = facts.filter(
        _matches_segment(industry, country) & _in_year_range(year_start, year_end)
    )
    totals = totals_by(filtered, keys).withColumn(
        "avg_per_event", avg_per_event(HALF_UP)
    )
    return totals.orderBy(*order_by_total_desc("total_laid_off", *keys))


def slice_rolling_trend(facts: DataFrame, country: str, industry: str) -> DataFrame:
    """Return monthly layoffs and their rolling average for events matching the country and industry patterns."""
    trend = monthly_trend(facts.filter(_matches_segment(industry, country)))
    return trend.drop("year", "month").orderBy("year_month")
