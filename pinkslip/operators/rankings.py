"""Ranked and sorted exports from the analysis pipeline.

These resemble the reporting marts, but results can differ: they are computed from deduplicated, trimmed rows with
fractional counts and use half-up rounding (ties away from zero).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.numbers import HALF_UP
from pinkslip.operators import views
from pinkslip.operators.totals import (
    avg_per_event,
    company_count,
    totals_by,
    with_yearly_change,
)
from pinkslip.scaling.ordering import order_by_total_desc, rank_small_table, rank_top


def ranked_companies(facts_df: DataFrame, limit: int = 30) -> DataFrame:
    """Rank the top (company, country, industry) groups by layoffs."""
    group_keys = ["company", "country", "industry"]
    summary_df = views.company_summary(facts_df).select(
        *group_keys,
        "total_laid_off",
        "layoff_events",
        "avg_per_event",
        F.col("first_layoff_date").alias("first_layoff"),
        F.col("last_layoff_date").alias("last_layoff"),
    )
    return rank_top(
        summary_df, order_by_total_desc("total_laid_off", *group_keys), limit
    )


def _rank_categories(summary_df: DataFrame, category: str, *metrics: str) -> DataFrame:
    companies = F.col("companies_affected").alias("companies")
    selected_df = summary_df.select(
        category, "total_laid_off", "layoff_events", companies, *metrics
    )
    return rank_small_table(
        selected_df, order_by_total_desc("total_laid_off", category)
    )


def ranked_countries(facts_df: DataFrame) -> DataFrame:
    """Rank all countries by layoffs, with their share of global layoffs."""
    return _rank_categories(views.country_summary(facts_df), "country", "pct_of_global")


def ranked_industries(facts_df: DataFrame) -> DataFrame:
    """Rank all industries by layoffs, with average event size and average percentage laid off."""
    return _rank_categories(
        views.industry_summary(facts_df),
        "industry",
        "avg_per_event",
        "avg_pct_laid_off",
    )


def ranked_stages(facts_df: DataFrame) -> DataFrame:
    """Rank all funding stages by layoffs, with average event size and a count of companies that laid off all staff."""
    # Some reports use a 0-100 scale for the percentage instead of 0-1.
    closed_company = F.when(F.col("percentage_laid_off").isin(1, 100), F.col("company"))
    closed_count = F.count_distinct(closed_company).alias("companies_closed")
    totals_df = totals_by(
        facts_df, ["stage"], company_count().alias("companies"), closed_count
    )
    summary_df = totals_df.withColumn("avg_per_event", avg_per_event(HALF_UP))
    return rank_small_table(summary_df, order_by_total_desc("total_laid_off", "stage"))


def yearly_change(facts_df: DataFrame) -> DataFrame:
    """Return layoff, event and company counts per year, with the year-over-year change."""
    yearly_df = totals_by(facts_df, ["year"], company_count().alias("companies"))
    return with_yearly_change(yearly_df, HALF_UP).orderBy("year")


def monthly_rolling(facts_df: DataFrame) -> DataFrame:
    """Return monthly layoffs with a trailing three-month average, in chronological order."""
    column_mapping = {"monthly_total": "total_laid_off", "rolling_3m_avg": "rolling_3m"}
    return (
        views.monthly_trend(facts_df)
        .drop("month")
        .withColumnsRenamed(column_mapping)
        .orderBy("year_month")
    )
