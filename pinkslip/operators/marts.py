"""The six reporting marts and the chart datasets derived from them. Values use half-even rounding.

Marts that also support incremental updates have a separate ``finalize_*`` step, which converts additive
totals into the published columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip import schemas
from pinkslip.functions.dates import month_start
from pinkslip.functions.numbers import HALF_EVEN, exact_mean_sql, percent
from pinkslip.functions.rows import argmax
from pinkslip.operators.cleaning import require_not_null, select_existing
from pinkslip.operators.totals import (
    avg_per_event,
    company_count,
    roll_up,
    union_by_name,
    totals_by,
    trailing_window,
    with_yearly_change,
)
from pinkslip.scaling.ordering import (
    order_by_total_desc,
    rank_all,
    rank_small_table,
    rank_top,
)

TOP_COMPANIES = 30


def company_order() -> list[Column]:
    """Return the sort order for company rankings."""
    return order_by_total_desc("total_laid_off", "company")


def _with_avg_per_event(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("avg_per_event", avg_per_event(HALF_EVEN).cast("long"))


def mart_fact(reported: DataFrame) -> DataFrame:
    """Build the fact mart: one row per event, with the report columns present in the input."""
    return select_existing(reported, schemas.MART_FACT.names)


def company_profiles(reported: DataFrame) -> DataFrame:
    """Return the totals, date range, and most frequent industry and country for each non-null company.

    Industry and country are chosen independently, with ties going to the first in code point order. Events are
    pre-aggregated by industry and country, which leaves few rows for even the largest company and takes just
    over half the time of Spark's ``mode``.
    """
    categories = ["industry", "country"]
    events_df = require_not_null(reported, ["company"])
    totals_df = totals_by(
        events_df,
        ["company", *categories],
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    # Repartition by company so both windows and the final aggregation share one shuffle.
    counts_df = totals_df.repartition("company").withColumns(
        {
            f"in_{name}": F.sum("layoff_events").over(
                Window.partitionBy("company", name)
            )
            for name in categories
        }
    )
    modes = (
        argmax(F.col(name), F.col(f"in_{name}")).alias(name) for name in categories
    )
    date_bounds = F.min("first").alias("first_layoff"), F.max("last").alias(
        "last_layoff"
    )
    return roll_up(counts_df, ["company"], *date_bounds, *modes)


def finalize_company_rankings(
    profiles_df: DataFrame, limit: int = TOP_COMPANIES
) -> DataFrame:
    """Build the company mart from the output of :func:`company_profiles`."""
    return _with_avg_per_event(rank_top(profiles_df, company_order(), limit))


def mart_company_rankings(reported: DataFrame, limit: int = TOP_COMPANIES) -> DataFrame:
    """Rank the top companies by layoffs, each with its most frequent industry and country."""
    return finalize_company_rankings(company_profiles(reported), limit)


def top_company_totals(reported: DataFrame, limit: int = TOP_COMPANIES) -> DataFrame:
    """Return the company mart's names, totals and ranks without the cost of computing its other columns."""
    return rank_top(
        totals_by(require_not_null(reported, ["company"]), ["company"]),
        company_order(),
        limit,
    )


def full_company_ranking(reported: DataFrame) -> DataFrame:
    """Build the company mart without a row limit, so any company's rank can be looked up."""
    return _with_avg_per_event(rank_all(company_profiles(reported), company_order()))


def finalize_country_summary(totals_df: DataFrame) -> DataFrame:
    """Build the country mart from per-country layoff, event and company counts."""
    share = percent(
        F.col("total_laid_off"), F.sum("total_laid_off").over(Window.partitionBy())
    )
    shares_df = totals_df.withColumn("pct_of_global", HALF_EVEN(share, 2))
    return rank_small_table(shares_df, order_by_total_desc("total_laid_off", "country"))


def mart_country_summary(reported: DataFrame) -> DataFrame:
    """Rank all countries by layoffs, with event and company counts and share of global layoffs."""
    return finalize_country_summary(
        totals_by(reported, ["country"], company_count().alias("companies"))
    )


def mart_industry_summary(reported: DataFrame) -> DataFrame:
    """Rank all industries by layoffs, with event and company counts and average event size and percentage laid off."""
    avg_pct = F.expr(exact_mean_sql("percentage_laid_off", 4, "bround")).alias(
        "avg_pct_laid_off"
    )
    totals_df = totals_by(
        reported, ["industry"], company_count().alias("companies"), avg_pct
    )
    return rank_small_table(
        _with_avg_per_event(totals_df),
        order_by_total_desc("total_laid_off", "industry"),
    )


def finalize_yearly_trend(totals_df: DataFrame) -> DataFrame:
    """Build the yearly mart from per-year layoff, event, company and country counts."""
    return with_yearly_change(totals_df, HALF_EVEN).orderBy("year")


def mart_yearly_trend(reported: DataFrame) -> DataFrame:
    """Return layoff, event, company and country counts per year, with the year-over-year change."""
    distinct_counts = company_count().alias("companies"), F.count_distinct(
        "country"
    ).alias("countries")
    return finalize_yearly_trend(totals_by(reported, ["year"], *distinct_counts))


def monthly_totals(reported: DataFrame) -> DataFrame:
    """Sum ``total_laid_off`` by ``year_month``."""
    return reported.groupBy("year_month").agg(
        F.sum("total_laid_off").alias("total_laid_off")
    )


def finalize_rolling_trend(monthly_df: DataFrame) -> DataFrame:
    """Build the monthly mart from :func:`monthly_totals`. All months tied for the highest rounded average are peaks."""
    rolling_avg = HALF_EVEN(
        F.avg("total_laid_off").over(trailing_window("year_month")), 0
    ).try_cast("long")
    is_peak = F.col("rolling_3m") == F.max("rolling_3m").over(Window.partitionBy())
    first_day = month_start(F.col("year_month"))
    return (
        monthly_df.withColumn("rolling_3m", rolling_avg)
        .withColumns(
            {"rolling_3m_peak": is_peak, "date": first_day, "year": F.year(first_day)}
        )
        .orderBy("year_month")
    )


def mart_rolling_trend(reported: DataFrame) -> DataFrame:
    """Return monthly layoffs with a trailing three-month average and a flag for its peak."""
    return finalize_rolling_trend(monthly_totals(reported))


def build_marts(reported: DataFrame) -> dict[str, DataFrame]:
    """Build all six marts, keyed by name."""
    builders = (
        mart_fact,
        mart_company_rankings,
        mart_country_summary,
        mart_industry_summary,
        mart_yearly_trend,
        mart_rolling_trend,
    )
    return {builder.__name__: builder(reported) for builder in builders}


def control_totals(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return each table's name, ``row_count`` and sum of ``total_laid_off`` for reconciliation."""
    aggregates = F.count("*").alias("row_count"), F.try_sum("total_laid_off").alias(
        "total_laid_off"
    )
    return union_by_name(
        *(
            df.agg(F.lit(name).alias(label_column), *aggregates)
            for name, df in tables.items()
        )
    )


def top_countries(countries_df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top rows of the country mart for the bar chart, flagging the top five for the donut chart."""
    return countries_df.filter(F.col("rank") <= limit).select(
        "country",
        "total_laid_off",
        "pct_of_global",
        "rank",
        (F.col("rank") <= 5).alias("in_top_five"),
    )


def frequency_vs_severity(industries_df: DataFrame) -> DataFrame:
    """Select the industry mart columns for the scatter plot of event count against average event size."""
    return industries_df.select(
        "industry", "layoff_events", "avg_per_event", "total_laid_off"
    )
