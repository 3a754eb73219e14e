"""Layoff history per company and company concentration per industry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.operators.cleaning import require_not_null
from pinkslip.operators.totals import totals_by
from pinkslip.scaling.ordering import with_running_sum


def company_layoff_history(facts_df: DataFrame) -> DataFrame:
    """Return daily layoffs per named company, with round number, days since the previous round and running total.

    Events are pre-aggregated by day, which limits each company's window partition to one row per day.
    """
    event_day = F.col("date").cast("date").alias("event_day")
    daily_df = totals_by(
        facts_df.filter(F.col("company") != ""), ["company", event_day]
    )
    company_window = Window.partitionBy("company").orderBy("event_day")
    return daily_df.select(
        "company",
        "event_day",
        "layoff_events",
        "total_laid_off",
        F.row_number().over(company_window).cast("long").alias("round_no"),
        F.datediff("event_day", F.lag("event_day").over(company_window)).alias(
            "days_since_previous"
        ),
        F.sum("total_laid_off").over(company_window).alias("running_total"),
    )


def company_concentration(facts_df: DataFrame) -> DataFrame:
    """Return each industry's top company share and the minimum number of companies covering 80% of its layoffs.

    Only non-null companies with a positive total are included. Companies with equal totals are grouped into one
    tier, which greatly reduces the number of rows to sort.
    """
    size = F.col("size")
    companies = F.col("companies")
    tiers_df = (
        totals_by(require_not_null(facts_df, ["company"]), ["industry", "company"])
        .filter(F.col("total_laid_off") > 0)
        .groupBy("industry", F.col("total_laid_off").alias("size"))
        .agg(F.count("*").alias("companies"))
    )
    cumulative_df = with_running_sum(
        tiers_df, size * companies, [F.desc("size")], ["industry"]
    )
    # Scale by 5 because 0.8 is inexact in floating point and would misclassify a sum exactly at the threshold.
    shortfall = 4 * F.col("group_sum") - 5 * (F.col("running_sum") - size * companies)
    companies_needed = F.when(
        shortfall > 0, F.ceil(F.least(shortfall / (5 * size), companies))
    )
    return cumulative_df.groupBy("industry").agg(
        F.sum(companies).alias("companies"),
        F.max("group_sum").alias("total_laid_off"),
        (F.max(size) / F.max("group_sum")).alias("top_company_share"),
        F.sum(companies_needed).alias("companies_for_80_pct"),
    )
