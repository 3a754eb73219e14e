"""Compute trends for many segments at once. Window functions run over period totals, never individual events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.functions.dates import month_index, format_month_index
from pinkslip.functions.numbers import HALF_UP
from pinkslip.functions.rows import make_struct, explode_structs
from pinkslip.operators.totals import totals_by, trailing_window, with_yearly_change
from pinkslip.scaling.ordering import order_by_total_desc, row_number_by
from pinkslip.scaling.reuse import checkpoint_reliably

SEGMENT_COLUMNS = ("country", "industry")


def _with_rolling_mean(
    monthly: DataFrame, month_col: str, segment_cols: Sequence[str]
) -> DataFrame:
    rolling_avg = F.avg("monthly_total").over(
        trailing_window(month_col, within=segment_cols)
    )
    return monthly.withColumn("rolling_3m_avg", HALF_UP(rolling_avg, 0))


def segment_rolling_trends(
    facts: DataFrame, segment_cols: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return monthly layoffs per segment with a rolling average over three months with data, flagging its peaks."""
    monthly = facts.groupBy(*segment_cols, "year_month").agg(
        F.sum("total_laid_off").alias("monthly_total")
    )
    is_peak = F.col("rolling_3m_avg") == F.max("rolling_3m_avg").over(
        Window.partitionBy(*segment_cols)
    )
    return _with_rolling_mean(monthly, "year_month", segment_cols).withColumn(
        "is_peak", is_peak
    )


def active_month_totals(facts: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Return totals per segment for each month with events. The ``busy`` column holds the month index."""
    return checkpoint_reliably(
        totals_by(facts, [*segment_cols, month_index(F.col("date")).alias("busy")])
    )


def fill_missing_months(monthly: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Zero-fill ``monthly_total`` and ``layoff_events`` per segment over the full range of :func:`active_month_totals`.

    Each active month is exploded into itself and the gap after it. A segment's first month also covers the
    leading gap. This avoids building and joining a grid of all segments and months.
    """
    first_month, last_month = (
        monthly.agg(agg_func("busy")).scalar() for agg_func in (F.min, F.max)
    )
    segment_window = Window.partitionBy(*segment_cols).orderBy("busy")
    start = F.when(F.col("before").isNull(), first_month).otherwise(F.col("busy"))
    stop = F.coalesce(F.col("after") - 1, last_month)

    def zero_fill(metric: str) -> Column:
        return F.when(F.col("month_number") == F.col("busy"), F.col(metric)).otherwise(
            0
        )

    return (
        monthly.withColumns(
            {
                "before": F.lag("busy").over(segment_window),
                "after": F.lead("busy").over(segment_window),
            }
        )
        .withColumn("months", F.sequence(start, stop))
        .withColumn("month_number", F.explode("months"))
        .select(
            *segment_cols,
            "month_number",
            zero_fill("total_laid_off").alias("monthly_total"),
            zero_fill("layoff_events").alias("layoff_events"),
        )
    )


def calendar_rolling_trend(
    facts: DataFrame, segment_cols: Sequence[str] = ("industry",)
) -> DataFrame:
    """Return monthly layoffs and a three-month rolling average per segment, counting months without events as zero."""
    trend = _with_rolling_mean(
        fill_missing_months(active_month_totals(facts, segment_cols), segment_cols),
        "month_number",
        segment_cols,
    )
    year_month = format_month_index(F.col("month_number")).alias("year_month")
    return trend.select(*segment_cols, year_month, "monthly_total", "rolling_3m_avg")


def industry_yearly_change(facts: DataFrame) -> DataFrame:
    """Return each industry's yearly layoffs, rank within the year and change from its previous year with data."""
    yearly = totals_by(facts, ["industry", "year"]).drop("layoff_events")
    ranked = yearly.withColumn(
        "rank",
        row_number_by(order_by_total_desc("total_laid_off", "industry"), ["year"]),
    )
    return with_yearly_change(ranked, HALF_UP, ["industry"])


def yearly_change_drivers(facts: DataFrame) -> DataFrame:
    """Break down each year's change from the previous year with data by company activity.

    A company is ``continued`` if it has events in both years, and ``stopped`` if only in the earlier one. Otherwise
    it is ``resumed``, or ``first_time`` if it has no prior events. Each driver reports the company with the largest
    absolute change. A null company counts as one company and sorts last in ties.
    """
    yearly = checkpoint_reliably(totals_by(facts, ["company", "year"]))
    year_window = Window.orderBy("year")
    company_window = Window.partitionBy("company").orderBy("year")
    adjacent_years = {
        "year_before": F.lag("year").over(year_window),
        "year_after": F.lead("year").over(year_window),
    }
    # Safe to broadcast: there is only one row per calendar year.
    years = F.broadcast(yearly.select("year").distinct().withColumns(adjacent_years))
    total = F.col("total_laid_off")
    previous_active_year = F.lag("year").over(company_window)
    is_continued = previous_active_year == F.col("year_before")
    current_year = make_struct(
        year=F.when(F.col("year_before").isNotNull(), F.col("year")),
        driver=F.when(is_continued, "continued")
        .when(previous_active_year.isNull(), "first_time")
        .otherwise("resumed"),
        change=F.when(
            is_continued, total - F.lag(total).over(company_window)
        ).otherwise(total),
    )
    is_inactive_next_year = (
        ~F.lead("year").over(company_window).eqNullSafe(F.col("year_after"))
    )
    next_year = make_struct(
        year=F.when(is_inactive_next_year, F.col("year_after")),
        driver="stopped",
        change=0 - total,
    )
    change_structs = yearly.join(years, "year").select(
        "company", current_year.alias("this"), next_year.alias("next")
    )
    changes = change_structs.select(
        "company", explode_structs([F.col("this"), F.col("next")])
    ).filter(F.col("year").isNotNull())

    company = F.col("company")
    change = F.col("change")
    top_contributor = F.min(
        make_struct(
            handicap=-F.abs(change),
            is_nameless=company.isNull(),
            company=company,
            change=change,
        )
    )
    return changes.groupBy("year", "driver").agg(
        F.count("*").alias("companies"),
        F.sum(change).alias("total_change"),
        top_contributor["company"].alias("top_company"),
        top_contributor["change"].alias("top_company_change"),
    )
