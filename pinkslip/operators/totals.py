"""Shared report aggregations: group totals, averages, trailing windows and year-over-year change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pinkslip.functions.numbers import Rounding, percent

ROLLING_MONTHS = 3


def totals_by(
    events: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Compute ``total_laid_off``, ``layoff_events`` and any extra aggregates per group."""
    return events.groupBy(*keys).agg(
        F.sum("total_laid_off").alias("total_laid_off"),
        F.count("*").alias("layoff_events"),
        *extra_aggs
    )


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name. Missing columns are filled with nulls, which sums ignore."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def roll_up(totals: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Re-aggregate the output of :func:`totals_by` to a coarser grain."""
    sums = (F.sum(name).alias(name) for name in ("total_laid_off", "layoff_events"))
    return totals.groupBy(*keys).agg(*sums, *extra_aggs)


def company_count() -> Column:
    """Return an aggregate expression that counts distinct non-null companies."""
    return F.count_distinct("company")


def avg_per_event(rounding: Rounding) -> Column:
    """Compute average layoffs per event from the output of :func:`totals_by`, rounded to a whole number."""
    return rounding(F.col("total_laid_off") / F.col("layoff_events"), 0)


def trailing_window(
    period_col: str,
    window_size: int = ROLLING_MONTHS,
    within: Sequence[str | Column] = (),
) -> WindowSpec:
    """Return a row-based window over the current and preceding periods. Missing periods are skipped.

    Intended for tables with one row per period and group, so partition size is bounded by the number of periods.
    """
    return (
        Window.partitionBy(*within).orderBy(period_col).rowsBetween(1 - window_size, 0)
    )


def with_yearly_change(
    yearly: DataFrame, rounding: Rounding, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``yoy_change`` and ``yoy_pct_change`` relative to the previous year with data, even across a gap."""
    previous_total = F.lag("total_laid_off").over(
        Window.partitionBy(*within).orderBy("year")
    )
    change = (F.col("total_laid_off") - previous_total).cast("double")
    pct_change = rounding(percent(change, previous_total), 2)
    return yearly.withColumns({"yoy_change": change, "yoy_pct_change": pct_change})
