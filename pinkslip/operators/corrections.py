"""Process the editorial change feed, in which each record inserts, updates or retracts one report.

A report's current version is its latest change by ``changed_at``, with ties broken by the highest ``change_id``.
Out-of-order and duplicate deliveries do not affect the result.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.dates import timestamp_literal
from pinkslip.functions.rows import make_struct, explode_structs
from pinkslip.operators.cleaning import clean_for_reporting

VERSION_COLUMNS = ("changed_at", "change_id")

# Columns that determine whether a report is counted, in which month, and with what headcount.
_RESTATEMENT_COLUMNS = ("retracted", "date", "total_laid_off")


def filter_active_reports(changes_df: DataFrame) -> DataFrame:
    """Filter out retracted reports, given the effective change for each report."""
    return changes_df.filter(~F.col("retracted")).drop("retracted")


def restated_monthly_totals(feed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compare monthly report counts and layoff totals just before ``as_of`` with their current values.

    ``restatement`` is the net change from late reports, corrections and retractions since then. Both snapshots
    are computed in the same shuffle.
    """
    report = F.struct(*_RESTATEMENT_COLUMNS)
    version = F.struct(*VERSION_COLUMNS)
    snapshots_df = feed_df.groupBy("report_id").agg(
        F.max_by(
            report, F.when(F.col("changed_at") < timestamp_literal(as_of), version)
        ).alias("then"),
        F.max_by(report, version).alias("now"),
    )
    states = ("then", "now")
    unpivoted_df = snapshots_df.select(
        explode_structs(
            make_struct(state=state, report=F.col(state)) for state in states
        )
    )
    active_df = clean_for_reporting(
        filter_active_reports(unpivoted_df.select("state", "report.*"))
    )

    def build_aggregates(state: str) -> tuple[Column, Column]:
        matches_state = F.col("state") == state
        total = F.sum(F.when(matches_state, F.col("total_laid_off")).otherwise(0))
        return F.count_if(matches_state).alias(f"events_{state}"), total.alias(
            f"total_{state}"
        )

    monthly_df = active_df.groupBy("year_month").agg(
        *build_aggregates("then"), *build_aggregates("now")
    )
    return monthly_df.withColumn(
        "restatement", F.col("total_now") - F.col("total_then")
    ).orderBy("year_month")


def reporting_delays(
    feed_df: DataFrame, within_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count the active reports entered within each ``within_days`` threshold of the event, by event month.

    This shows how long a month's totals take to stabilize. Reports are filtered by the reporting pipeline's rules.
    """
    reports_df = feed_df.groupBy("report_id").agg(
        F.max_by(F.struct(*_RESTATEMENT_COLUMNS), F.struct(*VERSION_COLUMNS)).alias(
            "now"
        ),
        F.min(F.when(~F.col("retracted"), F.col("changed_at"))).alias("entered_at"),
    )
    delay_days = F.datediff("entered_at", "date")
    threshold_counts = (
        F.count_if(delay_days <= days).alias(f"entered_by_day_{days}")
        for days in within_days
    )
    return (
        clean_for_reporting(
            filter_active_reports(reports_df.select("entered_at", "now.*"))
        )
        .groupBy("year_month")
        .agg(
            F.count("*").alias("reports"),
            *threshold_counts,
            F.max(delay_days).alias("longest_delay_days"),
        )
        .orderBy("year_month")
    )


def compute_total_deltas(changes_df: DataFrame) -> DataFrame:
    """Convert changes into signed deltas to the event count and layoff total of each industry and year.

    Each input row holds a report's ``new`` version and the ``old`` version it replaces, if any. The old version
    is subtracted from its group and the new version is added to its own.
    """
    signed_changes = explode_structs(
        [
            make_struct(sign=-1, change=F.col("old")),
            make_struct(sign=1, change=F.col("new")),
        ]
    )
    active_df = clean_for_reporting(
        filter_active_reports(
            changes_df.select(signed_changes).select("sign", "change.*")
        )
    )
    return active_df.select(
        "industry",
        "year",
        F.col("sign").cast("long").alias("layoff_events"),
        (F.col("sign") * F.col("total_laid_off")).alias("total_laid_off"),
    )
