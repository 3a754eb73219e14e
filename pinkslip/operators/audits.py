"""Data quality audits of the raw events: rows dropped by cleaning, and remaining inconsistencies and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.dates import format_month, parse_date
from pinkslip.functions.numbers import truncate
from pinkslip.functions.rows import make_struct, argmax, explode_structs
from pinkslip.functions.text import match_key, strip
from pinkslip.operators.cleaning import (
    all_null,
    count_copies,
    drop_duplicate_rows,
    parse_dates,
    require_not_null,
)
from pinkslip.scaling.reuse import checkpoint_reliably
from pinkslip.schemas import CATEGORY_COLUMNS


def _require_date_and_count(df: DataFrame) -> DataFrame:
    return require_not_null(parse_dates(df), ["total_laid_off", "date"])


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows before, after and removed at each filtering step of both flows, in a single pass."""
    has_date = F.col("date").isNotNull()
    has_headcount = F.col("total_laid_off").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    stage_counts = parse_dates(count_copies(raw)).agg(
        count_rows_where(F.lit(True)).alias("loaded"),
        F.count("*").alias("distinct"),
        F.count_if(~all_null()).alias("with_figures"),
        count_rows_where(has_date).alias("dated"),
        count_rows_where(has_date & has_headcount).alias("counted"),
    )
    steps = [
        ("analysis", "drop_repeats", "loaded", "distinct"),
        ("analysis", "drop_no_figures", "distinct", "with_figures"),
        ("analysis", "overall", "loaded", "with_figures"),
        ("reporting", "drop_undated", "loaded", "dated"),
        ("reporting", "drop_uncounted", "dated", "counted"),
        ("reporting", "overall", "loaded", "counted"),
    ]
    funnel = explode_structs(
        make_struct(
            flow=flow, step=step, rows_before=F.col(before), rows_after=F.col(after)
        )
        for flow, step, before, after in steps
    )
    return stage_counts.select(funnel).withColumn(
        "rows_removed", F.col("rows_before") - F.col("rows_after")
    )


def audit_date_parsing(raw: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and parsed value, which is null if parsing fails."""
    date_counts = (
        require_not_null(raw, ["date"])
        .groupBy(F.col("date").alias("date_text"))
        .count()
    )
    parsed = parse_date(F.col("date_text")).alias("parsed")
    return date_counts.select("date_text", parsed, F.col("count").alias("row_count"))


def category_spellings(raw: DataFrame) -> DataFrame:
    """Find industry, country and stage values that differ from their most frequent spelling.

    Reports treat each spelling as a separate category, so these rows are missing from the totals for their
    ``usual_spelling``. Spellings match if they differ only in case, whitespace and punctuation.
    """
    spelling = F.col("spelling")
    join_keys = ["column_name", "key"]
    spelling_counts = (
        raw.unpivot([], list(CATEGORY_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", spelling)
        .agg(F.count("*").alias("row_count"))
    )
    spellings = checkpoint_reliably(
        spelling_counts.withColumn("key", match_key(spelling))
    )
    canonical = spellings.groupBy(*join_keys).agg(
        argmax(spelling, F.col("row_count")).alias("usual_spelling")
    )
    return (
        spellings.join(canonical, join_keys)
        .filter(spelling != F.col("usual_spelling"))
        .drop("key")
    )


def flow_reconciliation(raw: DataFrame) -> DataFrame:
    """Reconcile the monthly totals of the analysis and reporting flows.

    The reporting total equals the analysis total plus ``repeat_effect`` (duplicates that only reporting
    counts) plus ``truncation_effect`` (fractions that only reporting truncates). A headcount that overflows a 64-bit
    integer counts as zero in reporting, and a reporting total that overflows is null.
    """
    headcount = F.col("total_laid_off")
    copies = F.col("copies")
    truncated_headcount = F.coalesce(truncate(headcount), F.lit(0))
    return (
        _require_date_and_count(count_copies(raw))
        .groupBy(format_month(F.col("date")).alias("year_month"))
        .agg(
            F.count("*").alias("analysis_events"),
            F.sum(headcount).alias("analysis_total"),
            F.sum(copies).alias("reporting_events"),
            truncate(F.sum(truncated_headcount.cast("decimal(19)") * copies)).alias(
                "reporting_total"
            ),
            F.sum(headcount * (copies - 1)).alias("repeat_effect"),
            F.sum((truncated_headcount - headcount) * copies).alias(
                "truncation_effect"
            ),
        )
        .orderBy("year_month")
    )


def double_reported_events(raw: DataFrame) -> DataFrame:
    """Find likely duplicate events that remain after exact deduplication.

    Reports are treated as one event if they share the same headcount, day and company, ignoring case and
    surrounding whitespace. ``overcount`` is the amount that the extra reports add to the totals.
    """
    company = strip(F.col("company"))
    keys = F.lower(company).alias("company_key"), F.col("date").cast("date").alias(
        "event_day"
    )
    return (
        _require_date_and_count(drop_duplicate_rows(raw))
        .filter(company != "")
        .groupBy(*keys, "total_laid_off")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("source_url").alias("sources"),
        )
        .filter(F.col("reports") > 1)
        .withColumn("overcount", F.col("total_laid_off") * (F.col("reports") - 1))
    )
