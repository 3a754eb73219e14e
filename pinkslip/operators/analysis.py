"""The five standard reports on the clean table, and their key findings.

The company, country and industry reports include events with an unknown date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.dates import format_month, format_year
from pinkslip.functions.numbers import HALF_UP
from pinkslip.functions.rows import make_struct
from pinkslip.operators.cleaning import require_not_null
from pinkslip.operators.totals import ROLLING_MONTHS, union_by_name, trailing_window
from pinkslip.scaling.ordering import order_by_total_desc, row_number_by
from pinkslip.scaling.reuse import checkpoint_aggregate
from pinkslip.schemas import UNKNOWN

# Event count of a subtotal row. Normalized column names never contain a space, so this name cannot collide.
_EVENT_COUNT_COLUMN = "events summed"


def _compute_subtotals(clean: DataFrame) -> DataFrame:
    """Aggregate events with a headcount by country, by industry and by month (``date`` is the month start).

    Each row has one key set and the others null, so a report that drops null keys counts each event once.
    """
    keys = ["country", "industry", "date"]
    return (
        require_not_null(clean, ["total_laid_off"])
        .withColumn("date", F.trunc(F.col("date").cast("date"), "month"))
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            F.sum("total_laid_off").alias("total_laid_off"),
            F.count("*").alias(_EVENT_COUNT_COLUMN),
        )
    )


def _event_count(rows: DataFrame) -> Column:
    return (
        F.sum(_EVENT_COUNT_COLUMN)
        if _EVENT_COUNT_COLUMN in rows.columns
        else F.count("*")
    )


def _aggregate_totals(
    rows: DataFrame, keys: list[str | Column], *extra_aggs: Column
) -> DataFrame:
    return (
        require_not_null(rows, ["total_laid_off"])
        .groupBy(*keys)
        .agg(
            F.sum("total_laid_off").alias("total_layoffs"),
            _event_count(rows).alias("total_events"),
            *extra_aggs,
        )
    )


def _rank_by_layoffs(clean: DataFrame, category_col: str) -> DataFrame:
    average = HALF_UP(F.sum("total_laid_off") / _event_count(clean), 0).alias(
        "avg_layoffs_per_event"
    )
    totals = _aggregate_totals(
        clean.filter(F.col(category_col) != UNKNOWN), [category_col], average
    )
    return totals.orderBy(*order_by_total_desc("total_layoffs", category_col))


def top_companies(clean: DataFrame, limit: int = 20) -> DataFrame:
    """Return the company and country pairs with the most layoffs, each with its latest event date."""
    totals = _aggregate_totals(
        clean, ["company", "country"], F.max("date").alias("most_recent_event")
    )
    return totals.orderBy(
        *order_by_total_desc("total_layoffs", "company", "country")
    ).limit(limit)


def totals_by_country(clean: DataFrame, limit: int = 20) -> DataFrame:
    """Return the known countries with the most layoffs, with their event counts and average event size."""
    return _rank_by_layoffs(clean, "country").limit(limit)


def totals_by_industry(clean: DataFrame) -> DataFrame:
    """Return layoffs, event count and average event size per known industry, ordered by layoffs descending."""
    return _rank_by_layoffs(clean, "industry")


def top_industries(clean: DataFrame, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` rows of :func:`totals_by_industry`, as shown in the industry chart."""
    return totals_by_industry(clean).limit(limit)


def yearly_totals(clean: DataFrame) -> DataFrame:
    """Return layoffs and event count per year, with the year as a string."""
    dated = require_not_null(clean, ["date"])
    return _aggregate_totals(dated, [format_year(F.col("date")).alias("year")]).orderBy(
        "year"
    )


def rolling_total(clean: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Return monthly layoffs with a rolling sum over the last ``months`` months that have events."""
    monthly = _aggregate_totals(
        require_not_null(clean, ["date"]), [format_month(F.col("date")).alias("month")]
    )
    return monthly.select(
        "month",
        F.col("total_layoffs").alias("monthly_layoffs"),
        F.sum("total_layoffs")
        .over(trailing_window("month", months))
        .alias(f"rolling_{months}_month_total"),
    ).orderBy("month")


def build_standard_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """Build the five reports used by the charts, keyed by name.

    Four of them share a single, eagerly evaluated scan of the events. The company report uses a separate scan,
    because its subtotals grow with the number of events and are not worth checkpointing.
    """
    subtotals = checkpoint_aggregate(_compute_subtotals(clean))
    builders = (totals_by_country, totals_by_industry, yearly_totals, rolling_total)
    return {"top_companies": top_companies(clean)} | {
        builder.__name__: builder(subtotals) for builder in builders
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the output of :func:`build_standard_reports`, tagging each row with its report, position and label."""

    def build_section(name: str, sort_cols: list[Column], **renames: str) -> DataFrame:
        ranked = reports[name].withColumns(
            {"report": F.lit(name), "position": row_number_by(sort_cols)}
        )
        return ranked.withColumnsRenamed(renames)

    def by_total(*keys: str) -> list[Column]:
        return order_by_total_desc("total_layoffs", *keys)

    sections = [
        build_section(
            "top_companies",
            by_total("company", "country"),
            company="label",
            country="company_country",
        ),
        build_section("totals_by_country", by_total("country"), country="label"),
        build_section("totals_by_industry", by_total("industry"), industry="label"),
        build_section("yearly_totals", [F.asc("year")], year="label"),
        build_section(
            "rolling_total",
            [F.asc("month")],
            month="label",
            monthly_layoffs="total_layoffs",
        ),
    ]
    return union_by_name(*sections).select(
        "report",
        "position",
        "label",
        "company_country",
        "total_layoffs",
        "total_events",
        "avg_layoffs_per_event",
        "most_recent_event",
        "rolling_3_month_total",
    )


def key_findings(facts: DataFrame) -> DataFrame:
    """Return the six key findings, each with its top-ranked ``subject`` and unrounded ``value``.

    They are the country, company and year with the most layoffs, the industries with the largest average
    event and the smallest total, and the month with the highest rolling three-month total. Blank and unknown subjects
    are excluded, and ties go to the first subject in code point order. All six are computed in a single pass.
    """
    dimensions = {
        "country": F.col("country"),
        "company": F.col("company"),
        "industry": F.col("industry"),
        "year": F.substring("year_month", 1, 4),
        "month": F.col("year_month"),
    }
    totals = (
        facts.withColumns(dimensions)
        .unpivot("total_laid_off", list(dimensions), "kind", "subject")
        .filter(~F.col("subject").isin("", UNKNOWN))
        .groupBy("kind", "subject")
        .agg(
            F.sum("total_laid_off").alias("total"),
            F.avg("total_laid_off").alias("mean"),
        )
    )

    def build_candidate(
        finding: str, dimension: str, metric_col: str, sign: int = -1
    ) -> Column:
        return F.when(
            F.col("kind") == dimension,
            make_struct(finding=finding, sign=sign, value=F.col(metric_col)),
        )

    def select_top_ranked(candidates: DataFrame, *extra_keys: Column) -> DataFrame:
        sort_key = F.struct(
            (F.col("sign") * F.col("value")).alias("handicap"), "subject", "value"
        )
        top_ranked = candidates.groupBy("finding", "sign", *extra_keys).agg(
            F.min(sort_key).alias("winner")
        )
        return top_ranked.select("finding", "sign", "winner.subject", "winner.value")

    candidate_structs = F.array(
        build_candidate("top_country", "country", "total"),
        build_candidate("top_company", "company", "total"),
        build_candidate("peak_year", "year", "total"),
        build_candidate("severest_industry", "industry", "mean"),
        build_candidate("least_hit_industry", "industry", "total", sign=1),
        build_candidate("peak_rolling_month", "month", "total"),
    )
    candidates = totals.select("kind", "subject", F.inline(candidate_structs)).filter(
        F.col("finding").isNotNull()
    )
    # Keep every month, but only the top row of each other finding. The rolling sum leaves those single rows unchanged.
    pruned = select_top_ranked(
        candidates, F.when(F.col("kind") == "month", F.col("subject"))
    )
    rolling_sums = pruned.withColumn(
        "value", F.sum("value").over(trailing_window("subject", within=["finding"]))
    )
    return select_top_ranked(rolling_sums).drop("sign")
