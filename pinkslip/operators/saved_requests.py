"""Evaluate all saved slice requests in a single batch instead of one query per request."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip import schemas
from pinkslip.functions.numbers import HALF_UP
from pinkslip.functions.text import ascii_lower, pattern_to_regex
from pinkslip.operators.totals import (
    avg_per_event,
    company_count,
    roll_up,
    union_by_name,
    totals_by,
    trailing_window,
)
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.ordering import MAX_TOP_N, order_by_total_desc, rank_all, rank_top
from pinkslip.scaling.reuse import checkpoint_reliably

_SEGMENT_COLUMNS = ["industry", "country", "year"]
_FIRST_YEAR, _LAST_YEAR = 1, 9999


def _build_sector_slice(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each request's sector slice, fully sorting only industries with a negative or very large ``top_n``."""
    top_n = F.col("top_n")
    industry_keys = ["industry"]
    limits = requests.select("request_id", "industry", top_n).filter(top_n != 0)
    is_small_limit = top_n.between(1, MAX_TOP_N)
    max_small_limit, needs_full_sort = limits.agg(
        F.max(F.when(is_small_limit, top_n)), F.bool_or(~is_small_limit)
    ).first()
    sort_flags = limits.groupBy(industry_keys).agg(
        F.bool_or(~is_small_limit).alias("in_full")
    )
    date_aggs = F.min("date").alias("first_event"), F.max("date").alias("last_event")
    totals = totals_by(
        join_lookup(facts, sort_flags, industry_keys),
        ["industry", "in_full", "company", "country"],
        *date_aggs
    )

    order = order_by_total_desc("total_laid_off", "company", "country")
    if needs_full_sort:
        totals = checkpoint_reliably(totals)
    ranked = rank_top(
        totals.filter(~F.col("in_full")), order, max_small_limit or 0, industry_keys
    )
    if needs_full_sort:
        ranked = ranked.unionByName(
            rank_all(totals.filter("in_full"), order, industry_keys)
        )
    top_rows = join_lookup(ranked, limits, industry_keys).filter(
        (top_n < 0) | (F.col("rank") <= top_n)
    )
    return top_rows.withColumn("avg_per_event", avg_per_event(HALF_UP)).drop("industry")


def requested_sector_leaders(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ranked ``top_n`` company and country pairs for each request's industry.

    The industry must match exactly, and a negative ``top_n`` returns all pairs. Each industry is
    ranked once, regardless of how many requests reference it.
    """
    metrics = "total_laid_off", "layoff_events", "avg_per_event", "rank"
    return _build_sector_slice(facts, requests).select(
        "request_id", "company", "country", *metrics
    )


def requested_slice_totals(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the event count, company count and total layoffs matching each request's patterns and year range.

    A null pattern or year matches nothing. Patterns are evaluated on distinct segments only; the events are
    then matched to requests with an equi-join on the segment.
    """
    company_totals = checkpoint_reliably(
        totals_by(facts, [*_SEGMENT_COLUMNS, "company"])
    )
    request_segments = checkpoint_reliably(
        _match_segments_to_requests(
            company_totals.select(*_SEGMENT_COLUMNS).distinct(), requests
        )
    )
    matched = join_lookup(company_totals, request_segments, _SEGMENT_COLUMNS)
    totals = roll_up(matched, ["request_id"], company_count().alias("companies"))
    return (
        requests.join(totals, "request_id", "left")
        .select("request_id", "layoff_events", "companies", "total_laid_off")
        .fillna(0, ["layoff_events", "companies"])
    )


def _match_segments_to_requests(segments: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the segments that match each request.

    The blocking key is the first character of the industry pattern, or an empty string if the pattern
    starts with a wildcard, so each segment is compared only with requests that could match it.
    """

    def lower_first_char(text: Column) -> Column:
        return ascii_lower(F.substring(text, 1, 1))

    keyed_requests = requests.select(
        "request_id",
        "year_start",
        "year_end",
        F.translate(lower_first_char(F.col("industry")), "%_", "").alias("initial"),
        pattern_to_regex(F.col("industry")).alias("industry_regex"),
        pattern_to_regex(F.col("country")).alias("country_regex"),
    )
    blocking_keys = F.array_distinct(
        F.array(lower_first_char(F.col("industry")), F.lit(""))
    )
    return (
        join_lookup(
            segments.withColumn("initial", F.explode(blocking_keys)),
            keyed_requests,
            ["initial"],
        )
        .filter(F.col("year").between(F.col("year_start"), F.col("year_end")))
        .filter(
            F.rlike("industry", "industry_regex") & F.rlike("country", "country_regex")
        )
        .select(*_SEGMENT_COLUMNS, "request_id")
    )


def _build_region_slice(facts: DataFrame, requests: DataFrame) -> DataFrame:
    request_filters = requests.select("request_id", "country", "year_start", "year_end")
    totals = join_lookup(
        totals_by(facts, _SEGMENT_COLUMNS), request_filters, ["country"]
    ).drop("country")
    filtered = totals.filter(
        F.col("year").between(F.col("year_start"), F.col("year_end"))
    )
    return filtered.withColumn("avg_per_event", avg_per_event(HALF_UP))


def _build_timeline_slice(facts: DataFrame, requests: DataFrame) -> DataFrame:
    first_year = F.greatest("year_start", F.lit(_FIRST_YEAR))
    last_year = F.least("year_end", F.lit(_LAST_YEAR))
    valid_requests = requests.filter(
        (F.col("year_start") <= F.col("year_end")) & (first_year <= last_year)
    )
    request_years = valid_requests.select(
        "request_id", F.explode(F.sequence(first_year, last_year)).alias("year")
    )
    totals = totals_by(
        facts,
        ["year", "quarter", "industry"],
        company_count().alias("companies_affected"),
    )
    return join_lookup(totals, request_years, ["year"])


def _aggregate_matching_segments(
    facts: DataFrame, requests: DataFrame, extra_keys: Sequence[str]
) -> DataFrame:
    """Aggregate by segment and ``extra_keys``, repeating each row for every request that matches its segment."""
    totals = checkpoint_reliably(totals_by(facts, [*_SEGMENT_COLUMNS, *extra_keys]))
    request_segments = checkpoint_reliably(
        _match_segments_to_requests(
            totals.select(*_SEGMENT_COLUMNS).distinct(), requests
        )
    )
    return join_lookup(totals, request_segments, _SEGMENT_COLUMNS)


def _build_combined_slice(facts: DataFrame, requests: DataFrame) -> DataFrame:
    totals = _aggregate_matching_segments(facts, requests, ["company", "quarter"])
    return totals.withColumn("avg_per_event", avg_per_event(HALF_UP))


def _build_rolling_slice(facts: DataFrame, requests: DataFrame) -> DataFrame:
    all_years_requests = requests.withColumns(
        {"year_start": F.lit(_FIRST_YEAR), "year_end": F.lit(_LAST_YEAR)}
    )
    by_month = _aggregate_matching_segments(
        facts, all_years_requests, ["year_month"]
    ).groupBy("request_id", "year_month")
    rolling_avg = F.avg("monthly_total").over(
        trailing_window("year_month", within=["request_id"])
    )
    return by_month.agg(F.sum("total_laid_off").alias("monthly_total")).withColumn(
        "rolling_3m_avg", HALF_UP(rolling_avg, 0)
    )


SLICE_BUILDERS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "slice_by_sector": _build_sector_slice,
    "slice_by_region": _build_region_slice,
    "slice_by_timeline": _build_timeline_slice,
    "slice_combined": _build_combined_slice,
    "slice_rolling_trend": _build_rolling_slice,
}


def requested_slices(
    facts: DataFrame,
    requests: DataFrame,
    slice_names: Sequence[str] = tuple(SLICE_BUILDERS),
) -> DataFrame:
    """Compute the named slices from :mod:`pinkslip.operators.slices` for every request and union the results.

    Each row is tagged with ``request_id`` and ``slice``; columns specific to other slices are null. A slice ignores
    parameters it does not use, and returns no rows if one it uses is null or its year range is reversed.
    """
    results = union_by_name(
        *(
            SLICE_BUILDERS[name](facts, requests).withColumn("slice", F.lit(name))
            for name in slice_names
        )
    )
    return results.to(schemas.SLICE_RESULTS)
