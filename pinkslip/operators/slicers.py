"""Compute the report's KPI cards and company chart for many slicer states at once.

A *state* is a saved selection of industries, years and countries. A null or empty list applies no
filter, and a null element matches nothing. All states are evaluated in one pass over the events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.functions.numbers import ratio_or_zero
from pinkslip.operators import measures
from pinkslip.operators.cleaning import require_not_null
from pinkslip.operators.marts import TOP_COMPANIES, company_order
from pinkslip.operators.totals import roll_up, union_by_name, totals_by
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.ordering import rank_top
from pinkslip.scaling.reuse import checkpoint_reliably

# Maps each filtered column to the state column that lists its selected values.
SLICERS = {
    "industry": "picked_industries",
    "year": "picked_years",
    "country": "picked_countries",
}


def _is_unset(selection_col: str) -> Column:
    return F.coalesce(F.array_size(selection_col), F.lit(0)) == 0


def _state_filters() -> measures.Filters:
    """Build the filter predicates for rows joined to a slicer state."""
    return measures.Filters(
        {
            name: _is_unset(selection_col)
            | F.array_contains(selection_col, F.col(name))
            for name, selection_col in SLICERS.items()
        }
    )


def _join_slicer_states(
    totals: DataFrame, states: DataFrame, extra_industries: Sequence[str] = ()
) -> DataFrame:
    """Equi-join each row to the states that include its industry.

    A state gets one join key per industry in its selection or in ``extra_industries``, or a single wildcard
    key if it has no industry filter. Each row joins on both its own industry and the wildcard key.
    """

    def make_join_key(industry: Column) -> Column:
        return F.concat(F.lit("="), industry)

    wildcard_key = F.lit("*")
    industries = F.array_union(
        "picked_industries", F.lit(list(extra_industries)).cast("array<string>")
    )
    is_unfiltered = _is_unset("picked_industries")
    state_keys = F.when(is_unfiltered, F.array(wildcard_key)).otherwise(
        F.transform(industries, make_join_key)
    )
    return join_lookup(
        totals.withColumn(
            "industry_key",
            F.explode(F.array(make_join_key(F.col("industry")), wildcard_key)),
        ),
        states.withColumn("industry_key", F.explode(state_keys)),
        ["industry_key"],
    )


def _with_setting_id(states: DataFrame) -> DataFrame:
    """Add ``setting``, the minimum ID among states with identical selections, so duplicates are evaluated once."""
    return checkpoint_reliably(
        states.withColumn(
            "setting", F.min("state_id").over(Window.partitionBy(*SLICERS.values()))
        )
    )


def _expand_to_states(results: DataFrame, states: DataFrame, how: str) -> DataFrame:
    return (
        states.select("state_id", "setting")
        .join(results, "setting", how)
        .drop("setting")
    )


def _filtered_company_totals(events: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate the layoffs and events that match each ``setting`` by company.

    Filters are evaluated only on distinct (industry, year, country) segments. Company totals are then
    matched to settings with an equi-join on the segment.
    """
    segment_cols = list(SLICERS)
    company_totals = checkpoint_reliably(totals_by(events, [*segment_cols, "company"]))
    candidates = _join_slicer_states(
        company_totals.select(*segment_cols).distinct(),
        states.filter("state_id = setting"),
    )
    matched = checkpoint_reliably(
        candidates.filter(_state_filters().passed()).select(*segment_cols, "setting")
    )
    return roll_up(
        join_lookup(company_totals, matched, segment_cols), ["setting", "company"]
    )


def _count_cards() -> list[Column]:
    """Return the additive KPI aggregates for input with one row per company. A null company counts as one."""
    return [
        F.sum("total_laid_off").alias("total_layoffs"),
        F.sum("layoff_events").alias("total_events"),
        F.count("*").alias("total_companies"),
    ]


def _with_average_card(kpis: DataFrame) -> DataFrame:
    average = ratio_or_zero(F.col("total_layoffs"), F.col("total_events"))
    return kpis.withColumn("avg_layoffs_per_event", average)


def sliced_kpis(events: DataFrame, states: DataFrame) -> DataFrame:
    """Return total layoffs, event count, company count and average layoffs per event for each state."""
    states = _with_setting_id(states)
    kpis = (
        _filtered_company_totals(events, states).groupBy("setting").agg(*_count_cards())
    )
    state_kpis = _expand_to_states(kpis, states, "left")
    return _with_average_card(state_kpis.fillna(0, ["total_events", "total_companies"]))


def sliced_company_rankings(
    events: DataFrame, states: DataFrame, limit: int = TOP_COMPANIES
) -> DataFrame:
    """Rank the top companies by total layoffs for each state, excluding null companies."""
    states = _with_setting_id(states)
    company_totals = _filtered_company_totals(
        require_not_null(events, ["company"]), states
    )
    return _expand_to_states(
        rank_top(company_totals, company_order(), limit, ["setting"]), states, "inner"
    )


def focus_kpis(events: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the :func:`~pinkslip.operators.measures.focus_cards` KPIs for each state."""
    joined = _join_slicer_states(
        totals_by(events, list(SLICERS)), states, [measures.FOCUS_INDUSTRY]
    )
    # Union in the states so those with no matching events still get a row. This does not affect the sums.
    with_all_states = union_by_name(joined, states)
    return with_all_states.groupBy("state_id").agg(
        *measures.focus_cards(_state_filters())
    )


def slicer_cube(events: DataFrame) -> DataFrame:
    """Cube the :func:`sliced_kpis` metrics by industry and year. A null dimension means all values."""
    grouping_sets = [["industry", "year"], ["industry"], ["year"], []]
    company_totals = (
        totals_by(events, ["industry", "year", "company"])
        .groupingSets(
            [[*keys, "company"] for keys in grouping_sets],
            "industry",
            "year",
            "company",
        )
        .agg(
            F.sum("total_laid_off").alias("total_laid_off"),
            F.sum("layoff_events").alias("layoff_events"),
        )
    )
    return _with_average_card(
        company_totals.groupBy("industry", "year").agg(*_count_cards())
    )
