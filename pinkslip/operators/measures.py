"""The report's 22 KPI measures and the card groups that display them.

A measure is an aggregate ``Column`` over one mart, so multiple measures can share a single scan. Slicers are
passed in as :class:`Filters` rather than applied to the table up front, because a measure for a fixed year,
industry or country overrides the slicer on that column while respecting all others.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.functions.labels import one_decimal, signed_one_decimal, with_commas
from pinkslip.functions.numbers import ratio_or_zero
from pinkslip.operators.totals import union_by_name

# Values highlighted in the report. These are editorial choices and are not derived from the data.
PEAK_YEAR = 2023
PEAK_MONTH = "Jan 2023"
FOCUS_COUNTRY = "United States"
FOCUS_INDUSTRY = "AI"
SEVERE_INDUSTRY = "Hardware"


@dataclass(frozen=True)
class Filters:
    """The active slicers on a mart, with at most one condition per column."""

    conditions: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def picking(cls, **selections: list[object] | None) -> Filters:
        """Create filters that restrict columns to the given values. Empty lists and ``None`` are ignored."""
        return cls(
            {
                column: F.col(column).isin(values)
                for column, values in selections.items()
                if values
            }
        )

    def overriding(self, column: str, value: object) -> Filters:
        """Return a copy that filters ``column`` to ``value``, replacing any existing slicer on that column."""
        return Filters({**self.conditions, column: F.col(column) == value})

    def passed(self) -> Column:
        """Return a predicate that is true for rows matching all conditions."""
        return reduce(
            lambda acc, condition: acc & condition,
            self.conditions.values(),
            F.lit(True),
        )

    def visible(self, value: str | Column) -> Column:
        """Return the value for rows matching all conditions, and null otherwise."""
        return F.when(self.passed(), F.col(value) if isinstance(value, str) else value)


UNFILTERED = Filters()


def total_layoffs(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: return total layoffs, or null if there are no events."""
    return F.sum(filters.visible("total_laid_off"))


def total_events(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: count layoff events."""
    return F.count_if(filters.passed())


def _count_distinct_including_null(column: str, filters: Filters) -> Column:
    has_null = F.count_if(filters.visible(F.col(column).isNull())) > 0
    return F.count_distinct(filters.visible(column)) + has_null.cast("long")


def total_companies(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: count distinct companies, treating null as one additional company."""
    return _count_distinct_including_null("company", filters)


def total_countries(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: count distinct countries, including ``Unknown``."""
    return _count_distinct_including_null("country", filters)


def avg_layoffs_per_event(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: return the unrounded average layoffs per event, or 0 if there are no events."""
    return ratio_or_zero(total_layoffs(filters), total_events(filters))


def avg_pct_laid_off(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: return the unrounded average of ``percentage_laid_off``, ignoring nulls."""
    return F.avg(filters.visible("percentage_laid_off"))


def peak_year_layoffs(filters: Filters = UNFILTERED, year: int = PEAK_YEAR) -> Column:
    """Fact mart: return total layoffs for the given year."""
    return total_layoffs(filters.overriding("year", year))


def industry_layoffs(
    filters: Filters = UNFILTERED, industry: str = FOCUS_INDUSTRY
) -> Column:
    """Fact mart: return total layoffs for the given industry."""
    return total_layoffs(filters.overriding("industry", industry))


def country_layoffs(
    filters: Filters = UNFILTERED, country: str = FOCUS_COUNTRY
) -> Column:
    """Fact mart: return total layoffs for the given country."""
    return total_layoffs(filters.overriding("country", country))


def country_share(
    filters: Filters = UNFILTERED, country: str = FOCUS_COUNTRY
) -> Column:
    """Fact mart: divide a country's layoffs by the filtered total. May exceed 1 if a slicer excludes the country."""
    return ratio_or_zero(country_layoffs(filters, country), total_layoffs(filters))


def country_share_label(
    filters: Filters = UNFILTERED, country: str = FOCUS_COUNTRY
) -> Column:
    """Fact mart: format :func:`country_share` as a label, e.g. ``52.0% of global layoffs``."""
    percentage = ratio_or_zero(
        country_layoffs(filters, country) * 100.0, total_layoffs(filters)
    )
    return F.concat(one_decimal(percentage), F.lit("% of global layoffs"))


def total_layoffs_k(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: format total layoffs in thousands, e.g. ``1234.0K``."""
    return F.concat(one_decimal(total_layoffs(filters) / 1000), F.lit("K"))


def total_layoffs_formatted(filters: Filters = UNFILTERED) -> Column:
    """Fact mart: format total layoffs with thousands separators, e.g. ``1,234,000``."""
    return with_commas(total_layoffs(filters))


def _lookup_metric(metric: str, filters: Filters, column: str, value: object) -> Column:
    """Look up ``metric`` in the summary row where ``column`` equals ``value``."""
    return F.max(filters.overriding(column, value).visible(metric))


def top_company_layoffs(filters: Filters = UNFILTERED) -> Column:
    """Company mart: return total layoffs for the top-ranked company."""
    return _lookup_metric("total_laid_off", filters, "rank", 1)


def top_company_name(filters: Filters = UNFILTERED) -> Column:
    """Company mart: return the name of the top-ranked company."""
    return _lookup_metric("company", filters, "rank", 1)


def peak_year_total(filters: Filters = UNFILTERED, year: int = PEAK_YEAR) -> Column:
    """Yearly mart: return total layoffs for the given year."""
    return _lookup_metric("total_laid_off", filters, "year", year)


def _growth_label(pct_change: Column) -> Column:
    return F.concat(signed_one_decimal(pct_change), F.lit("% vs prior year"))


def yoy_change_label(filters: Filters = UNFILTERED) -> Column:
    """Yearly mart: format the latest selected year's year-over-year change, e.g. ``-87.0% vs prior year``."""
    return _growth_label(F.max_by("yoy_pct_change", filters.visible("year")))


def rolling_peak(filters: Filters = UNFILTERED) -> Column:
    """Monthly mart: return the highest three-month average, or null if no peak month matches the filters."""
    return _lookup_metric("rolling_3m", filters, "rolling_3m_peak", True)


def rolling_peak_label(
    filters: Filters = UNFILTERED, period: str = PEAK_MONTH
) -> Column:
    """Monthly mart: format :func:`rolling_peak` as a label. ``period`` is displayed verbatim."""
    return F.concat(
        with_commas(rolling_peak(filters)), F.lit(f" layoffs — {period} peak")
    )


def industry_avg_per_event(
    filters: Filters = UNFILTERED, industry: str = SEVERE_INDUSTRY
) -> Column:
    """Industry mart: return the rounded average layoffs per event for the given industry."""
    return _lookup_metric("avg_per_event", filters, "industry", industry)


def industry_total(
    filters: Filters = UNFILTERED, industry: str = FOCUS_INDUSTRY
) -> Column:
    """Industry mart: return total layoffs for the given industry."""
    return _lookup_metric("total_laid_off", filters, "industry", industry)


def industry_ratio(
    filters: Filters = UNFILTERED,
    avg_of: str = SEVERE_INDUSTRY,
    total_of: str = FOCUS_INDUSTRY,
) -> Column:
    """Industry mart: return one industry's average event size divided by another's total, or 0 if that has no layoffs."""
    return ratio_or_zero(
        industry_avg_per_event(filters, avg_of), industry_total(filters, total_of)
    )


def _alias_measures(**measures: Column) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]


def headline_cards(filters: Filters = UNFILTERED) -> list[Column]:
    """Fact mart: return the counts, averages and formatted totals shown at the top of the report."""
    return _alias_measures(
        total_layoffs=total_layoffs(filters),
        total_events=total_events(filters),
        total_companies=total_companies(filters),
        total_countries=total_countries(filters),
        avg_layoffs_per_event=avg_layoffs_per_event(filters),
        avg_pct_laid_off=avg_pct_laid_off(filters),
        total_layoffs_k=total_layoffs_k(filters),
        total_layoffs_formatted=total_layoffs_formatted(filters),
    )


def focus_cards(filters: Filters = UNFILTERED) -> list[Column]:
    """Fact mart: return the measures for the year, industry and country highlighted in the report."""
    return _alias_measures(
        peak_year_layoffs=peak_year_layoffs(filters),
        ai_industry_layoffs=industry_layoffs(filters),
        us_layoffs=country_layoffs(filters),
        us_share=country_share(filters),
        us_share_label=country_share_label(filters),
    )


def top_company_cards(filters: Filters = UNFILTERED) -> list[Column]:
    """Company mart: return the top-ranked company's name and total layoffs."""
    return _alias_measures(
        top_company_name=top_company_name(filters),
        top_company_layoffs=top_company_layoffs(filters),
    )


def yearly_cards(filters: Filters = UNFILTERED) -> list[Column]:
    """Yearly mart: return the peak year's total and the latest year-over-year change label."""
    return _alias_measures(
        peak_year_total=peak_year_total(filters),
        yoy_change_label=yoy_change_label(filters),
    )


def rolling_peak_cards(filters: Filters = UNFILTERED) -> list[Column]:
    """Monthly mart: return the highest three-month average and its label."""
    return _alias_measures(
        rolling_peak=rolling_peak(filters),
        rolling_peak_label=rolling_peak_label(filters),
    )


def industry_cards(filters: Filters = UNFILTERED) -> list[Column]:
    """Industry mart: return the average Hardware event size, total AI layoffs and their ratio."""
    return _alias_measures(
        hardware_avg_per_event=industry_avg_per_event(filters),
        ai_total_layoffs=industry_total(filters),
        hardware_vs_ai_ratio=industry_ratio(filters),
    )


def yearly_kpis(yearly_df: DataFrame, peak_year: int = PEAK_YEAR) -> DataFrame:
    """Return the :func:`yearly_cards` values for each selectable year in the yearly mart."""
    return yearly_df.select(
        "year",
        peak_year_total(year=peak_year)
        .over(Window.partitionBy())
        .alias("peak_year_total"),
        _growth_label(F.col("yoy_pct_change")).alias("yoy_change_label"),
    )


MEASURE_NAMES = (
    "total_layoffs",
    "total_events",
    "total_companies",
    "total_countries",
    "avg_layoffs_per_event",
    "avg_pct_laid_off",
    "peak_year_layoffs",
    "ai_industry_layoffs",
    "us_layoffs",
    "us_share",
    "us_share_label",
    "top_company_layoffs",
    "top_company_name",
    "peak_year_total",
    "yoy_change_label",
    "rolling_peak",
    "rolling_peak_label",
    "hardware_avg_per_event",
    "ai_total_layoffs",
    "hardware_vs_ai_ratio",
    "total_layoffs_k",
    "total_layoffs_formatted",
)


def all_measures(
    marts: Mapping[str, DataFrame], filters: Mapping[str, Filters] | None = None
) -> DataFrame:
    """Return a single row with all 22 measures, each computed from its own mart.

    ``filters`` maps mart names to slicers. The marts have no relationships, so each slicer applies to one mart only.
    """
    card_builders = {
        "mart_fact": [headline_cards, focus_cards],
        "mart_company_rankings": [top_company_cards],
        "mart_industry_summary": [industry_cards],
        "mart_yearly_trend": [yearly_cards],
        "mart_rolling_trend": [rolling_peak_cards],
    }

    def compute_measures(mart_name: str) -> DataFrame:
        slicers = (filters or {}).get(mart_name, UNFILTERED)
        return marts[mart_name].agg(
            *(card for builder in card_builders[mart_name] for card in builder(slicers))
        )

    mart_measures_df = union_by_name(*map(compute_measures, card_builders))
    return mart_measures_df.agg(*(F.max(name).alias(name) for name in MEASURE_NAMES))
