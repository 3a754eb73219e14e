"""Tests for the KPI measures and how they respond to slicers."""

import pytest

from pinkslip.operators import measures
from pinkslip.operators.cleaning import clean_for_reporting
from pinkslip.operators.marts import build_marts
from pinkslip.operators.measures import Filters


@pytest.fixture(scope="module")
def marts(example):
    return build_marts(clean_for_reporting(example))


def evaluate_measures(mart_df, measure_exprs):
    return mart_df.agg(*measure_exprs).first().asDict()


def test_all_measures_without_slicers(marts):
    assert measures.all_measures(marts).first().asDict() == pytest.approx(
        {
            "total_layoffs": 362,
            "total_events": 8,
            "total_companies": 6,
            "total_countries": 4,
            "avg_layoffs_per_event": 45.25,
            "avg_pct_laid_off": 0.36,
            "peak_year_layoffs": 55,
            "ai_industry_layoffs": 40,
            "us_layoffs": 340,
            "us_share": 340 / 362,
            "us_share_label": "93.9% of global layoffs",
            "top_company_layoffs": 200,
            "top_company_name": "Acme",
            "peak_year_total": 55,
            "yoy_change_label": "-87.3% vs prior year",
            "rolling_peak": 300,
            "rolling_peak_label": "300 layoffs — Jan 2023 peak",
            "hardware_avg_per_event": 100,
            "ai_total_layoffs": 40,
            "hardware_vs_ai_ratio": 2.5,
            "total_layoffs_k": "0.4K",
            "total_layoffs_formatted": "362",
        }
    )


def test_measure_overrides_slicer_only_on_its_own_column(marts):
    assert evaluate_measures(
        marts["mart_fact"],
        measures.focus_cards(Filters.picking(country=["India"], year=[])),
    ) == {
        "peak_year_layoffs": 2,
        "ai_industry_layoffs": None,
        "us_layoffs": 340,
        "us_share": 340 / 9,
        "us_share_label": "3777.8% of global layoffs",
    }


def test_null_company_is_counted_only_within_filter_context(marts):
    count_exprs = [
        measures.total_companies(Filters.picking(year=[year])).alias(str(year))
        for year in (2022, 2025)
    ]
    assert evaluate_measures(marts["mart_fact"], count_exprs) == {"2022": 2, "2025": 1}


def test_headline_cards_when_no_events_match_filters(marts):
    result = evaluate_measures(
        marts["mart_fact"],
        measures.headline_cards(Filters.picking(industry=["Shipbuilding"])),
    )
    assert list(result.values()) == [None, 0, 0, 0, 0, None, None, None]


@pytest.mark.parametrize(
    ("years", "label"), [([2022, 2023], "-81.7% vs prior year"), ([2022], None)]
)
def test_yoy_label_uses_latest_selected_year(marts, years, label):
    result = evaluate_measures(
        marts["mart_yearly_trend"], measures.yearly_cards(Filters.picking(year=years))
    )
    assert result == {"peak_year_total": 55, "yoy_change_label": label}


def test_rolling_peak_is_null_when_its_month_is_filtered_out(marts):
    result = evaluate_measures(
        marts["mart_rolling_trend"],
        measures.rolling_peak_cards(Filters.picking(year=[2023])),
    )
    assert result == {"rolling_peak": None, "rolling_peak_label": None}


def test_slicer_filters_only_its_own_mart(marts):
    result = measures.all_measures(
        marts, {"mart_fact": Filters.picking(country=["India"])}
    ).first()
    assert (result.peak_year_layoffs, result.peak_year_total) == (2, 55)


def test_industry_ratio_accepts_custom_industries(marts):
    ratio_exprs = [
        measures.industry_ratio(avg_of="AI", total_of=name).alias(name)
        for name in ("Unknown", "Absent")
    ]
    assert evaluate_measures(marts["mart_industry_summary"], ratio_exprs) == {
        "Unknown": 4,
        "Absent": 0,
    }
