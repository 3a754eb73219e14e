"""Tests for reports, views, slices and marts against hand-calculated results."""

import pytest

from pinkslip import schemas
from pinkslip.operators import (
    analysis,
    companies,
    marts,
    rankings,
    slices,
    trends,
    views,
)
from pinkslip.operators.cleaning import clean_for_analysis, clean_for_reporting
from tests.support import (
    assert_same_rows,
    event,
    create_events_df,
    collect_tuples,
    values,
)


@pytest.fixture(scope="module")
def clean(example):
    return clean_for_analysis(example)


@pytest.fixture(scope="module")
def facts(clean):
    return views.fact_view(clean)


@pytest.fixture(scope="module")
def reported(example):
    return clean_for_reporting(example)


def make_facts(spark, rows):
    return views.fact_view(clean_for_analysis(create_events_df(spark, rows)))


def test_country_totals_include_undated_events_and_exclude_unknown_country(clean):
    assert collect_tuples(analysis.totals_by_country(clean)) == [
        ("United States", 240, 3, 80),
        ("Germany", 9, 2, 5),
        ("India", 9, 2, 5),
    ]


def test_rolling_metrics_skip_months_without_events(clean, facts, reported):
    assert values(analysis.rolling_total(clean), "rolling_3_month_total") == [
        200,
        205,
        245,
        55,
        57,
    ]
    assert values(rankings.monthly_rolling(facts), "rolling_3m") == [
        200,
        103,
        82,
        18,
        19,
    ]
    assert values(marts.mart_rolling_trend(reported), "rolling_3m") == [
        300,
        152,
        115,
        18,
        19,
    ]


def test_rolling_window_size_is_configurable(clean, facts):
    assert values(analysis.rolling_total(clean, 2), "rolling_2_month_total") == [
        200,
        205,
        45,
        50,
        17,
    ]
    assert values(
        views.monthly_trend(facts, 1).orderBy("year_month"), "rolling_1m_avg"
    ) == [200, 5, 40, 10, 7]


def test_analysis_rounds_half_up_and_reporting_rounds_half_even(facts, reported):
    retail_filter = "industry = 'Retail'"
    assert values(
        rankings.ranked_industries(facts).filter(retail_filter), "avg_per_event"
    ) == [5]
    assert values(
        marts.mart_industry_summary(reported).filter(retail_filter), "avg_per_event"
    ) == [4]


def test_yoy_change_uses_previous_available_year(facts, reported):
    columns = "year", "yoy_change", "yoy_pct_change"
    assert collect_tuples(rankings.yearly_change(facts), *columns)[1:] == [
        (2023, -145, -72.5),
        (2025, -48, -87.27),
    ]
    assert collect_tuples(marts.mart_yearly_trend(reported), *columns)[:2] == [
        (2022, None, None),
        (2023, -245, -81.67),
    ]


def test_yoy_pct_change_is_null_when_previous_total_is_zero(spark):
    raw_df = create_events_df(
        spark, [event(total=0, date="2022-01-01"), event(total=5)]
    )
    assert collect_tuples(
        marts.mart_yearly_trend(clean_for_reporting(raw_df)),
        "yoy_change",
        "yoy_pct_change",
    )[1] == (5, None)


def test_company_mart_preserves_name_variants_and_breaks_mode_ties(reported):
    assert collect_tuples(
        marts.mart_company_rankings(reported),
        "company",
        "industry",
        "country",
        "avg_per_event",
    ) == [
        ("Acme", "Hardware", "United States", 100),
        (" Acme", "Hardware", "United States", 100),
        ("Cora", "AI", "United States", 40),
        ("Dune", "Unknown", "Unknown", 10),
        ("Bolt", "Finance", "Germany", 2),
    ]


def test_company_mart_matches_top_n_of_full_ranking(reported):
    expected_df = marts.full_company_ranking(reported).orderBy("rank").limit(3)
    assert_same_rows(
        marts.mart_company_rankings(reported, 3), expected_df, ordered=True
    )


def test_tied_companies_are_ranked_by_name_with_nulls_last(spark):
    names = [f"Firm {i:02}" for i in range(31)]
    ranked_df = rankings.ranked_companies(
        make_facts(spark, map(event, [None, *reversed(names)]))
    )
    assert collect_tuples(ranked_df, "rank", "company") == list(
        enumerate(names[:30], 1)
    )


def test_all_months_with_highest_rounded_mean_are_flagged_as_peaks(spark):
    raw_df = create_events_df(
        spark,
        [
            event(total=n, date=f"{month}/1/2023")
            for month, n in enumerate([10, 11, 0], 1)
        ],
    )
    assert values(
        marts.mart_rolling_trend(clean_for_reporting(raw_df)), "rolling_3m_peak"
    ) == [True, True, False]


def test_marts_match_schemas_and_totals_reconcile_except_for_null_company(reported):
    mart_dfs = marts.build_marts(reported)
    assert {
        name: mart_df.schema.simpleString() for name, mart_df in mart_dfs.items()
    } == {name: schema.simpleString() for name, schema in schemas.MARTS.items()}
    assert values(marts.control_totals(mart_dfs, "mart"), "total_laid_off") == [
        362,
        362 - 7,
        362,
        362,
        362,
        362,
    ]


@pytest.mark.parametrize(
    ("industry", "top_n", "rows"),
    [("Retail", 1, 1), ("Retail", 0, 0), ("Retail", -1, 2), ("retail", 5, 0)],
)
def test_sector_slice_uses_exact_match_and_applies_limit(facts, industry, top_n, rows):
    assert slices.slice_by_sector(facts, industry, top_n).count() == rows


@pytest.mark.parametrize(
    ("industry", "country", "years", "found"),
    [
        ("hardware", "%", (2022, 2022), ["Acme"]),
        ("_i", "united%", (2020, 2030), ["Cora"]),
        ("%", "%", (2023, 2022), []),
        (None, "%", (2020, 2030), []),
        ("x' OR 'a'='a", "%\\", (2020, 2030), []),
    ],
)
def test_combined_slice_supports_like_patterns(facts, industry, country, years, found):
    assert (
        values(slices.slice_combined(facts, industry, country, *years), "company")
        == found
    )


def test_company_summary_does_not_unpersist_cached_input(spark):
    facts_df = make_facts(spark, [event()]).cache()
    views.company_summary(facts_df)
    assert facts_df.storageLevel.useMemory
    facts_df.unpersist()


def test_key_findings(facts):
    assert {
        finding: rest for finding, *rest in collect_tuples(analysis.key_findings(facts))
    } == {
        "top_country": ["United States", 240],
        "top_company": ["Acme", 200],
        "peak_year": ["2022", 200],
        "severest_industry": ["Hardware", 100],
        "least_hit_industry": ["Finance", 3],
        "peak_rolling_month": ["2023-04", 245],
    }


def test_calendar_trend_zero_fills_leading_interior_and_trailing_gaps(spark):
    rows = [
        event(date="2022-11-30", industry="AI"),
        event(total=9),
        event(date="2023-02-01", industry="AI"),
    ]
    trend_df = trends.calendar_rolling_trend(make_facts(spark, rows)).orderBy(
        "industry", "year_month"
    )
    assert (
        values(trend_df, "year_month")
        == ["2022-11", "2022-12", "2023-01", "2023-02"] * 2
    )
    assert values(trend_df, "rolling_3m_avg") == [10, 5, 3, 3, 0, 0, 3, 3]


@pytest.mark.parametrize(
    ("sizes", "needed"),
    [([8, 1, 1], 1), ([7, 2, 1], 2), ([3] * 5, 4), ([1] * 11, 9), ([5, 0, -9], 1)],
)
def test_concentration_threshold_is_inclusive(spark, sizes, needed):
    facts_df = make_facts(
        spark, [event(f"Firm {i}", size) for i, size in enumerate(sizes)]
    )
    assert values(
        companies.company_concentration(facts_df), "companies_for_80_pct"
    ) == [needed]
