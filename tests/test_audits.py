"""Tests for audits and extreme values against hand-computed results. Some values are intentionally malformed."""

from datetime import datetime

from pinkslip import schemas
from pinkslip.operators import audits, corrections, marts, rankings, trends, views
from pinkslip.operators.cleaning import clean_for_analysis, clean_for_reporting
from pinkslip.sources import catalog, deliveries
from tests.support import (
    assert_same_rows,
    make_change,
    event,
    create_events_df,
    create_df,
    collect_tuples,
    values,
)


def facts(spark, rows):
    return views.fact_view(clean_for_analysis(create_events_df(spark, rows)))


def make_single_file_delivery(spark, *records):
    files_df = create_df(
        spark,
        schemas.FILES,
        [(1, "a.csv", "date,total_laid_off", datetime(2023, 1, 1))],
    )
    return deliveries.Delivery(
        files_df,
        create_df(
            spark, schemas.RECORDS, [(n, 1, text) for n, text in enumerate(records)]
        ),
    )


def test_mean_preserves_precision_with_large_value(spark):
    rows = [event(percentage_laid_off=percentage) for percentage in (1000000.1, 0.0027)]
    reporting_df = clean_for_reporting(create_events_df(spark, rows))
    for summary_df in (
        views.company_summary(facts(spark, rows)),
        marts.mart_industry_summary(reporting_df),
    ):
        assert values(summary_df, "avg_pct_laid_off") == [500000.0514]


def test_event_with_overflowing_count_is_retained(spark):
    raw_df = create_events_df(
        spark, [event(total=1e30), event(total=5.5), event(total=None)]
    )
    assert values(clean_for_reporting(raw_df), "total_laid_off") == [None, 5]
    assert ("reporting", "drop_uncounted", 3, 2, 1) in collect_tuples(
        audits.cleaning_funnel(raw_df)
    )
    assert collect_tuples(
        audits.flow_reconciliation(raw_df), "reporting_events", "reporting_total"
    ) == [(2, 5)]
    delivery = make_single_file_delivery(
        spark, "2023-01-15,1e30", "2023-01-15,5", "2023-01-15,"
    )
    assert values(deliveries.delivery_quality(delivery), "usable") == [2]


def test_spelling_variants_are_listed_with_most_common_spelling(spark):
    raw_df = create_events_df(
        spark,
        [
            event(country=name)
            for name in ["India"] * 3 + ["india.", "india.", "Peru", None]
        ],
    )
    variants = collect_tuples(
        audits.category_spellings(raw_df),
        "column_name",
        "spelling",
        "row_count",
        "usual_spelling",
    )
    assert variants == [("country", "india.", 2, "India")]


def test_numeric_strings_are_counted_and_parsed(spark):
    profile_df = deliveries.profile_numeric_parsing(
        make_single_file_delivery(spark, ",1e3", ",1e3", ",12d", ",NA", ",7,too many")
    )
    assert_same_rows(
        profile_df,
        [("total_laid_off", "1e3", 2, 1000.0), ("total_laid_off", "12d", 1, None)],
    )


def test_stage_ranking_counts_closed_companies(spark):
    rows = [
        event("A", 3, percentage_laid_off=1),
        event("B", 2, percentage_laid_off=0.5),
        event("A", 9, stage="IPO"),
    ]
    columns = (
        "stage",
        "total_laid_off",
        "companies",
        "companies_closed",
        "avg_per_event",
        "rank",
    )
    ranked_df = rankings.ranked_stages(facts(spark, rows))
    assert collect_tuples(ranked_df, *columns) == [
        ("IPO", 9, 1, 0, 9, 1),
        ("Seed", 5, 2, 1, 3, 2),
    ]


def test_reporting_delay_is_measured_from_event_date_to_first_feed_entry(spark):
    entries = [(1, 2), (1, 30), (2, 9), (3, 2)]
    feed = [
        make_change(change_id, report_id, day, date="2023-01-01")
        for change_id, (report_id, day) in enumerate(entries)
    ]
    delays_df = corrections.reporting_delays(
        create_df(spark, schemas.FEED, [*feed, make_change(9, 3, 5, retracted=True)])
    )
    assert collect_tuples(delays_df) == [("2023-01", 2, 1, 1, 2, 8)]


def test_load_reconciliation_detects_missing_rows(spark, example):
    clean_df = clean_for_analysis(example)
    catalog.save_table(clean_df.limit(4), "incomplete")
    assert collect_tuples(catalog.reconcile_load(clean_df, "incomplete")) == [
        (9, 4, False)
    ]


def test_yearly_change_is_broken_down_by_company_layoff_status(spark):
    layoffs = [
        ("A", 10, 2020),
        ("A", 4, 2021),
        ("B", 7, 2020),
        ("B", 1, 2024),
        (None, 5, 2021),
        ("C", 5, 2021),
    ]
    rows = [event(company, total, f"{year}-06-01") for company, total, year in layoffs]
    assert_same_rows(
        trends.yearly_change_drivers(facts(spark, rows)),
        [
            (2021, "continued", 1, -6.0, "A", -6.0),
            (2021, "first_time", 2, 10.0, "C", 5.0),
            (2021, "stopped", 1, -7.0, "B", -7.0),
            (2024, "resumed", 1, 1.0, "B", 1.0),
            (2024, "stopped", 3, -14.0, "C", -5.0),
        ],
    )
