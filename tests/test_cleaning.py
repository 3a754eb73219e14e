"""Tests for the cleaning flows and data profiling against hand-computed results."""

from datetime import datetime

import numpy as np
import pytest

from pinkslip.operators import audits, cleaning, profiling
from pinkslip.operators.views import fact_view
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    event,
    create_events_df,
    create_df,
    settings,
    collect_tuples,
    values,
)


def test_analysis_and_reporting_keep_different_rows(example):
    analysis_totals = values(cleaning.clean_for_analysis(example), "total_laid_off")
    reporting_totals = values(cleaning.clean_for_reporting(example), "total_laid_off")
    assert (len(analysis_totals), sum(filter(None, analysis_totals))) == (9, 268)
    assert (len(reporting_totals), sum(reporting_totals)) == (8, 362)


def test_analysis_trims_after_deduplication_null_filling_and_date_parsing(spark):
    raw_df = create_events_df(
        spark,
        [
            event("A"),
            event("A"),
            event("A "),
            event("B", date=" 2023-01-15", industry=" "),
        ],
    )
    assert sorted(
        collect_tuples(
            cleaning.clean_for_analysis(raw_df), "company", "industry", "date"
        )
    ) == [
        ("A", "Retail", datetime(2023, 1, 15)),
        ("A", "Retail", datetime(2023, 1, 15)),
        ("B", "", None),
    ]


def test_reporting_accepts_string_columns_with_unnormalized_headers(spark):
    schema = "` Company ` string, `Total Laid Off` string, DATE string, `Funds Raised Millions` string"
    counts = ["12.7", "-2.7", "1e3", "1,200", "12d", "NaN", "1e30"]
    reporting_df = cleaning.clean_for_reporting(
        create_df(spark, schema, [("A", n, "3/5/2023", "$4") for n in counts])
    )
    assert values(reporting_df, "total_laid_off") == [12, -2, 1000, None]
    assert set(
        collect_tuples(reporting_df, "funds_raised_millions", "year", "month")
    ) == {(None, 2023, "2023-03")}


def test_normalize_headers_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="hq_city"):
        cleaning.normalize_headers(
            create_df(spark, "`HQ City` string, hq_city string", [])
        )


@pytest.mark.parametrize("name", ["funds_raised", "funds_raised_millions"])
def test_both_flows_accept_either_funding_column_name(spark, name):
    raw_df = create_events_df(spark, [event(funds_raised=None)]).withColumnRenamed(
        "funds_raised", name
    )
    assert values(
        fact_view(cleaning.clean_for_analysis(raw_df)), "funds_raised_millions"
    ) == [0]
    assert values(cleaning.clean_for_reporting(raw_df), "funds_raised_millions") == [
        None
    ]


def test_extra_columns_are_used_in_deduplication_and_trimmed(spark):
    schema = "date timestamp_ntz, total_laid_off double, percentage_laid_off double, `ref. no` string"
    raw_df = create_df(
        spark,
        schema,
        [(datetime(2023, 1, 1), 1, None, ref_no) for ref_no in ("a ", "a ", "b")],
    )
    assert sorted(collect_tuples(cleaning.clean_for_analysis(raw_df), "ref. no")) == [
        ("a",),
        ("b",),
    ]


def test_cleaning_funnel_counts_rows_per_step(example):
    assert collect_tuples(audits.cleaning_funnel(example)) == [
        ("analysis", "drop_repeats", 11, 10, 1),
        ("analysis", "drop_no_figures", 10, 9, 1),
        ("analysis", "overall", 11, 9, 2),
        ("reporting", "drop_undated", 11, 10, 1),
        ("reporting", "drop_uncounted", 10, 8, 2),
        ("reporting", "overall", 11, 8, 3),
    ]


def test_reconciliation_accounts_for_full_difference_between_flows(spark):
    raw_df = create_events_df(spark, [event(total=2.5)] * 3 + [event(total=-1.75)])
    assert collect_tuples(audits.flow_reconciliation(raw_df)) == [
        ("2023-01", 2, 0.75, 4, 5, 5.0, -0.75)
    ]


def test_detects_double_reported_events_and_ignores_exact_duplicates(spark):
    reports = [
        event("Éclair", source_url="a"),
        event(" ÉCLAIR", date="1/15/2023", source_url="a"),
        event("éclair", date="2023-01-15 09:00:00"),
        event("Éclair", total=11),
        event("Other"),
    ]
    double_reported_df = audits.double_reported_events(
        create_events_df(spark, reports * 2)
    )
    assert collect_tuples(
        double_reported_df, "company_key", "reports", "sources", "overcount"
    ) == [("éclair", 3, 1, 20)]


def test_null_report_sorts_by_null_count_descending(example):
    assert collect_tuples(profiling.null_report(example.drop("hq_city", "source_url")))[
        :4
    ] == [
        ("percentage_laid_off", 5, 45.45),
        ("total_laid_off", 2, 18.18),
        ("funds_raised", 2, 18.18),
        ("company", 1, 9.09),
    ]


def test_rows_with_all_null_metrics_are_counted_and_listed(example):
    assert collect_tuples(profiling.all_null_audit(example)) == [(11, 1, 9.09)]
    assert values(profiling.all_null_examples(example), "company") == ["Fern"]


def test_coverage_ignores_missing_dates(example):
    coverage_df = profiling.date_coverage(cleaning.clean_for_analysis(example))
    assert collect_tuples(coverage_df) == [
        (datetime(2022, 11, 15), datetime(2025, 2, 1), 809)
    ]


def test_preview_of_selected_columns_is_independent_of_partitioning(example):
    preview_df = profiling.preview(
        example.repartition(5), 2, ["company", "total_laid_off"], "total_laid_off"
    )
    assert collect_tuples(preview_df) == [(" Acme", 100), ("Acme", 100)]


@pytest.mark.parametrize("size", [1, 4, 500])
def test_numeric_summary_matches_numpy(spark, size):
    samples = np.random.default_rng(size).lognormal(size=size).round(1)
    df = create_df(
        spark, "`x.y` double, never int", [(float(sample),) for sample in samples]
    )
    with settings(spark, LARGE_DATA_SPARK_CONF):
        summary = {
            row[0]: row[1:] for row in collect_tuples(profiling.describe_numeric(df))
        }
    stddev = samples.std(ddof=1) if size > 1 else None
    quantiles = np.quantile(samples, [0, 0.25, 0.5, 0.75, 1])
    assert summary["x.y"] == pytest.approx((size, samples.mean(), stddev, *quantiles))
    assert summary["never"] == (0, *[None] * 7)


def test_numeric_summary_stddev_is_numerically_stable_for_large_values(spark):
    df = create_df(
        spark,
        "large double, constant double",
        [(1e12 + offset, 0.1) for offset in (1, 2, 3)],
    )
    stddev_by_column = dict(
        collect_tuples(profiling.describe_numeric(df), "column_name", "stddev")
    )
    assert stddev_by_column == {"large": pytest.approx(1), "constant": 0}
