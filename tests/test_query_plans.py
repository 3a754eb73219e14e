"""Tests for physical plan properties whose performance impact only shows on large tables."""

import re

import pytest

from pinkslip import schemas
from pinkslip.operators import saved_requests, slices, views
from pinkslip.operators.cleaning import clean_for_analysis
from pinkslip.plans.index import QUERIES
from pinkslip.sources import catalog
from tests.support import create_df


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan(spark, small_data, explain):
    return lambda name: explain(QUERIES[name](spark, small_data))


@pytest.mark.parametrize(
    "name",
    [
        "read_csv_files",
        "focus_kpis",
        "sliced_kpis",
        "requested_slice_totals",
        "calendar_rolling_trend",
    ],
)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(plan, name):
    plan_text = plan(name)
    assert not any(
        node in plan_text
        for node in ("Python", "Pandas", "CartesianProduct", "NestedLoopJoin")
    )


def test_marts_prune_columns_and_parse_dates_once(plan):
    plan_text = plan("mart_rolling_trend")
    assert "ReadSchema: struct<date:string,total_laid_off:double>" in plan_text
    assert "IsNotNull(total_laid_off)" in plan_text
    assert plan_text.count("regexp_replace") == 1


def test_null_layoff_count_filter_is_pushed_below_deduplication(plan):
    assert "PushedFilters: [IsNotNull(total_laid_off)" in plan("top_companies")


@pytest.mark.parametrize(
    "name",
    ["top_companies", "ranked_companies", "mart_company_rankings", "preview_rows"],
)
def test_top_n_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_top_n_per_slicer_state_is_limited_before_shuffle(plan):
    assert "row_number(), 30, Partial" in plan("sliced_company_rankings")


def test_sliced_kpis_join_on_industry_year_and_country(plan):
    assert re.search(
        r"Left keys \[3\]: \[industry#\d+, year#\d+, country#\d+\]", plan("sliced_kpis")
    )


def test_small_top_n_requests_are_limited_before_shuffle(spark, example, explain):
    requests_df = create_df(
        spark,
        schemas.REQUESTS,
        [{"request_id": n, "industry": "AI", "top_n": n} for n in (3, 10)],
    )
    leaders_df = saved_requests.requested_sector_leaders(
        views.fact_view(clean_for_analysis(example)), requests_df
    )
    assert "row_number(), 10, Partial" in explain(leaders_df)


def test_key_findings_applies_window_only_to_top_candidates(plan):
    assert re.findall(
        r"windowspecdefinition\((\w+)#\d+, subject", plan("key_findings")
    ) == ["finding"]


@pytest.mark.parametrize(
    "name",
    [
        "column_info",
        "cleaning_funnel",
        "key_findings",
        "mart_company_rankings",
        "restated_monthly_totals",
    ],
)
def test_multi_metric_queries_use_single_scan(plan, name):
    assert plan(name).count("ReadSchema") == 1


def test_single_audit_prunes_unused_columns(plan):
    assert (
        "ReadSchema: struct<total_laid_off:double,percentage_laid_off:double>"
        in plan("missing_metrics_audit")
    )


def test_numeric_summary_reads_only_materialized_value_counts(plan):
    assert "ReadSchema" not in plan("describe_numeric")


def test_timeline_slice_prunes_year_partitions(spark, example, explain):
    catalog.save_table(clean_for_analysis(example), "pruned")
    sliced_df = slices.slice_by_timeline(
        views.fact_view(spark.table("pruned")), 2022, 2023
    )
    partition_filters = next(
        line
        for line in explain(sliced_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 2022" in partition_filters and "<= 2023" in partition_filters
