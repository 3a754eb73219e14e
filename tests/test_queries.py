"""Tests that every exact query matches its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pinkslip.plans.expected import has_expected_sql
from pinkslip.plans.index import QUERIES
from tests.support import (
    LARGE_DATA_SPARK_CONF,
    assert_matches_sql,
    simulate_executor_loss,
    settings,
)

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]

# Queries that use a different code path when a table is too large to broadcast or to sort in one task.
SIZE_DEPENDENT_QUERIES = [
    "read_csv_files",
    "describe_numeric",
    "full_company_ranking",
    "company_concentration",
    "requested_sector_leaders",
    "requested_slice_totals",
    "self_serve_slices",
    "sliced_kpis",
    "focus_kpis",
    "resolve_company_names",
    "merge_corrections",
    "incremental_mart_refresh",
]


def check_against_sql(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_expected_sql(
    spark, subtests, name, small_data, awkward_data, empty_data
):
    data_dirs = {"small": small_data, "awkward": awkward_data, "empty": empty_data}
    with ThreadPoolExecutor() as pool:
        futures = {
            case: pool.submit(
                check_against_sql, spark.newSession(), name, data_dirs[case]
            )
            for case in data_dirs
        }
    for case, future in futures.items():
        with subtests.test(case):
            future.result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_paths_match_expected_sql(spark, awkward_data, name):
    with settings(spark, LARGE_DATA_SPARK_CONF):
        check_against_sql(spark, name, awkward_data)


@pytest.mark.parametrize("name", ["full_company_ranking", "resolve_company_names"])
def test_intermediate_results_survive_executor_loss(spark, awkward_data, name):
    with settings(spark, LARGE_DATA_SPARK_CONF):
        result_df = QUERIES[name](spark, awkward_data)
        simulate_executor_loss(spark)
        assert_matches_sql(result_df, name, awkward_data)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_EXPECTED_SQL]
)
def test_approximate_queries_return_no_rows_for_empty_input(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
