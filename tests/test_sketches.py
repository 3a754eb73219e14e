"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from pinkslip.operators import sketches
from pinkslip.operators.cleaning import clean_for_reporting
from pinkslip.plans import estimates, inputs
from pinkslip.schemas import NUMERIC_COLUMNS
from pinkslip.sources.tables import RAW_EVENTS
from tests.support import event, create_events_df, read_table, collect_tuples


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table(data_dir, RAW_EVENTS):
        for column in NUMERIC_COLUMNS:
            if row[column] is not None:
                groups[
                    "Unknown" if row["industry"] is None else row["industry"], column
                ].append(row[column])

    actual = {
        (row[0], row[1]): row[2:]
        for row in collect_tuples(estimates.approx_quartiles(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, (count, *quartiles) in actual.items():
        assert count == len(groups[key])
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert quartile in groups[key]
            assert (
                sum(value < quartile for value in groups[key])
                <= (fraction + 0.01) * count
            )
            assert (
                sum(value <= quartile for value in groups[key])
                >= (fraction - 0.01) * count
            )


def test_approx_company_counts_are_within_tolerance_at_every_cube_level(
    spark, data_dir
):
    groups = defaultdict(list)
    for industry, year, company in collect_tuples(
        inputs.load_reporting_events(spark, data_dir), "industry", "year", "company"
    ):
        for key in [(industry, year), (industry, None), (None, year), (None, None)]:
            groups[key].append(company)

    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_companies_affected(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, (event_count, company_count) in actual.items():
        assert event_count == len(groups[key])
        assert company_count == pytest.approx(
            len(set(groups[key]) - {None}), rel=0.05, abs=2
        )


def test_sketches_from_separate_loads_can_be_merged(spark):
    first_df, second_df = (
        sketches.company_sketches(
            clean_for_reporting(create_events_df(spark, map(event, names)))
        )
        for names in (["A", "B", None], ["B", ""])
    )
    merged_df = sketches.approx_companies_affected(first_df.union(second_df))
    assert set(collect_tuples(merged_df, "layoff_events", "companies")) == {(5, 3)}


def test_frequent_companies_match_exact_heavy_hitters(spark, data_dir):
    counts = Counter(
        row["company"]
        for row in read_table(data_dir, RAW_EVENTS)
        if row["company"] is not None
    )
    expected = {
        name: count for name, count in counts.items() if 200 * count >= counts.total()
    }
    assert (
        dict(collect_tuples(estimates.approx_frequent_companies(spark, data_dir)))
        == expected
    )


def test_company_at_frequency_threshold_is_retained_among_many_rare_companies(spark):
    names = ["Early"] * 50 + ["Almost"] * 49 + [f"Firm {i}" for i in range(9901)]
    assert collect_tuples(
        sketches.approx_frequent_companies(create_events_df(spark, map(event, names)))
    ) == [("Early", 50)]
