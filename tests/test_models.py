"""Tests for the trained models, evaluated on held-out events."""

import math
import random
import statistics
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pinkslip.functions.dates import timestamp_literal, parse_date
from pinkslip.functions.text import strip
from pinkslip.models.forecast import (
    forecast_monthly_layoffs,
    get_latest_with_intervals,
    compute_rolling_forecasts,
)
from pinkslip.models.headcount import estimate_missing_headcount
from pinkslip.models.holdout import split_by_time
from pinkslip.models.industry import predict_missing_industry
from pinkslip.models.segments import cluster_companies
from pinkslip.operators.cleaning import clean_for_analysis, clean_for_reporting
from pinkslip.operators.views import fact_view
from pinkslip.plans import companies, estimates, inputs, trends
from tests.support import (
    assert_same_rows,
    event,
    create_events_df,
    create_df,
    collect_tuples,
    values,
)

CUTOFF = datetime(2025, 1, 1)
RECENT_DATE = "2025-03-01"


def split_at_cutoff(spark, data_dir):
    distinct_df = inputs.raw(spark, data_dir).distinct()
    is_before_cutoff = parse_date(F.col("date")) < timestamp_literal(CUTOFF)
    return distinct_df.filter(is_before_cutoff), distinct_df.filter(~is_before_cutoff)


def test_training_rows_store_only_training_columns(spark):
    cases = {
        "early": (10, "2023-01-15"),
        "gap": (None, "2023-01-15"),
        "recent": (7, "2025-01-01"),
        "undated": (3, ""),
    }
    raw_df = create_events_df(
        spark, [event(name, *case, source_url=name) for name, case in cases.items()] * 2
    )
    train_df, scoring_df = split_by_time(
        raw_df, F.col("total_laid_off") > 0, datetime(2025, 1, 1), ["company"]
    )
    assert collect_tuples(train_df) == [("early",)]
    assert_same_rows(
        scoring_df, raw_df.filter("company IN ('gap', 'recent')").distinct()
    )
    assert set(values(spark.read.parquet(*train_df.inputFiles()), "source_url")) == {
        None,
        "gap",
        "recent",
    }


def test_headcount_estimates_beat_median_baseline(spark, small_data):
    history_df, holdout_df = split_at_cutoff(spark, small_data)
    estimates_df = estimates.estimate_missing_headcount(spark, small_data)
    assert_same_rows(
        estimates_df.drop("estimate"),
        holdout_df.union(history_df.filter("total_laid_off IS NULL")),
    )

    median = statistics.median(
        values(history_df.filter("total_laid_off > 0"), "total_laid_off")
    )
    eval_rows = collect_tuples(
        estimates_df.filter("total_laid_off > 0"), "total_laid_off", "estimate"
    )
    total_log_error = sum(
        abs(math.log(estimate / actual)) for actual, estimate in eval_rows
    )
    assert total_log_error < 0.6 * sum(
        abs(math.log(median / actual)) for actual, _ in eval_rows
    )


def test_headcount_estimates_are_bounded_and_have_no_target_leakage(spark):
    sizes = {"Small": 10, "Large": 1000}
    train_rows = [
        event(name, size, f"1/{day}/2023")
        for name, size in sizes.items()
        for day in range(1, 20)
    ]
    scoring_rows = [
        event("Small", 1, RECENT_DATE),
        event(" SMALL", 10**6, RECENT_DATE),
        event("Large", None),
        event(
            None,
            None,
            industry=None,
            stage=None,
            percentage_laid_off=-1,
            funds_raised=0,
        ),
        event(
            "Unseen",
            None,
            industry="New",
            percentage_laid_off=1e300,
            funds_raised=1e-300,
        ),
    ]
    predictions = dict(
        collect_tuples(
            estimate_missing_headcount(
                create_events_df(spark, train_rows + scoring_rows), CUTOFF
            ),
            "company",
            "estimate",
        )
    )
    assert predictions["Small"] == predictions[" SMALL"] == pytest.approx(10, rel=0.2)
    assert predictions["Large"] == pytest.approx(1000, rel=0.2)
    assert len(predictions) == 5 and all(
        10 <= estimate <= 1000 for estimate in predictions.values()
    )


@pytest.mark.parametrize(("counts", "estimate"), [([0, -4], None), ([7], 7)])
def test_headcount_estimate_with_little_or_no_training_data(spark, counts, estimate):
    raw_df = create_events_df(spark, [event(total=count) for count in [*counts, None]])
    assert values(estimate_missing_headcount(raw_df, CUTOFF), "estimate") == [estimate]


def test_headcount_estimates_for_edge_cases_are_positive_and_finite(
    spark, awkward_data
):
    predictions = values(
        estimates.estimate_missing_headcount(spark, awkward_data), "estimate"
    )
    assert predictions and all(0 < estimate < math.inf for estimate in predictions)


def test_industry_predictions_beat_majority_class_baseline(spark, small_data):
    history_df, holdout_df = split_at_cutoff(spark, small_data)
    label = strip(F.col("industry"))
    is_labelled = label.isNotNull() & ~label.isin("", "Unknown")
    predictions_df = estimates.predict_missing_industry(spark, small_data)
    assert_same_rows(
        predictions_df.drop("predicted_industry"),
        holdout_df.union(history_df.filter(~is_labelled)),
    )

    train_labels = values(history_df.filter(is_labelled), label)
    assert set(values(predictions_df, "predicted_industry")) <= set(train_labels)
    eval_df = predictions_df.filter(is_labelled)
    accuracy = statistics.mean(values(eval_df, label == F.col("predicted_industry")))
    assert accuracy > 0.6 + statistics.mean(
        values(eval_df, label == statistics.mode(train_labels))
    )


def test_industry_falls_back_from_company_to_name_tokens_to_context_to_majority_class(
    spark,
):
    labels = {
        "Ace Pay": "Finance",
        "Bo Pay": "Finance ",
        "Cy Pay": "Gaming",
        "Dee": "AI",
        "Eve": "AI",
        "Flo": "AI",
    }
    rows = [event(name, industry=industry) for name, industry in labels.items()]
    rows.append(event("Orbit", industry="Space", hq_city="Kourou"))

    expected_in_kourou = {
        "CY-PAY ": "Gaming",
        "New Pay": "Finance",
        "Stranger": "Space",
        None: "Space",
    }
    rows += [
        event(name, date=RECENT_DATE, industry="Never learned", hq_city="Kourou")
        for name in expected_in_kourou
    ]
    rows.append(event("...", date=RECENT_DATE, industry="Never learned"))
    predictions_df = predict_missing_industry(create_events_df(spark, rows), CUTOFF)
    assert dict(
        collect_tuples(predictions_df, "company", "predicted_industry")
    ) == expected_in_kourou | {"...": "AI"}


def test_industry_prediction_is_null_without_training_labels(spark):
    raw_df = create_events_df(
        spark, [event(industry=industry) for industry in (None, " ", "Unknown")]
    )
    assert (
        values(predict_missing_industry(raw_df, CUTOFF), "predicted_industry")
        == [None] * 3
    )


def test_segments_have_low_within_cluster_variance(spark, medium_data):
    clustered_df = companies.cluster_companies(spark, medium_data)
    rows = np.array(
        collect_tuples(clustered_df, "layoff_events", "avg_per_event", "segment")
    )
    log_features = np.log(rows[:, :2])
    segments = rows[:, 2].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((points - centroids[segments]) ** 2).sum() < 0.36 * (points**2).sum()
    assert (nearest_centroid == segments).mean() > 0.98
    assert centroids[0, 0] < centroids[3, 0]


@pytest.mark.parametrize("sizes", [[5], [5, 5, 5], [5, 900], [5, 5, 900]])
def test_companies_with_identical_features_share_segment_in_small_datasets(
    spark, sizes
):
    rows = [event(f"Firm {index}", size) for index, size in enumerate(sizes)] + [
        event(None),
        event("Tiny", 0.9),
    ]
    assignments = collect_tuples(
        cluster_companies(clean_for_reporting(create_events_df(spark, rows))),
        "avg_per_event",
        "segment",
    )
    assert len(assignments) == len(sizes)
    assert (
        len(set(assignments))
        == len({segment for _, segment in assignments})
        == len(set(sizes))
    )


def make_monthly_facts(spark, series):
    """Build a fact DataFrame with one event per industry and month, starting in January 2020."""
    rows = [
        event(
            total=total,
            date=f"{month % 12 + 1}/1/{2020 + month // 12}",
            industry=industry,
        )
        for industry, totals in series.items()
        for month, total in enumerate(totals)
    ]
    return fact_view(clean_for_analysis(create_events_df(spark, rows)))


def test_forecasts_extrapolate_trend_per_segment(spark):
    series = {
        "Flat": [50] * 24,
        "Rising": [1.2**month for month in range(24)],
        "Gone": [40, -5],
    }
    forecast_rows = (
        forecast_monthly_layoffs(make_monthly_facts(spark, series))
        .orderBy("industry", "horizon")
        .collect()
    )
    flat = forecast_rows[:3]
    inactive = forecast_rows[3:6]
    rising = forecast_rows[6:]
    assert [row.year_month for row in forecast_rows] == [
        "2022-01",
        "2022-02",
        "2022-03",
    ] * 3
    assert [row.forecast for row in flat + inactive] == pytest.approx(
        [50] * 3 + [0] * 3
    )
    assert (
        1.2**23 < rising[0].forecast < rising[1].forecast < rising[2].forecast < 1.2**26
    )
    assert all(0 <= row.lower <= row.forecast <= row.upper for row in forecast_rows)


@pytest.mark.parametrize("stray", ["2062-01-15", "2026-05-02"])
def test_single_outlier_date_does_not_change_forecast_months_or_values(
    spark, medium_data, stray
):
    facts_df = inputs.facts(spark, medium_data)
    with_outlier_df = facts_df.union(
        fact_view(clean_for_analysis(create_events_df(spark, [event(date=stray)])))
    )
    assert_same_rows(
        forecast_monthly_layoffs(with_outlier_df, ["stage"]),
        forecast_monthly_layoffs(facts_df, ["stage"]),
    )


def test_each_horizon_is_scored_against_its_calendar_month(spark):
    facts_df = make_monthly_facts(spark, {"Gap": [10, 20, None, 40, 50, 60]})
    forecast_df = compute_rolling_forecasts(
        facts_df, ["industry"], 2, origin="2020-05"
    ).orderBy("origin", "horizon")
    assert values(forecast_df, "actual") == [20, None, None, 40, 50, None, None, None]
    assert values(forecast_df.filter("is_latest"), "last_total") == [50, 50]


def test_single_month_of_history_yields_forecast_without_prediction_interval(spark):
    forecast_df = forecast_monthly_layoffs(make_monthly_facts(spark, {"New": [8]}))
    assert (
        collect_tuples(forecast_df, "forecast", "lower", "upper")
        == [(8, None, None)] * 3
    )


def test_prediction_interval_shifts_smoothly_toward_errors_of_similar_sized_forecasts(
    spark,
):
    # On the square-root scale, the many forecasts of 100 underpredict by 2 and the few of 10,000 by 10.
    sample_sizes = [0, 5, 19, 20, 21, 60]
    rows = [
        (horizon, 24_000, "any", actual is None, forecast, actual)
        for horizon, sample_size in enumerate(sample_sizes, 1)
        for forecast, actual in [
            *[(100, 144)] * 900,
            *[(10_000, 12_100)] * sample_size,
            (10_000, None),
        ]
    ]
    schema = "horizon int, origin int, method string, is_latest boolean, forecast double, actual double"
    intervals_df = get_latest_with_intervals(
        create_df(spark, schema, rows), [], 0.8
    ).orderBy("horizon")
    assert values(intervals_df, F.sqrt("upper")) == pytest.approx(
        [102, 103.6, 105.897, 106, 106.098, 108], abs=1e-3
    )


def test_prediction_intervals_cover_about_80_percent_of_holdout_months(spark):
    rng = random.Random(4)
    levels = {f"Industry {index}": rng.choice([20, 300, 5000]) for index in range(150)}
    series = {
        name: [level * rng.lognormvariate(0, 0.4) for _ in range(39)]
        for name, level in levels.items()
    }
    forecast_df = forecast_monthly_layoffs(
        make_monthly_facts(
            spark, {name: totals[:36] for name, totals in series.items()}
        )
    )
    is_covered = [
        row.lower <= series[row.industry][35 + row.horizon] <= row.upper
        for row in forecast_df.collect()
    ]
    assert 0.74 < statistics.mean(is_covered) < 0.9


def test_backtested_forecasts_beat_naive_baseline(spark, medium_data):
    accuracy_rows = trends.forecast_accuracy(spark, medium_data).collect()
    assert len(accuracy_rows) == 3 and all(
        row.mean_error < row.mean_error_of_repeating for row in accuracy_rows
    )
