"""Forecast monthly layoffs per segment, with prediction intervals based on backtest errors.

Layoffs are correlated across segments, and most segments are too sparse to show a trend of their own.
The default method therefore assumes that a segment keeps its share of the overall trend. Another method is
selected only if it has clearly performed better. All steps are windows or aggregations over monthly totals.

The intervals are distribution-free. They are quantiles of backtest errors, pooled by horizon and
forecast size bucket, because small forecasts are far less certain.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pinkslip.functions.dates import month_index, month_start, format_month_index
from pinkslip.functions.numbers import clamp
from pinkslip.functions.rows import make_struct, explode_structs
from pinkslip.operators.totals import trailing_window
from pinkslip.operators.trends import (
    SEGMENT_COLUMNS,
    active_month_totals,
    fill_missing_months,
)
from pinkslip.scaling.reuse import checkpoint_reliably

# The first method is the default.
METHODS = (
    "share_of_overall_wave",
    "own_momentum",
    "mean_of_3_months",
    "mean_of_12_months",
)

# The default is replaced only if its sum of squared errors exceeds another method's by this factor.
_METHOD_SELECTION_MARGIN = 1.5

# Weight of the pooled errors in an interval, as an equivalent number of errors from the forecast's size bucket.
_POOLED_ERRORS = 20

# A month is an outlier if it has less than this share of the median event count, or follows a longer gap than this.
_OUTLIER_SHARE = 0.2
_OUTLIER_GAP_MONTHS = 12


def _time_ordered_window(segment_cols: Sequence[str]) -> WindowSpec:
    """Return a per-segment window ordered by month. Aggregates cover the current and all preceding months."""
    return Window.partitionBy(*segment_cols).orderBy("month_number")


def _shift_by_months(
    value: Column | str, months: int, segment_cols: Sequence[str]
) -> Column:
    """Return the value ``months`` calendar months later (earlier if negative), or null if that month is missing."""
    return F.first(value).over(
        _time_ordered_window(segment_cols).rangeBetween(months, months)
    )


def _with_momentum(
    series: DataFrame, value_col: str, segment_cols: Sequence[str], horizon: int
) -> DataFrame:
    """Add ``<value_col>_ahead``, an array of monthly forecasts that extrapolate the latest growth.

    The momentum coefficient is fitted on the series to date, by ridge regression of each log change
    on the preceding growth. Forecasts are clamped to at most doubling or halving per month.
    """
    window = _time_ordered_window(segment_cols)
    logs = F.array(
        *(
            _shift_by_months(F.log1p(value_col), -months, segment_cols)
            for months in range(horizon + 2)
        )
    )
    lags = F.col("logs")

    def extrapolate(months: int) -> Column:
        past_growth = lags[months] - lags[months + 1]
        observed_change = lags[0] - lags[months]
        sum_xy, sum_xx = (
            F.sum(past_growth * factor).over(window)
            for factor in (observed_change, past_growth)
        )
        coefficient = sum_xy / (sum_xx + 1)
        log_change = F.coalesce(coefficient * (lags[0] - lags[1]), F.lit(0.0))
        return F.col(value_col) * F.exp(
            clamp(log_change, -months * math.log(2), months * math.log(2))
        )

    forecasts = F.array(*map(extrapolate, range(1, horizon + 1)))
    return (
        series.withColumn("logs", logs)
        .withColumn(f"{value_col}_ahead", forecasts)
        .drop("logs")
    )


def _last_regular_month(monthly: DataFrame) -> Column:
    """Return the index of the last month that is not an outlier."""
    event_counts = monthly.groupBy("busy").agg(F.sum("layoff_events").alias("events"))
    has_enough_events = F.col("events") >= _OUTLIER_SHARE * F.median("events").over(
        Window.partitionBy()
    )
    candidates = event_counts.withColumn("is_filled", has_enough_events).filter(
        "is_filled"
    )
    gap_months = F.coalesce(
        F.col("busy") - F.lag("busy").over(Window.orderBy("busy")), F.lit(0)
    )
    regular_months = candidates.withColumn("silence", gap_months).filter(
        F.col("silence") <= _OUTLIER_GAP_MONTHS
    )
    return F.lit(regular_months.agg(F.max("busy")).first()[0])


def _build_monthly_history(
    facts: DataFrame, segment_cols: Sequence[str], horizon: int, origin: str | None
) -> DataFrame:
    """Return each segment's monthly ``total`` along with ``wave``, the month's event count across all segments.

    Months with no events at all are treated as missing data and dropped. Negative totals are clamped to zero.
    """
    monthly = active_month_totals(facts, segment_cols)
    last_month = (
        _last_regular_month(monthly)
        if origin is None
        else month_index(month_start(F.lit(origin)))
    )
    filled = fill_missing_months(
        monthly.filter(F.col("busy") <= last_month), segment_cols
    )
    filled = filled.withColumn("total", F.greatest("monthly_total", F.lit(0.0)))
    overall_counts = (
        filled.groupBy("month_number")
        .agg(F.sum("layoff_events").alias("wave"))
        .filter(F.col("wave") > 0)
    )
    # The overall counts have one row per month, so the unpartitioned window and the broadcast stay small.
    history = filled.join(
        F.broadcast(_with_momentum(overall_counts, "wave", [], horizon)), "month_number"
    )
    return _with_momentum(history, "total", segment_cols, horizon)


def compute_rolling_forecasts(
    facts: DataFrame,
    segment_cols: Sequence[str],
    horizon: int,
    origin: str | None = None,
) -> DataFrame:
    """Compute rolling-origin forecasts as of each month end, with the ``actual`` total where known.

    Methods are selected by their one-month-ahead errors up to each origin, which avoids look-ahead bias.
    """
    window = _time_ordered_window(segment_cols)

    def moving_average(value_col: str, months: int) -> Column:
        return F.avg(value_col).over(
            trailing_window("month_number", months, segment_cols)
        )

    def predict_all_methods(step: int) -> Column:
        """Return an array with one forecast per method, in ``METHODS`` order."""
        share_forecast = (
            F.col("total_12") / F.col("wave_12") * F.col("wave_ahead")[step]
        )
        return F.array(
            share_forecast, F.col("total_ahead")[step], "total_3", "total_12"
        )

    def score_method(method: int) -> Column:
        loss = F.sum((F.col("was_expected")[method] - F.col("total")) ** 2).over(window)
        return make_struct(
            loss=loss * (_METHOD_SELECTION_MARGIN if method else 1.0), method=method
        )

    scored = (
        _build_monthly_history(facts, segment_cols, horizon, origin)
        .withColumns(
            {
                "total_3": moving_average("total", 3),
                "total_12": moving_average("total", 12),
                "wave_12": moving_average("wave", 12),
            }
        )
        .withColumn(
            "was_expected", _shift_by_months(predict_all_methods(0), -1, segment_cols)
        )
        .withColumn("best", F.least(*map(score_method, range(len(METHODS))))["method"])
        .withColumn(
            "actuals",
            F.array(
                *(
                    _shift_by_months("total", step + 1, segment_cols)
                    for step in range(horizon)
                )
            ),
        )
        .withColumn("is_latest", F.lead("month_number").over(window).isNull())
    )
    best_method = F.col("best")
    actuals = F.col("actuals")
    return scored.select(
        *segment_cols,
        F.col("month_number").alias("origin"),
        "is_latest",
        F.col("total").alias("last_total"),
        F.lit(list(METHODS))[best_method].alias("method"),
        explode_structs(
            make_struct(
                horizon=step + 1,
                forecast=predict_all_methods(step)[best_method],
                actual=actuals[step],
            )
            for step in range(horizon)
        ),
    )


def forecast_monthly_layoffs(
    facts: DataFrame,
    segment_cols: Sequence[str] = SEGMENT_COLUMNS,
    horizon: int = 3,
    coverage: float = 0.8,
    origin: str | None = None,
) -> DataFrame:
    """Forecast each segment's layoffs for the ``horizon`` months after ``origin``, given as ``yyyy-MM``.

    Later facts are ignored. ``origin`` defaults to the last non-outlier month. It is assumed to be complete, so pass
    the previous month if it is still in progress. An origin without events falls back to the last month with events.

    ``lower`` and ``upper`` should contain the actual total in at least ``coverage`` of cases. They are null
    if the history is too short to produce any backtest errors.
    """
    return get_latest_with_intervals(
        compute_rolling_forecasts(facts, segment_cols, horizon, origin),
        segment_cols,
        coverage,
    )


def get_latest_with_intervals(
    rolling_forecasts: DataFrame, segment_cols: Sequence[str], coverage: float
) -> DataFrame:
    """Return the latest forecasts from :func:`compute_rolling_forecasts`, with intervals based on earlier errors.

    Each size bucket's error quantiles are shrunk toward the pooled quantiles, less so the more errors it has.
    """
    forecast = F.col("forecast")
    size_bucket = F.floor(F.log2(forecast + 1)).alias("size")
    forecasts = checkpoint_reliably(rolling_forecasts.select("*", size_bucket))

    # The square root stabilizes error variance across larger and smaller forecasts in a bucket.
    error = F.sqrt("actual") - F.sqrt(forecast)
    quantiles = F.percentile_approx(
        error, [(1 - coverage) / 2, (1 + coverage) / 2], 1000
    )
    bucket_weight = (F.count(error) / (F.count(error) + _POOLED_ERRORS)).alias("trust")
    # Safe to broadcast: both tables have at most one row per horizon and power of two.
    by_size = F.broadcast(
        forecasts.groupBy("horizon", "size").agg(
            quantiles.alias("of_size"), bucket_weight
        )
    )
    by_horizon = F.broadcast(
        forecasts.groupBy("horizon").agg(quantiles.alias("of_horizon"))
    )
    bucket_errors = F.coalesce("of_size", "of_horizon")
    errors = F.zip_with(
        bucket_errors,
        "of_horizon",
        lambda bucket, pooled: pooled + F.col("trust") * (bucket - pooled),
    )

    def compute_bound(offset: Column, widens_interval: Column) -> Column:
        return F.when(
            widens_interval, F.greatest(F.sqrt(forecast) + offset, F.lit(0.0)) ** 2
        ).when(~widens_interval, forecast)

    latest = (
        forecasts.filter("is_latest")
        .join(by_size, ["horizon", "size"])
        .join(by_horizon, "horizon")
    )
    return latest.select(
        *segment_cols,
        format_month_index(F.col("origin") + F.col("horizon")).alias("year_month"),
        "horizon",
        "method",
        "forecast",
        compute_bound(errors[0], errors[0] < 0).alias("lower"),
        compute_bound(errors[1], errors[1] > 0).alias("upper"),
    )


def evaluate_forecast_accuracy(
    facts: DataFrame, segment_cols: Sequence[str] = SEGMENT_COLUMNS, horizon: int = 3
) -> DataFrame:
    """Return the mean absolute error per horizon for the backtest forecasts and a naive last-month baseline."""
    backtest = compute_rolling_forecasts(facts, segment_cols, horizon).filter(
        F.col("actual").isNotNull()
    )

    def mean_absolute_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.col(prediction_col) - F.col("actual")))

    return backtest.groupBy("horizon").agg(
        F.count("*").alias("forecasts"),
        mean_absolute_error("forecast").alias("mean_error"),
        mean_absolute_error("last_total").alias("mean_error_of_repeating"),
    )
