"""Impute the headcount of events that lack one and are therefore excluded from every report.

The log headcount is modelled as a sum of three terms, each fitted to the residuals of the previous
ones: a regression on the share of staff laid off and the funds raised, an offset for the peer group
(industry and stage), and an offset for the company, which mostly reflects its size. Each offset is a mean
residual, shrunk toward zero for groups with few events. Unseen groups have an offset of zero.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.numbers import clamp
from pinkslip.functions.text import match_key, strip
from pinkslip.models.holdout import split_by_time
from pinkslip.scaling.joins import fits_broadcast, join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably

_TRAINING_COLUMNS = (
    "company",
    "industry",
    "stage",
    "percentage_laid_off",
    "funds_raised",
    "total_laid_off",
)

_RIDGE_PENALTY = 0.01

# Bin width for the log features. Events in the same bin are aggregated into one weighted regression row.
_GRID_STEP = 0.25

# Shrinkage prior: each group is smoothed with this many pseudo-observations with a residual of zero.
_PRIOR_EVENTS = {"peer_group": 10, "company_key": 1}


def _build_features() -> list[Column]:
    """Return the log share laid off and log funding (0 if missing), plus a missing-value indicator for each."""
    percentage = F.col("percentage_laid_off")
    # Some reports give the share on a 0-100 scale.
    logs = [
        F.log(F.when(percentage > 1, percentage / 100).otherwise(percentage)),
        F.log("funds_raised"),
    ]
    missing_indicators = [value.isNull().cast("double") for value in logs]
    return [F.coalesce(value, F.lit(0.0)) for value in logs] + missing_indicators


def _with_group_keys(events: DataFrame) -> DataFrame:
    peer_group = F.concat_ws("/", strip(F.col("industry")), strip(F.col("stage")))
    return events.withColumns(
        {"peer_group": peer_group, "company_key": match_key(F.col("company"))}
    )


def _fit_regression(training: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a ridge regression and return its predicted log headcount as a column expression."""
    bins = training.groupBy(
        *(F.rint(feature / _GRID_STEP) for feature in features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.avg(F.log("total_laid_off")).alias("label"),
        F.count("*").alias("events"),
    )
    regression = LinearRegression(
        weightCol="events", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = regression.fit(
        checkpoint_reliably(bins.select("features", "label", "events"))
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _add_offsets(
    df: DataFrame, offsets: DataFrame, group_col: str, can_broadcast: bool
) -> DataFrame:
    adjusted = F.col("expected") + F.coalesce("offset", F.lit(0.0))
    return (
        join_lookup(df, offsets, [group_col], "left", can_broadcast)
        .withColumn("expected", adjusted)
        .drop("offset")
    )


def estimate_missing_headcount(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the distinct dated events that lack a headcount or fall on or after ``cutoff``, with an ``estimate``.

    The model is trained on earlier events with a positive headcount, and estimates are clamped to the range
    of those headcounts. The estimate is null if there is no training data.
    """
    headcount = F.col("total_laid_off")
    labelled, to_score = split_by_time(
        raw, headcount.isNotNull(), cutoff, _TRAINING_COLUMNS
    )
    training = labelled.filter(headcount > 0)
    min_headcount, max_headcount = training.agg(
        F.min(headcount), F.max(headcount)
    ).first()
    if min_headcount == max_headcount:
        return to_score.withColumn("estimate", F.lit(min_headcount).cast("double"))

    prediction = _fit_regression(training, _build_features())
    means = training.groupBy("company", "industry", "stage").agg(
        F.count("*").alias("events"),
        F.avg(F.log(headcount)).alias("observed"),
        F.avg(prediction).alias("expected"),
    )
    fitted = checkpoint_reliably(_with_group_keys(means))
    scored = _with_group_keys(to_score).withColumn("expected", prediction)
    residual_sum = F.sum(F.col("events") * (F.col("observed") - F.col("expected")))
    for group_col, prior_events in _PRIOR_EVENTS.items():
        offset = (residual_sum / (F.sum("events") + prior_events)).alias("offset")
        offsets = checkpoint_reliably(fitted.groupBy(group_col).agg(offset))
        can_broadcast = fits_broadcast(offsets)
        fitted, scored = (
            _add_offsets(df, offsets, group_col, can_broadcast)
            for df in (fitted, scored)
        )

    # Round off the last digits, which depend on floating-point summation order.
    estimate = clamp(
        F.exp(F.rint(F.col("expected") * 1e6) / 1e6), min_headcount, max_headcount
    )
    return scored.select(*raw.columns, estimate.alias("estimate"))
