"""Cluster companies into segments by layoff frequency and size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.operators.cleaning import require_not_null
from pinkslip.scaling.reuse import checkpoint_reliably

_FEATURE_COLUMNS = ("layoff_events", "avg_per_event")


def _stable_stddev(value: Column) -> Column:
    """Return the population standard deviation, with exactly 0 for a constant column to avoid rounding error."""
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)


def cluster_companies(
    reported: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return the event count, mean event size and k-means ``segment`` of each non-null company.

    Only events with a positive headcount are included. Both features span orders of magnitude, so they are
    log-transformed and scaled to mean 0 and variance 1. Segments are numbered by ascending layoff frequency.
    """
    events = require_not_null(reported, ["company"]).filter(F.col("total_laid_off") > 0)
    companies = checkpoint_reliably(
        events.groupBy("company").agg(
            F.count("*").alias("layoff_events"),
            F.avg("total_laid_off").alias("avg_per_event"),
        )
    )
    log_features = [F.log(name) for name in _FEATURE_COLUMNS]
    feature_stats = companies.agg(
        *(F.array(F.avg(value), _stable_stddev(value)) for value in log_features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return companies.withColumn("segment", F.lit(0))

    def standardize(value: Column, mean: float, stddev: float) -> Column:
        return (value - mean) / stddev if stddev else F.lit(0.0)

    features = F.array(
        *(
            standardize(value, *stats)
            for value, stats in zip(log_features, feature_stats, strict=True)
        )
    )
    training = companies.withColumn("features", array_to_vector(features))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(training)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(training).select(
        *companies.columns, segment_ids[F.col("prediction")].alias("segment")
    )
