"""Approximate aggregations with stated error bounds, using sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.functions.rows import make_struct
from pinkslip.operators.cleaning import fill_categories, require_not_null
from pinkslip.operators.profiling import QUARTILES
from pinkslip.schemas import NUMERIC_COLUMNS

# 2**14 registers take at most 16 KB and give a standard error of 0.8%, so 5% is six standard errors away.
_REGISTER_BITS = 14


def approx_quartiles(
    raw: DataFrame,
    group_col: str = "industry",
    columns: Sequence[str] = NUMERIC_COLUMNS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the non-null count and approximate quartiles of each numeric column per category.

    Each quartile is an observed value whose rank differs from the exact rank by at most
    ``rank_error`` times the value count.
    """
    summaries = (
        make_struct(
            column_name=name,
            value_count=F.count(name),
            quartiles=F.percentile_approx(
                name, list(QUARTILES.values()), round(1 / rank_error)
            ),
        )
        for name in columns
    )
    quartiles = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return (
        fill_categories(raw, [group_col])
        .groupBy(group_col)
        .agg(F.array(*summaries).alias("summaries"))
        .select(group_col, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select(group_col, "column_name", "value_count", *quartiles)
    )


def company_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of companies per industry and year.

    Sketches can be merged across groups, or across loads of one group, without rescanning the events.
    """
    # Hash the names first because the sketch ignores empty strings.
    company_hash = F.when(F.col("company").isNotNull(), F.xxhash64("company"))
    return events.groupBy("industry", "year").agg(
        F.count("*").alias("layoff_events"),
        F.hll_sketch_agg(company_hash, _REGISTER_BITS).alias("company_sketch"),
    )


def approx_companies_affected(sketches: DataFrame) -> DataFrame:
    """Cube event counts and estimated distinct companies by industry and year. A null dimension means all values."""
    estimated_companies = F.hll_sketch_estimate(F.hll_union_agg("company_sketch"))
    return sketches.cube("industry", "year").agg(
        F.sum("layoff_events").alias("layoff_events"),
        estimated_companies.alias("companies"),
    )


def approx_frequent_companies(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return event counts for companies with at least ``min_share`` of the events that have a non-null company.

    A Misra-Gries summary with ``2 / min_share`` counters per task finds candidates with no false
    negatives. A second pass counts only those candidates to remove false positives.
    """
    names = require_not_null(raw, ["company"]).select("company")
    frequent_items = names.freqItems(["company"], min_share / 2)
    candidates = frequent_items.select(F.explode("company_freqItems").alias("name"))
    return (
        names.join(F.broadcast(candidates), F.col("company") == F.col("name"), "left")
        .groupBy("name")
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
        .filter(F.col("name").isNotNull() & (F.col("share") >= min_share))
        .select(
            F.col("name").alias("company"), F.col("count").alias("estimated_events")
        )
    )
