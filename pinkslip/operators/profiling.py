"""Data profiling for any table. Each profile uses a fixed number of scans, regardless of column count.

Pass the output of :func:`compute_column_counts` as ``tallied`` to share one scan instead of rereading the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pinkslip.functions.dates import full_days_between
from pinkslip.functions.numbers import HALF_EVEN, percent
from pinkslip.functions.rows import make_struct, named, explode_structs
from pinkslip.operators.cleaning import all_null
from pinkslip.scaling.ordering import with_running_sum
from pinkslip.schemas import METRIC_COLUMNS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def preview(
    df: DataFrame,
    limit: int = 10,
    columns: Sequence[str] = (),
    largest: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows in a deterministic order.

    Rows are sorted by ``largest`` descending, if given, and then by the remaining columns, with nulls last.
    """
    selected_df = df.select(*map(named, columns or df.columns))
    primary_order = [named(largest).desc_nulls_last()] if largest else []
    tiebreakers = [
        named(name).asc_nulls_last() for name in selected_df.columns if name != largest
    ]
    return selected_df.orderBy(*primary_order, *tiebreakers).limit(limit)


def compute_column_counts(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return a single row with ``row_count`` and each column's non-null count, followed by any extra aggregates."""
    non_null_counts = (
        F.count(named(name)).alias(f"non_null_{position}")
        for position, name in enumerate(df.columns)
    )
    return df.agg(F.count("*").alias("row_count"), *non_null_counts, *extra_aggregates)


def count_all_null_rows(columns: Sequence[str] = METRIC_COLUMNS) -> Column:
    """Return the all-null row count aggregate that :func:`all_null_audit` requires in ``tallied``."""
    return F.count_if(all_null(columns)).alias("missing_rows")


def date_range(column: str = "date") -> tuple[Column, Column]:
    """Return the min and max date aggregates that :func:`date_coverage` requires in ``tallied``."""
    return F.min(named(column)).alias("earliest"), F.max(named(column)).alias("latest")


def column_info(df: DataFrame, tallied: DataFrame | None = None) -> DataFrame:
    """Return each column's position, name, data type and non-null count, along with the table shape."""
    column_structs = (
        make_struct(
            position=position,
            column_name=name,
            data_type=dtype,
            non_null=F.col(f"non_null_{position}"),
            row_count=F.col("row_count"),
            column_count=len(df.columns),
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    return (tallied or compute_column_counts(df)).select(
        explode_structs(column_structs)
    )


def _columns_with_nulls(df: DataFrame, tallied: DataFrame | None) -> DataFrame:
    counts_df = column_info(df, tallied).withColumn(
        "null_count", F.col("row_count") - F.col("non_null")
    )
    return counts_df.filter(F.col("null_count") > 0)


def null_report(df: DataFrame, tallied: DataFrame | None = None) -> DataFrame:
    """Return the null count and percentage for each column with nulls, sorted by null count descending."""
    null_pct = HALF_EVEN(percent(F.col("null_count"), F.col("row_count")), 2)
    report_df = _columns_with_nulls(df, tallied).orderBy(
        F.desc("null_count"), "position"
    )
    return report_df.select("column_name", "null_count", null_pct.alias("null_pct"))


def remaining_nulls(df: DataFrame, tallied: DataFrame | None = None) -> DataFrame:
    """Return the null count for each column with nulls, in schema order."""
    return (
        _columns_with_nulls(df, tallied)
        .select("position", "column_name", "null_count")
        .orderBy("position")
    )


def all_null_audit(
    df: DataFrame,
    columns: Sequence[str] = METRIC_COLUMNS,
    tallied: DataFrame | None = None,
) -> DataFrame:
    """Return a single row with the count and percentage of rows where all of the given columns are null."""
    total_rows = F.col("row_count")
    missing_rows = F.col("missing_rows")
    missing_pct = HALF_EVEN(percent(missing_rows, total_rows), 2)
    counts_df = tallied or compute_column_counts(df, count_all_null_rows(columns))
    return counts_df.select(
        total_rows.alias("total_rows"), missing_rows, missing_pct.alias("missing_pct")
    )


def all_null_examples(
    df: DataFrame, columns: Sequence[str] = METRIC_COLUMNS, limit: int = 10
) -> DataFrame:
    """Return a deterministic sample of the rows counted by :func:`all_null_audit`."""
    return preview(df.filter(all_null(columns)), limit)


def date_coverage(
    df: DataFrame, column: str = "date", tallied: DataFrame | None = None
) -> DataFrame:
    """Return a single row with the earliest and latest timestamps and the number of full days between them."""
    span = full_days_between(F.col("earliest"), F.col("latest"))
    return (tallied or compute_column_counts(df, *date_range(column))).select(
        "earliest", "latest", span.alias("span_days")
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    The table is scanned once to compute value frequencies, and all statistics are derived from those.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        raise ValueError("the table has no numeric column to describe")
    unpivot_expr = explode_structs(
        make_struct(column_name=name, value=named(name).cast("double"))
        for name in numeric_cols
    )
    frequencies_df = (
        df.select(unpivot_expr)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .count()
    )
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(numeric_cols)).alias("column_name")
    )
    return columns_df.join(
        F.broadcast(_summarize_frequencies(frequencies_df)), "column_name", "left"
    ).fillna(0, "value_count")


def _summarize_frequencies(frequencies_df: DataFrame) -> DataFrame:
    """Compute one row of statistics per column with non-null values, from the ``count`` of each ``value``.

    Spark's ``percentile`` collects all distinct values of a column in a single task. A running sum of the counts
    in value order finds the same quantile positions while keeping the computation distributed.
    """
    value, count = F.col("value"), F.col("count")
    cumulative_df = with_running_sum(
        frequencies_df, count, [value.asc()], ["column_name"]
    )
    means_df = cumulative_df.groupBy("column_name").agg(
        F.sum(count / F.col("group_sum") * value).alias("mean")
    )
    variance = F.try_divide(
        F.sum(count * (value - F.col("mean")) ** 2), F.sum(count) - 1
    )

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_sum") > index, value))

    def compute_quantile(fraction: float) -> Column:
        position = (F.col("group_sum") - 1) * fraction
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        cumulative_df.join(F.broadcast(means_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("value_count"),
            F.max("mean").alias("mean"),
            F.sqrt(variance).alias("stddev"),
            F.min(value).alias("min"),
            *(
                compute_quantile(fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ),
            F.max(value).alias("max"),
        )
    )
