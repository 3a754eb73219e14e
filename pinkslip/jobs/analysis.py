"""Analysis job: profile, clean and load a delivery, audit the result and build the five standard reports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.functions.rows import make_struct, explode_structs
from pinkslip.jobs.intake import ReadOptions, intake
from pinkslip.jobs.load import LoadReport, write_clean_table
from pinkslip.operators import profiling
from pinkslip.operators.analysis import build_standard_reports
from pinkslip.scaling.concurrency import for_each_table
from pinkslip.scaling.reuse import checkpoint_aggregate
from pinkslip.sources.catalog import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisResult:
    """Row counts for the load, plus the result tables, keyed by name and read back from the output folder."""

    load: LoadReport
    profile: dict[str, DataFrame]
    audit: dict[str, DataFrame]
    reports: dict[str, DataFrame]


def run_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    table: str = "layoffs",
    reading: ReadOptions = ReadOptions(),
) -> AnalysisResult:
    """Run the analysis end to end, from input files to the report tables used for the charts.

    Under ``output_folder``, write the data for ``table`` to ``clean``, malformed records to ``rejects``, and
    one Parquet table per result to ``profile``, ``audit`` and ``reports``. Existing output is overwritten.
    """
    with intake(spark, input_folder, output_folder, reading) as source:
        profile = _write_tables(
            _profile_raw_data(source.raw), f"{output_folder}/profile"
        )
        load_report = write_clean_table(source, table, output_folder)
    clean_df = read_table(spark, table)
    audit = _write_tables(
        _audit_clean_data(clean_df, load_report), f"{output_folder}/audit"
    )
    reports = _write_tables(
        build_standard_reports(clean_df), f"{output_folder}/reports"
    )
    return AnalysisResult(load_report, profile, audit, reports)


def audit_missing_metrics(raw_df: DataFrame, output_folder: str) -> DataFrame:
    """Count rows where both metrics are null and write ten examples for manual review."""
    _write_tables(
        {"missing_metrics_examples": profiling.all_null_examples(raw_df)}, output_folder
    )
    return profiling.all_null_audit(raw_df)


def _profile_raw_data(raw_df: DataFrame) -> dict[str, DataFrame]:
    counts_df = checkpoint_aggregate(
        profiling.compute_column_counts(raw_df, profiling.count_all_null_rows())
    )
    return {
        "preview": profiling.preview(raw_df, largest="total_laid_off"),
        "columns": profiling.column_info(raw_df, counts_df),
        "numeric_summary": profiling.describe_numeric(raw_df),
        "nulls": profiling.null_report(raw_df, counts_df),
        "missing_metrics": profiling.all_null_audit(raw_df, tallied=counts_df),
        "missing_metrics_examples": profiling.all_null_examples(raw_df),
    }


def _audit_clean_data(
    clean_df: DataFrame, load_report: LoadReport
) -> dict[str, DataFrame]:
    steps = explode_structs(
        make_struct(
            step=step,
            rows_before=F.lit(before).cast("long"),
            rows_after=F.lit(after).cast("long"),
        )
        for step, before, after in load_report.steps
    )
    step_counts_df = clean_df.sparkSession.range(1, numPartitions=1).select(steps)
    counts_df = checkpoint_aggregate(
        profiling.compute_column_counts(clean_df, *profiling.date_range())
    )
    return {
        "rows_removed": step_counts_df.withColumn(
            "rows_removed", F.col("rows_before") - F.col("rows_after")
        ),
        "remaining_nulls": profiling.remaining_nulls(clean_df, counts_df),
        "date_coverage": profiling.date_coverage(clean_df, tallied=counts_df),
        "preview": profiling.preview(clean_df, 5, largest="total_laid_off"),
    }


def _write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}", mode="overwrite")
        log.info("delivered %s/%s", folder, name)
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    return for_each_table(tables, write_and_reload)
