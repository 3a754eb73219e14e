"""Run each batch job from scratch in a new directory and return its stored output.

Catalog tables get unique names and views are temporary, so published data is not affected.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.functions.dates import timestamp_literal
from pinkslip.jobs import analysis, export, load, merge, publish, slicing
from pinkslip.jobs.incremental import IncrementalMarts
from pinkslip.operators.analysis import union_reports
from pinkslip.operators.marts import control_totals
from pinkslip.plans.inputs import load_clean_events
from pinkslip.scaling.reuse import unique_scratch_path
from pinkslip.sources import catalog
from pinkslip.sources.csv_marts import load_marts
from pinkslip.sources.tables import CHANGE_FEED, SLICE_REQUESTS

_COUNTRY_COMPARISON_SQL = """
    SELECT country, year, sum(total_laid_off) AS total_laid_off, count(*) AS layoff_events
    FROM v_layoffs_clean
    WHERE year BETWEEN :year_start AND :year_end AND country IN (:first, :second, :third)
    GROUP BY country, year
"""


def _unique_table_name() -> str:
    return f"clean_events_{uuid.uuid4().hex}"


def _create_clean_table(spark: SparkSession, data_dir: str) -> str:
    table = _unique_table_name()
    catalog.save_table(
        load_clean_events(spark, data_dir), table, unique_scratch_path(spark, "clean")
    )
    return table


def _run_mart_export(spark: SparkSession, data_dir: str) -> str:
    output_dir = unique_scratch_path(spark, "marts")
    export.export_marts(spark, data_dir, output_dir)
    return output_dir


def load_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a clean table and return its contents."""
    table = _unique_table_name()
    load.load_clean_table(spark, data_dir, table, unique_scratch_path(spark, "clean"))
    return catalog.read_table(spark, table)


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the clean events and the stored table."""
    return catalog.reconcile_load(
        load_clean_events(spark, data_dir), _create_clean_table(spark, data_dir)
    )


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the delivered files and union its five reports."""
    result = analysis.run_analysis(
        spark, data_dir, unique_scratch_path(spark, "analysis"), _unique_table_name()
    )
    return union_reports(result.reports)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create temporary views over the clean table and return each view's row count and total."""
    return publish.publish_views(
        spark, _create_clean_table(spark, data_dir), temporary=True
    )


def run_bound_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query against the views. Quotes in bound parameters are treated as literal data."""
    catalog.register_views(spark, _create_clean_table(spark, data_dir), temporary=True)
    parameters = {
        "year_start": 2022,
        "year_end": 2023,
        "first": "United States",
        "second": "Côte d'Ivoire",
        "third": "x' OR 'a'='a",
    }
    return catalog.run_sql(spark, _COUNTRY_COMPARISON_SQL, parameters)


def self_serve_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five slices for every saved request from the clean table."""
    return slicing.run_slice_requests(
        _create_clean_table(spark, data_dir), SLICE_REQUESTS.read(spark, data_dir)
    )


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CSV marts from the delivered files and return each mart's row count and total."""
    return control_totals(load_marts(spark, _run_mart_export(spark, data_dir)), "mart")


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CSV marts from the delivered files and compute all 22 measures over them."""
    return export.refresh_report(spark, _run_mart_export(spark, data_dir))


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly mart after three refreshes: files received through 2023, the remaining files, and a no-op."""
    marts = IncrementalMarts(spark, unique_scratch_path(spark, "incremental"))
    marts.refresh(data_dir, received_before=datetime(2024, 1, 1))
    marts.refresh(data_dir)
    marts.refresh(data_dir)
    return marts.yearly_trend()


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed in two batches (changes through 2023, then the rest) and return the current reports."""
    output_dir = unique_scratch_path(spark, "reports")
    change_feed = CHANGE_FEED.read(spark, data_dir)
    is_before_cutoff = F.col("changed_at") < timestamp_literal(datetime(2024, 1, 1))
    merge.merge_corrections(change_feed.filter(is_before_cutoff), output_dir)
    merge.merge_corrections(change_feed.filter(~is_before_cutoff), output_dir)
    return merge.read_current_reports(spark, output_dir)
