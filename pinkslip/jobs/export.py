"""Export job: build six CSV marts from a delivery, and refresh the report from those marts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.jobs.intake import IngestedBatch, ReadOptions, intake
from pinkslip.operators.cleaning import clean_for_reporting, truncate_to_int
from pinkslip.operators.marts import build_marts, mart_fact
from pinkslip.operators.measures import Filters, all_measures
from pinkslip.scaling.reuse import cached
from pinkslip.sources.csv_marts import load_marts, write_marts
from pinkslip.sources.versions import get_current_version_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Row counts for an export. ``oversized_counts`` is the number of events whose count overflowed to null."""

    rejected_records: int
    unusable_files: int
    raw_rows: int
    clean_rows: int
    oversized_counts: int
    rows_written: dict[str, int]
    folder: str


def store_marts(source: IngestedBatch, output_folder: str) -> ExportReport:
    """Clean raw events for reporting and write the marts. Totals that overflow a 64-bit integer become null.

    This unpersists ``source``, so it should not be used afterwards.
    """
    spark = source.raw.sparkSession
    laid_off = F.col("total_laid_off")
    with cached(
        mart_fact(clean_for_reporting(source.raw, source.date_formats))
    ) as fact_df:
        # This aggregation also materializes the cache before six writers read it concurrently.
        agg_exprs = (
            F.count("*"),
            F.count_if(laid_off.isNull()),
            F.sum(F.abs(laid_off.cast("double"))) > 2.0**62,
        )
        clean_rows, oversized_counts, may_overflow = fact_df.agg(*agg_exprs).first()
        source.release()
        summable_df = (
            fact_df.withColumn("total_laid_off", laid_off.cast("decimal(19)"))
            if may_overflow
            else fact_df
        )
        marts = {
            name: truncate_to_int(mart)
            for name, mart in build_marts(summable_df).items()
        }
        rows_written = write_marts(spark, marts, output_folder)
    version_path = get_current_version_path(spark, output_folder)
    log.info("%d raw rows, %d clean rows", source.raw_rows, clean_rows)
    if oversized_counts:
        log.warning(
            "%d events have a count too large to store, and add nothing to the totals",
            oversized_counts,
        )
    for mart, row_count in rows_written.items():
        log.info("wrote %d rows to %s/%s", row_count, version_path, mart)
    input_counts = source.rejected_records, source.unusable_files, source.raw_rows
    return ExportReport(
        *input_counts, clean_rows, oversized_counts, rows_written, version_path
    )


def export_marts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    reading: ReadOptions = ReadOptions(),
) -> ExportReport:
    """Clean a delivery for reporting and write the marts, replacing the previous version once all are complete.

    Each mart is written to a subfolder of the same name under the returned report's ``folder``. Malformed records
    are written to ``rejects`` under ``output_folder``.
    """
    with intake(spark, input_folder, output_folder, reading) as source:
        return store_marts(source, output_folder)


def refresh_report(
    spark: SparkSession, mart_folder: str, filters: Mapping[str, Filters] | None = None
) -> DataFrame:
    """Load the exported marts and evaluate all 22 measures, applying optional filters keyed by mart name."""
    return all_measures(load_marts(spark, mart_folder), filters)
