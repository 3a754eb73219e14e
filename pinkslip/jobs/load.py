"""Load job: clean input CSV files, write the clean table and verify its row count."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pinkslip.jobs.intake import IngestedBatch, ReadOptions, intake
from pinkslip.operators.cleaning import drop_duplicate_rows, standardize_for_analysis
from pinkslip.scaling.counting import RowCounter
from pinkslip.sources.catalog import save_table, get_table_location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The rows that were left after each step of a load, and the files that had no usable header."""

    rejected_records: int
    raw_rows: int
    distinct_rows: int
    clean_rows: int
    stored_rows: int
    unusable_files: int = 0

    @property
    def verified(self) -> bool:
        """Whether the table's row count matches the row count after cleaning."""
        return self.stored_rows == self.clean_rows

    @property
    def steps(self) -> list[tuple[str, int, int]]:
        """``(step, rows_before, rows_after)`` for each filtering step and for the load overall."""
        return [
            ("drop_repeats", self.raw_rows, self.distinct_rows),
            ("drop_no_figures", self.distinct_rows, self.clean_rows),
            ("overall", self.raw_rows, self.clean_rows),
        ]


def write_clean_table(
    source: IngestedBatch, table: str, folder: str | None = None
) -> LoadReport:
    """Clean raw events for analysis and overwrite the table. A row count mismatch only logs a warning."""
    distinct_counter = RowCounter()
    clean_counter = RowCounter()
    deduplicated_df = distinct_counter.watch(drop_duplicate_rows(source.raw))
    save_table(
        clean_counter.watch(
            standardize_for_analysis(deduplicated_df, source.date_formats)
        ),
        table,
        folder,
    )
    stored_rows = source.raw.sparkSession.table(table).count()

    row_counts = (
        source.raw_rows,
        distinct_counter.count,
        clean_counter.count,
        stored_rows,
    )
    report = LoadReport(source.rejected_records, *row_counts, source.unusable_files)
    for step, before, after in report.steps:
        log.info(
            "%s: %d rows before, %d after, %d removed",
            step,
            before,
            after,
            before - after,
        )
    if report.verified:
        log.info("%s holds all %d clean rows", table, stored_rows)
    else:
        log.warning(
            "%s holds %d rows, but cleaning produced %d",
            table,
            stored_rows,
            report.clean_rows,
        )
    return report


def load_clean_table(
    spark: SparkSession,
    input_folder: str,
    table: str,
    folder: str | None = None,
    reading: ReadOptions = ReadOptions(),
) -> LoadReport:
    """Clean the delivery in ``input_folder`` for analysis and overwrite ``table`` with the result.

    Table data is written to ``clean`` and malformed records to ``rejects``, both under ``folder``, which defaults
    to a location in the warehouse.
    """
    with intake(
        spark, input_folder, get_table_location(spark, table, folder), reading
    ) as source:
        return write_clean_table(source, table, folder)
