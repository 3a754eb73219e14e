"""Incrementally merge batches of editor corrections into the current reports table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pinkslip import schemas
from pinkslip.operators.corrections import VERSION_COLUMNS, filter_active_reports
from pinkslip.sources.batches import UpsertTable

log = logging.getLogger(__name__)

# Report IDs are sequential and most corrections target recent reports, so a batch touches few ID ranges.
_REPORTS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class MergeReport:
    """Counts of the reports inserted, updated and withdrawn by a merge."""

    inserted: int
    updated: int
    withdrawn: int


def get_report_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the upsert table that holds the latest change for each report.

    Retractions are kept as tombstones, which prevents an older, late-arriving change from restoring a
    withdrawn report.
    """
    return UpsertTable(
        spark, folder, schemas.FEED, "report_id", VERSION_COLUMNS, _REPORTS_PER_RANGE
    )


def merge_corrections(changes: DataFrame, folder: str) -> MergeReport:
    """Atomically upsert a batch of changes into the table in ``folder``.

    Only changes newer than the stored version are applied, so batches can arrive out of order or be replayed.
    Concurrent merges are not supported.
    """
    table = get_report_table(changes.sparkSession, folder)
    batch_number = table.next_number()
    was_active = F.col("old.retracted").eqNullSafe(False)
    is_active = ~F.col("new.retracted")
    merge_metrics = Observation()
    upserts = table.replacements(changes, batch_number).observe(
        merge_metrics,
        F.count_if(~was_active & is_active).alias("inserted"),
        F.count_if(was_active & is_active).alias("updated"),
        F.count_if(was_active & ~is_active).alias("withdrawn"),
    )
    table.write(upserts.select("new.*"), batch_number)
    report = MergeReport(**merge_metrics.get)
    log.info("batch %d of %s: %s", batch_number, folder, report)
    return report


def read_current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports that have not been withdrawn, with the raw values entered by the editors."""
    reports = filter_active_reports(get_report_table(spark, folder).read())
    return reports.select(
        "report_id", *(name for name in reports.columns if name != "report_id")
    )
