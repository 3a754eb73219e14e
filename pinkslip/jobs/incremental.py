"""Incremental job: update the fact table and the yearly mart by loading only new files."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip import schemas
from pinkslip.functions.dates import timestamp_literal
from pinkslip.operators.cleaning import clean_for_reporting
from pinkslip.operators.marts import finalize_yearly_trend
from pinkslip.operators.totals import roll_up, union_by_name, totals_by
from pinkslip.scaling.counting import RowCounter
from pinkslip.scaling.joins import prefilter_if_broadcastable
from pinkslip.scaling.reuse import cached, checkpoint_reliably
from pinkslip.sources.batches import BatchTable, SnapshotTable, YearlyTable
from pinkslip.sources.deliveries import (
    Delivery,
    filter_accepted_events,
    open_new_files,
    parse_records,
    rejected,
)

log = logging.getLogger(__name__)

# Maps each source column to its distinct-count column in the mart.
_DISTINCT_COUNTS = {"company": "companies", "country": "countries"}
_DISTINCT_VALUES_SCHEMA = schemas.build_schema(
    year=schemas.INT, kind=schemas.STRING, name=schemas.STRING
)


class IncrementalMarts:
    """An incrementally maintained fact table and yearly mart, stored in a folder with a manifest of loaded files.

    A run consists of numbered loads, each writing one batch to every table. The mart is written last and commits
    the load. After an interruption, the next run therefore retries the same batch id with the same files and
    overwrites any partial output. Concurrent runs are not supported.
    Files are identified by id or path, so they must be immutable once delivered.

    Distinct counts are not additive, so the companies and countries already counted for each year are also
    persisted. This allows the mart to be updated without rescanning earlier facts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = BatchTable(spark, f"{folder}/loaded_files", schemas.FILES)
        self._rejects = BatchTable(spark, f"{folder}/rejects", schemas.REJECTS)
        self._facts = YearlyTable(spark, f"{folder}/facts", schemas.MART_FACT)
        self._members = YearlyTable(spark, f"{folder}/members", _DISTINCT_VALUES_SCHEMA)
        self._yearly = SnapshotTable(
            spark, f"{folder}/yearly_trend", schemas.MART_YEARLY_TREND
        )

    def loaded_files(self) -> DataFrame:
        """Return the files from all committed loads."""
        return self._files.read(before=self._yearly.next_number())

    def rejects(self) -> DataFrame:
        """Return the malformed records from all committed loads."""
        return self._rejects.read(before=self._yearly.next_number())

    def facts(self) -> DataFrame:
        """Return the fact mart for all committed loads."""
        return self._facts.read(before=self._yearly.next_number())

    def yearly_trend(self) -> DataFrame:
        """Return the yearly mart for all committed loads."""
        return self._yearly.read().orderBy("year")

    def refresh(
        self,
        input_folder: str,
        received_before: datetime | None = None,
        date_formats: Sequence[str] = (),
        files_per_load: int = 10_000,
    ) -> int:
        """Load all new files received before the optional cutoff and return the number of files loaded.

        A large backlog of CSV files is committed in batches of ``files_per_load``.
        """
        is_due = (
            F.lit(True)
            if received_before is None
            else F.col("received_at") < timestamp_literal(received_before)
        )
        files_loaded = 0
        while delivery := open_new_files(
            self._spark, input_folder, self.loaded_files(), is_due, files_per_load
        ):
            files_loaded += self._load(delivery, date_formats)
        log.info("added %d files from %s", files_loaded, input_folder)
        return files_loaded

    def _load(self, delivery: Delivery, date_formats: Sequence[str]) -> int:
        batch_id = self._yearly.next_number()
        file_counter = RowCounter()
        self._files.write(file_counter.watch(delivery.files), batch_id)
        with cached(parse_records(delivery)) as parsed_df:
            self._rejects.write(rejected(parsed_df), batch_id)
            self._facts.write(
                clean_for_reporting(filter_accepted_events(parsed_df), date_formats),
                batch_id,
            )
        self._store_new_members(batch_id)
        self._yearly.write(self._updated_mart(batch_id), batch_id)
        return file_counter.count

    def _store_new_members(self, batch_id: int) -> None:
        unpivoted_df = self._facts.read_batch(batch_id).unpivot(
            "year", list(_DISTINCT_COUNTS), "kind", "name"
        )
        values_df = checkpoint_reliably(
            unpivoted_df.filter(F.col("name").isNotNull()).distinct()
        )
        # Safe to collect: the number of distinct years is bounded.
        years = [row.year for row in values_df.select("year").distinct().collect()]
        seen_df = prefilter_if_broadcastable(
            self._members.read(before=batch_id).filter(F.col("year").isin(years)),
            values_df,
        )
        self._members.write(
            values_df.join(seen_df, _DISTINCT_VALUES_SCHEMA.names, "anti"), batch_id
        )

    def _updated_mart(self, batch_id: int) -> DataFrame:
        count_exprs = (
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in _DISTINCT_COUNTS.items()
        )
        partial_totals_df = union_by_name(
            self._yearly.read(before=batch_id),
            totals_by(self._facts.read_batch(batch_id), ["year"]),
            self._members.read_batch(batch_id).groupBy("year").agg(*count_exprs),
        )
        sum_exprs = (F.sum(name).alias(name) for name in _DISTINCT_COUNTS.values())
        return finalize_yearly_trend(roll_up(partial_totals_df, ["year"], *sum_exprs))
