"""Shared ingestion step for jobs that read deliveries: parse once and quarantine malformed records."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pinkslip.scaling.concurrency import coalesce_small_partitions
from pinkslip.scaling.counting import RowCounter
from pinkslip.sources.deliveries import (
    filter_accepted_events,
    list_extra_columns,
    open_delivery,
    parsed_once,
    rejected,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading additional columns and date formats.

    ``extra_columns`` lists normalized header names to pass through as strings, and ``all_columns`` passes through every
    extra column. ``date_formats`` lists fallback Spark datetime patterns for dates that match no default format.
    """

    extra_columns: Sequence[str] = ()
    all_columns: bool = False
    date_formats: Sequence[str] = ()


@dataclass(frozen=True)
class IngestedBatch:
    """Parsed records from a delivery, with counts of accepted rows, rejected records and unusable files."""

    parsed: DataFrame
    date_formats: Sequence[str]
    raw_rows: int
    rejected_records: int
    unusable_files: int
    cache: ExitStack

    @property
    def raw(self) -> DataFrame:
        """The accepted events."""
        return filter_accepted_events(self.parsed).drop("record_id")

    def release(self) -> None:
        """Unpersist the parsed records early, once a downstream step has materialized the data it needs."""
        self.cache.close()


@contextmanager
def intake(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    reading: ReadOptions = ReadOptions(),
) -> Iterator[IngestedBatch]:
    """Read a delivery and cache its events for the duration of the ``with`` block.

    Malformed records and all records from unusable files overwrite ``rejects`` in the output folder. If there are
    unusable files and no accepted events, raise ``ValueError`` before any other output is overwritten.
    """
    rejects_folder = f"{output_folder}/rejects"
    delivery = open_delivery(spark, input_folder)
    extra_columns = (
        list_extra_columns(delivery) if reading.all_columns else reading.extra_columns
    )
    with ExitStack() as stack:
        parsed_df = stack.enter_context(parsed_once(delivery, extra_columns))
        record_counter = RowCounter()
        reject_counter = RowCounter()
        reject_counter.watch(rejected(record_counter.watch(parsed_df))).write.parquet(
            rejects_folder, mode="overwrite"
        )
        log.info(
            "read %d records and set %d aside in %s",
            record_counter.count,
            reject_counter.count,
            rejects_folder,
        )
        raw_rows = record_counter.count - reject_counter.count
        unusable_count = delivery.unusable_files().count()
        if unusable_count and not raw_rows:
            raise ValueError(
                f"no file in {input_folder} has both a usable header and an event; see {rejects_folder}"
            )
        if unusable_count:
            examples = ", ".join(
                file.file_name for file in delivery.unusable_files().take(5)
            )
            log.warning(
                "%d files have no usable header, such as %s", unusable_count, examples
            )
        coalesced_df = coalesce_small_partitions(parsed_df, record_counter.count)
        yield IngestedBatch(
            coalesced_df,
            reading.date_formats,
            raw_rows,
            reject_counter.count,
            unusable_count,
            stack,
        )
