"""Reporting fact table maintained from a stream of delivered CSV records."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip import schemas
from pinkslip.operators.cleaning import clean_for_reporting
from pinkslip.scaling.concurrency import repartition_to_cores
from pinkslip.scaling.reuse import cached
from pinkslip.sources.batches import BatchTable, YearlyTable
from pinkslip.sources.deliveries import (
    Delivery,
    filter_accepted_events,
    parse_records,
    rejected,
)
from pinkslip.sources.tables import DELIVERED_FILES
from pinkslip.streaming.live_table import LiveTable


class LiveDeliveredFacts(LiveTable):
    """Streaming fact mart with a ``record_id`` per row and a separate table for malformed records.

    Headers come from the files table in ``data_dir``, which is reloaded for each micro-batch, so a file must be
    listed there before its records arrive. The query is stateless: each record belongs to one micro-batch,
    and each micro-batch is stored exactly once.
    """

    schema = schemas.build_schema(schemas.RECORDS["record_id"], *schemas.MART_FACT)
    stored_as = YearlyTable

    def __init__(self, spark: SparkSession, folder: str, data_dir: str) -> None:
        super().__init__(spark, folder)
        self._data_dir = data_dir
        self._rejects = BatchTable(spark, f"{folder}/rejects", schemas.REJECTS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files = DELIVERED_FILES.read(self.spark, self._data_dir)
        with cached(
            parse_records(Delivery(files, repartition_to_cores(batch_df, "record_id")))
        ) as parsed:
            self._rejects.write(rejected(parsed), batch_id)
            self.table.write(
                clean_for_reporting(filter_accepted_events(parsed)), batch_id
            )

    def rejects(self) -> DataFrame:
        """Return the rejected records with their reject reasons."""
        return self._rejects.read()
