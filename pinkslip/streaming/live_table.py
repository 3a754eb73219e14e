"""Base class for streaming tables: storage location, checkpointing and query startup."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pinkslip.sources import filesystem
from pinkslip.sources.batches import BatchTable, SnapshotTable


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark settings for the state store.

    State without a watermark grows unbounded, so it is stored in RocksDB instead of on the heap. Its partition
    count is fixed on the first run and never coalesced. Spark's default of 200 is too high for one machine
    and too low for a large cluster.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else 200
    conf_prefix = "spark.sql.streaming.stateStore"
    return {
        f"{conf_prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Tracking the row count would cost a read before every write.
        f"{conf_prefix}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions)),
    }


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LiveTable:
    """A table in ``folder`` that is maintained by a streaming query.

    The checkpoint is stored in the same folder, so restarting on that folder resumes the query. Spark then
    replays the in-flight micro-batch with the same batch ID, and :meth:`store` overwrites its output.

    Subclasses define the table's ``schema`` and its sort ``order`` on read. ``stored_as`` determines
    whether each micro-batch writes a full snapshot or appends rows.
    """

    schema: ClassVar[StructType]
    order: ClassVar[tuple[str, ...]] = ()
    stored_as: ClassVar[type[BatchTable]] = SnapshotTable
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = self.stored_as(spark, f"{folder}/table", self.schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently update the table with a micro-batch of :meth:`prepare` output."""
        self.table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        df = self.table.read()
        return df.orderBy(*self.order) if self.order else df

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if none is given."""
        checkpoint_path = f"{self.folder}/checkpoint"
        if (
            not filesystem.exists(self.spark, checkpoint_path)
            and self.table.next_number()
        ):
            raise FileNotFoundError(
                f"{checkpoint_path} is gone, so the table cannot be continued; use a new folder"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
        )
        with _apply_session_defaults(self.spark, _state_store_defaults(self.spark)):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
