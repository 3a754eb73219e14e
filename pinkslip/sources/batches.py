"""Parquet tables with crash-safe, idempotent batch writes.

A *segment* is a directory holding a range of batches, and is visible only once it has a commit marker. Rewriting
a batch ID overwrites that batch. Partial writes are therefore never read, and replays are never double-counted.

Every ``fan_in`` segments of equal length are compacted into a larger one, and their directories are then reused. A
million batches take about a hundred directories, with each row rewritten six times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pinkslip import schemas
from pinkslip.scaling.joins import prefilter_if_broadcastable
from pinkslip.scaling.reuse import checkpoint_reliably
from pinkslip.sources import filesystem

_MARKER_PREFIX = "_BATCHES_"

# Key ranges are assigned round-robin to this many partitions.
_KEY_PARTITIONS = 1024


class BatchTable:
    """A table whose contents are the union of all its batches."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, fan_in: int = 8
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._fan_in = fan_in

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, which must be the next batch or a replay of the last one."""
        segment_length = self._fan_in
        while segment_length <= batch_id:
            end = batch_id - batch_id % segment_length
            if (
                compaction_range := range(end - segment_length, end)
            ) not in self._segments():
                self._store(
                    self._grouped(self._fold(self._cover(compaction_range))),
                    compaction_range,
                )
            segment_length *= self._fan_in
        self._store(df, range(batch_id, batch_id + 1))

    def next_number(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        return max((segment.stop for segment in self._segments()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``, which must be recent."""
        return self._fold(
            self._cover(range(self.next_number() if before is None else before))
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, which must be recent."""
        return self._fold([range(batch_id, batch_id + 1)])

    def _partitions(self) -> dict[str, Column]:
        """Return the integer partition columns for a segment's files."""
        return {}

    def _fold(self, segments: Sequence[range]) -> DataFrame:
        """Merge consecutive segments into one DataFrame."""
        return self._scan(segments).select(*self.schema.names)

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid writing many small files."""
        return df.withColumns(self._partitions()).hint("rebalance", *self._partitions())

    def _path(self, segment: range) -> str:
        # Rotate through 2 * fan_in directories so slow readers can finish before one is overwritten.
        return f"{self.folder}/segment={len(segment)}x{segment.start // len(segment) % (2 * self._fan_in)}"

    def _store(self, df: DataFrame, segment: range) -> None:
        writer = (
            df.select(*self.schema.names)
            .withColumns(self._partitions())
            .write.partitionBy(*self._partitions())
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._path(segment), mode="overwrite"
        )
        filesystem.touch(
            self.spark,
            f"{self._path(segment)}/{_MARKER_PREFIX}{segment.start}_{segment.stop}",
        )

    def _segments(self) -> list[range]:
        markers = filesystem.list_file_names(
            self.spark, self.folder, f"*/{_MARKER_PREFIX}*"
        )
        return [
            range(*map(int, marker.removeprefix(_MARKER_PREFIX).split("_")))
            for marker in markers
        ]

    def _cover(self, batch_ids: range) -> list[range]:
        """Return the fewest committed segments that cover ``batch_ids``, oldest first."""
        selected, next_batch_id = [], batch_ids.start
        for segment in sorted(
            self._segments(), key=lambda segment: (segment.start, -segment.stop)
        ):
            if next_batch_id <= segment.start and segment.stop <= batch_ids.stop:
                selected.append(segment)
                next_batch_id = segment.stop
        return selected

    def _scan(self, segments: Sequence[range]) -> DataFrame:
        partition_fields = {
            name: schemas.INT
            for name in self._partitions()
            if name not in self.schema.names
        }
        storage_schema = schemas.build_schema(*self.schema, **partition_fields)
        if not segments:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in storage_schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(storage_schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, segments)).select(*storage_schema.names)


class YearlyTable(BatchTable):
    """A batch table partitioned by ``year``, which is derived from ``date`` if it is not in the schema."""

    def _partitions(self) -> dict[str, Column]:
        return {
            "year": F.col("year") if "year" in self.schema.names else F.year("date")
        }


class SnapshotTable(BatchTable):
    """A table in which each batch is a full snapshot. Readers switch to a snapshot once it is committed.

    The four latest snapshots are retained so a replay can build on the previous one and slow readers can finish.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        super().__init__(spark, folder, schema, fan_in=2)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the snapshot for ``batch_id``."""
        self._store(df, range(batch_id, batch_id + 1))

    def _fold(self, segments: Sequence[range]) -> DataFrame:
        return super()._fold(segments[-1:])


class UpsertTable(BatchTable):
    """A table with one row per key, where upserts keep the row with the highest ``version`` columns.

    A batch stores only changed rows, one per key. With ``keys_per_range``, the table is range-partitioned on its
    integer key, and a batch is compared only with the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        version: Sequence[str],
        keys_per_range: int | None = None,
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, folder, schema, fan_in)
        self._key = key
        self._version = version
        self._keys_per_range = keys_per_range

    def replacements(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return each ``new`` row that batch ``batch_id`` would upsert, with the ``old`` row for its key, if any.

        Incoming and existing rows are matched in an aggregation, so hot keys in ``updates`` do not cause skew.
        """
        existing = self._scan(self._cover(range(batch_id)))
        if batch_id > 0:
            keys = checkpoint_reliably(updates.select(self._key).distinct())
            for name, partition_expr in self._partitions().items():
                affected_partitions = [
                    row[0] for row in keys.select(partition_expr).distinct().collect()
                ]
                existing = existing.filter(F.col(name).isin(affected_partitions))
            existing = prefilter_if_broadcastable(existing, keys)
        pairs = (
            updates.select(*self.schema.names, F.lit(True).alias("_offered"))
            .union(existing.select(*self.schema.names, F.lit(False)))
            .groupBy(self._key)
            .agg(
                self._newest(F.col("_offered")).alias("new"),
                self._newest(~F.col("_offered")).alias("old"),
            )
            .filter(F.col("new").isNotNull())
        )
        new_version, old_version = (
            F.struct(*(f"{side}.{name}" for name in self._version))
            for side in ("new", "old")
        )
        return self._grouped(
            pairs.filter(F.col("old").isNull() | (new_version > old_version))
        ).select("new", "old")

    def _partitions(self) -> dict[str, Column]:
        if self._keys_per_range is None:
            return {}
        return {
            "key_range": F.pmod(
                F.floor(F.col(self._key) / self._keys_per_range), _KEY_PARTITIONS
            ).cast("int")
        }

    def _fold(self, segments: Sequence[range]) -> DataFrame:
        """Return the latest row per key. The oldest segment is the largest, so it is filtered but not aggregated."""
        base, changes = super()._fold(segments[:1]), super()._fold(segments[1:])
        latest_changes = (
            changes.groupBy(self._key)
            .agg(self._newest(F.lit(True)).alias("row"))
            .select("row.*")
        )
        return latest_changes.unionByName(base.join(changes, self._key, "anti"))

    def _newest(self, condition: Column) -> Column:
        """Return an aggregate expression that selects the highest-version row matching ``condition``."""
        return F.max_by(
            F.struct(*self.schema.names), F.when(condition, F.struct(*self._version))
        )
