"""Input tables in a data directory. Each is a Parquet file, or a directory of them, named ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pinkslip import schemas
from pinkslip.sources import filesystem

# Large enough for a micro-batch to saturate any cluster, while still committing a long backlog incrementally.
_BATCH_BYTES_PER_CORE = 1024**3


@dataclass(frozen=True)
class InputTable:
    """A table with a declared schema that can be read as a batch or as a file stream."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream rows from existing and newly added files, reading ``max_bytes`` per trigger."""
        if not filesystem.exists(spark, self.path(data_dir)):
            raise FileNotFoundError(self.path(data_dir))
        max_bytes = (
            max_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        # The streaming file source rejects a literal path to a single file, but a glob can match a file or a directory.
        glob = f"{filesystem.escape_glob(data_dir)}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(glob)
        )


RAW_EVENTS = InputTable("layoffs_raw", schemas.EVENTS)
DELIVERED_FILES = InputTable("layoff_files", schemas.FILES)
DELIVERED_RECORDS = InputTable("layoff_records", schemas.RECORDS)
CHANGE_FEED = InputTable("layoff_feed", schemas.FEED)
SLICE_REQUESTS = InputTable("slice_requests", schemas.REQUESTS)
SLICER_STATES = InputTable("slicer_states", schemas.SLICER_STATES)
