"""Helpers for converting between Arrow batches and numpy arrays inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Size of the Arrow batches sent to a task. They are sliced further because numpy is faster on smaller inputs.
BATCH_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets a limit.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF_KEY,
        spark.conf.get(_BATCH_BYTES_CONF_KEY, None) or BATCH_BYTES,
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices with about ``slice_bytes`` bytes of ``text`` each."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
            for start, end in pairwise([0, *split_indices.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` on the executors to each slice from :func:`split_text_batches`, keeping memory usage low."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(func, split_text_batches([batch], slice_bytes))
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an ``array<long>`` column from flat 64-bit values and list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
