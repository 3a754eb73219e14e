"""Helpers for building test data and comparing results."""

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinkslip import schemas
from pinkslip.plans.expected import expected_sql
from pinkslip.sources import filesystem, tables

TABLES = (
    tables.RAW_EVENTS,
    tables.DELIVERED_FILES,
    tables.DELIVERED_RECORDS,
    tables.CHANGE_FEED,
    tables.SLICE_REQUESTS,
    tables.SLICER_STATES,
)

# Spark config that forces small inputs through the code paths used for large datasets.
LARGE_DATA_SPARK_CONF = {
    "spark.pinkslip.maxBroadcastBytes": "0",
    "spark.pinkslip.maxRowsPerKey": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

InputRow = Mapping[str, object] | Sequence[object]


def event(
    company: str | None = "Acme",
    total: float | None = 10,
    date: str | None = "2023-01-15",
    **more,
) -> dict:
    """Build a raw event, using defaults for columns that are irrelevant to the test."""
    defaults = {"industry": "Retail", "country": "India", "stage": "Seed"}
    return defaults | {"company": company, "total_laid_off": total, "date": date} | more


def make_change(change_id: int, report_id: int, day: int, **overrides) -> dict:
    """Build a change feed record for a report, dated the given day of January 2023."""
    metadata = {
        "change_id": change_id,
        "report_id": report_id,
        "changed_at": datetime(2023, 1, day),
    }
    return metadata | (
        {"retracted": True}
        if overrides.pop("retracted", False)
        else event(retracted=False, **overrides)
    )


def _to_arrow_table(schema: StructType, rows: Iterable[InputRow]) -> pa.Table:
    """Build an Arrow table from mappings or sequences. Missing keys and omitted trailing columns become null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[InputRow]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def create_events_df(spark: SparkSession, rows: Iterable[InputRow]) -> DataFrame:
    return create_df(spark, schemas.EVENTS, rows)


def append_to_table(
    data_dir: Path, table: tables.InputTable, rows: Iterable[InputRow]
) -> None:
    """Atomically append a Parquet file to an input table, so a running stream never sees a partial write."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_incoming"
    pq.write_table(_to_arrow_table(table.schema, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def read_table(data_dir: str, table: tables.InputTable) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    ]


def values(df: DataFrame, column: str | Column) -> list:
    return [row[0] for row in df.select(column).collect()]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | list[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates. Doubles use a tolerance because summation order can vary."""
    actual_rows = collect_tuples(actual)
    expected_rows = (
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that schema and rows match the query's reference SQL, including row order if it ends with ORDER BY."""
    statement = expected_sql(query_name)
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(table.path(data_dir))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        ends_with_order_by = (
            re.search(r"^ORDER BY[^()]*\Z", statement, re.MULTILINE) is not None
        )
        assert_same_rows(df, expected.fetchall(), ordered=ends_with_order_by)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        info.numCompletedTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by discarding all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def stopping_before_commit(folder_name: str) -> Iterator[None]:
    """Fail a job after it writes data under `folder_name` but before it writes the commit marker."""
    original_touch = filesystem.touch

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if folder_name in Path(path).parts:
            raise SimulatedJobFailure(path)
        original_touch(spark, path)

    with mock.patch.object(filesystem, "touch", touch_or_fail):
        yield
