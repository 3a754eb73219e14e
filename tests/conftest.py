"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from pinkslip import schemas
from tests import awkward
from tests.support import TABLES, create_df, append_to_table

# On small inputs, runtime is dominated by code compilation and by writing a checksum for each output file.
_SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:-UseG1GC -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config(map=_SMALL_DATA_SPARK_CONF)
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Results must not depend on the time zone. In this one, DST transitions skip midnight.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    yield session
    session.stop()


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward.generate_tables():
        append_to_table(data_dir, table, rows[::2])
        append_to_table(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_to_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def example(spark: SparkSession) -> DataFrame:
    """Return eleven synthetic raw events on which the two pipelines differ, few enough to verify by hand."""
    acme_fields = ("Hardware", "United States", "Post-IPO", "2022-11-15", 100, 0.1, 500)
    events = [
        ("Acme", *acme_fields),
        ("Acme", *acme_fields),
        (" Acme", *acme_fields),
        ("Bolt", "Retail", "India", "Series B", "2023-01-10", 2, 0.5, None),
        ("Bolt", "Finance", "Germany", "Series B", "2023-01-20", 3, None, 20),
        ("Cora", "AI", "United States", None, "2023-04-01", 40, 1.0, 5),
        ("Dune", None, None, "Seed", "2023-05-05", 10, None, 1),
        ("Echo", "Retail", "India", "Seed", "2023-05-06", None, 0.25, 2),
        ("Fern", "Retail", "India", "Seed", "2023-05-07", None, None, 3),
        ("Gale", "Finance", "Germany", "Seed", "not a date", 6, None, 4),
        (None, "Retail", "India", "Seed", "2025-02-01", 7, None, None),
    ]
    return create_df(spark, schemas.EVENTS, events)
