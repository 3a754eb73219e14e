"""Read and write the marts as CSV with a header, using one directory of part files per mart.

Values round-trip unchanged, including whitespace, quotes, backslashes and line breaks. The only exception is
the empty string, which is read back as null.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pinkslip import schemas
from pinkslip.scaling.concurrency import for_each_table
from pinkslip.scaling.counting import RowCounter
from pinkslip.sources.versions import get_current_version_path, new_version

# Spark's defaults would escape with a backslash, trim values, and alter embedded line endings and NULs.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable across tasks, so limit each file to about 100 MB.
_MAX_ROWS_PER_FILE = 1_000_000


def write_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], folder: str
) -> dict[str, int]:
    """Write the marts concurrently as a new version under ``folder`` and return their row counts.

    The previous export remains current until every write has completed.
    """
    with new_version(spark, folder) as version_path:

        def write_mart(name: str, mart: DataFrame) -> int:
            row_counter = RowCounter()
            writer = row_counter.watch(mart.to(schemas.MARTS[name])).write.options(
                **_CSV_OPTIONS
            )
            writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).csv(
                f"{version_path}/{name}", mode="overwrite"
            )
            return row_counter.count

        return for_each_table(marts, write_mart)


def load_marts(
    spark: SparkSession, folder: str, names: Iterable[str] = schemas.MARTS
) -> dict[str, DataFrame]:
    """Read marts from the latest complete export with their declared schemas, failing on invalid headers or values."""
    version_path = get_current_version_path(spark, folder)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return {
        name: reader.csv(f"{version_path}/{name}", schemas.MARTS[name])
        for name in names
    }
