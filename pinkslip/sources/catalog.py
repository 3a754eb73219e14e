"""Manage the clean table and its views in the Spark catalog, and run SQL against them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.operators.views import FACT_VIEW, view_definitions
from pinkslip.sources import filesystem
from pinkslip.sources.versions import get_current_version_path, new_version

# Added to the clean rows on write so that slice queries can prune partitions by year.
PARTITION_COLUMN = "year"

_WAREHOUSE_DIR_CONF = "spark.sql.warehouse.dir"

# Start position and length of each strftime directive in a 'yyyy-MM-dd HH:mm:ss' string.
_STRFTIME_FIELDS = {
    "%Y": (1, 4),
    "%m": (6, 2),
    "%d": (9, 2),
    "%H": (12, 2),
    "%M": (15, 2),
    "%S": (18, 2),
}


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def get_table_location(
    spark: SparkSession, table: str, folder: str | None = None
) -> str:
    """Return the table's root directory: ``folder`` if given, otherwise a directory in the warehouse.

    Spark's default warehouse is local to the driver, so it cannot be used on a cluster.
    """
    warehouse = filesystem.qualify_path(spark, spark.conf.get(_WAREHOUSE_DIR_CONF))
    is_default = warehouse.startswith("file:") and warehouse.endswith(
        "/spark-warehouse"
    )
    if not folder and is_default and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"give a folder that all executors share, or set {_WAREHOUSE_DIR_CONF} to one"
        )
    return filesystem.qualify_path(spark, folder or f"{warehouse}/{table}")


def _get_versions_dir(spark: SparkSession, table: str, folder: str | None) -> str:
    return f"{get_table_location(spark, table, folder)}/clean"


def save_table(clean_df: DataFrame, table: str, folder: str | None = None) -> None:
    """Save clean events as a catalog table, replacing any existing data.

    Rows are written to an external staging table in a separate directory, which is then swapped in. This keeps the
    table and its views readable during a load and after a failed one.
    """
    spark = clean_df.sparkSession
    staging_table = f"{table}__incoming"
    with new_version(spark, _get_versions_dir(spark, table, folder)) as path:
        writer = clean_df.withColumn(
            PARTITION_COLUMN, F.year("date")
        ).write.partitionBy(PARTITION_COLUMN)
        writer.options(path=path, partitionOverwriteMode="static").saveAsTable(
            staging_table, "parquet", "overwrite"
        )
    spark.sql(f"DROP TABLE IF EXISTS {_quote_identifier(*table.split('.'))}")
    spark.sql(
        f"ALTER TABLE {_quote_identifier(*staging_table.split('.'))} RENAME TO {_quote_identifier(*table.split('.'))}"
    )


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read clean events from a catalog table, dropping the partition column."""
    return spark.table(table).drop(PARTITION_COLUMN)


def attach_table(spark: SparkSession, table: str, folder: str | None = None) -> None:
    """Register a saved table if it is missing from the catalog, e.g. in a new local session."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(
            table,
            get_current_version_path(spark, _get_versions_dir(spark, table, folder)),
            "parquet",
        )
        spark.catalog.recoverPartitions(table)


def reconcile_load(clean_df: DataFrame, table: str) -> DataFrame:
    """Return a single row with the clean and stored row counts and whether they match."""
    stored_df = clean_df.sparkSession.table(table)
    combined_df = clean_df.select(F.lit(False).alias("stored")).union(
        stored_df.select(F.lit(True))
    )
    n_clean = F.count_if(~F.col("stored"))
    n_stored = F.count_if("stored")
    return combined_df.agg(
        n_clean.alias("clean_rows"),
        n_stored.alias("stored_rows"),
        (n_clean == n_stored).alias("counts_match"),
    )


def register_views(
    spark: SparkSession, table: str, temporary: bool = False
) -> list[str]:
    """Create or replace the five views over a stored table and return their names.

    The views are not materialized. They are created in the table's database, or are session-scoped if ``temporary``.
    """
    table_parts = table.split(".")
    database = table_parts[:-1] or [spark.catalog.currentDatabase()]
    namespace, view_type = ([], "TEMPORARY VIEW") if temporary else (database, "VIEW")
    definitions = view_definitions(
        _quote_identifier(*table_parts),
        spark.table(table).columns,
        _quote_identifier(*namespace, FACT_VIEW),
    )
    for name, definition in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE {view_type} {_quote_identifier(*namespace, name)} AS {definition}"
        )
    return [".".join([*namespace, name]) for name in definitions]


def _register_strftime(spark: SparkSession) -> None:
    format_expr = "pattern"
    for directive, (start, length) in _STRFTIME_FIELDS.items():
        format_expr = f"replace({format_expr}, '{directive}', substr(string(moment), {start}, {length}))"
    error_expr = f"raise_error('strftime knows only {' '.join(_STRFTIME_FIELDS)}, not all of ' || pattern)"
    checked_expr = f"if(contains({format_expr}, '%'), {error_expr}, {format_expr})"
    spark.sql(
        f"CREATE TEMPORARY FUNCTION strftime(pattern STRING, moment TIMESTAMP_NTZ) RETURN {checked_expr}"
    )


def run_sql(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement with ``:name`` parameters. Values are bound, never interpolated into the SQL.

    ``strftime('%Y-%m', date)`` is supported for queries ported from other databases. Spark requires an alias to
    sort by its result. Unsupported directives, such as ``%W``, raise an error.
    """
    if "strftime" in statement.lower() and not spark.catalog.functionExists("strftime"):
        _register_strftime(spark)
    return spark.sql(statement, args=dict(parameters or {}))
