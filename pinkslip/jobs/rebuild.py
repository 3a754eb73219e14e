"""Rebuild job: read a delivery once and overwrite both the clean table and the six marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.jobs.export import ExportReport, store_marts
from pinkslip.jobs.intake import ReadOptions, intake
from pinkslip.jobs.load import LoadReport, write_clean_table
from pinkslip.operators.totals import union_by_name
from pinkslip.sources.catalog import read_table
from pinkslip.sources.csv_marts import load_marts


def rebuild(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    table: str,
    read_options: ReadOptions = ReadOptions(),
) -> tuple[LoadReport, ExportReport]:
    """Run the load and export, writing the ``table`` data files, marts and rejects to ``output_folder``."""
    with intake(spark, input_folder, output_folder, read_options) as source:
        return write_clean_table(source, table, output_folder), store_marts(
            source, output_folder
        )


def reconcile_totals_by_date(
    spark: SparkSession, output_folder: str, table: str
) -> DataFrame:
    """Return event counts and layoff totals per ``date`` (including null) for the table and the exported fact mart."""
    outputs = {
        "stored": read_table(spark, table),
        "exported": load_marts(spark, output_folder)["mart_fact"],
    }
    event_dfs, aggs = [], []
    for name, df in outputs.items():
        event_dfs.append(
            df.select(
                "date", F.lit(name).alias("output"), F.col("total_laid_off").alias(name)
            )
        )
        aggs += [
            F.count_if(F.col("output") == name).alias(f"{name}_events"),
            F.try_sum(name).alias(f"{name}_total"),
        ]
    return union_by_name(*event_dfs).groupBy("date").agg(*aggs)
