"""Publish job: register the five named views on the clean table."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators.marts import control_totals
from pinkslip.sources.catalog import register_views


def publish_views(
    spark: SparkSession, table: str, temporary: bool = False
) -> DataFrame:
    """Register the views on ``table`` and return their row counts and totals, which must match across views."""
    views = {
        name: spark.table(name).withColumnRenamed("monthly_total", "total_laid_off")
        for name in register_views(spark, table, temporary)
    }
    return control_totals(views, "view_name")
