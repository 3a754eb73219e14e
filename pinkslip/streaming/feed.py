"""Streaming tables maintained from the editors' change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.functions.dates import parse_date
from pinkslip.jobs.merge import get_report_table
from pinkslip.operators.cleaning import all_null
from pinkslip.operators.corrections import compute_total_deltas
from pinkslip.operators.totals import roll_up
from pinkslip.scaling.reuse import cached
from pinkslip.schemas import DATE, INT, LONG, STRING, build_schema
from pinkslip.streaming.arrivals import deduplicate_stream
from pinkslip.streaming.live_table import LiveTable


class LiveCorrectedTotals(LiveTable):
    """Event counts and layoff totals per industry and year, based on the latest version of each report.

    Each micro-batch is merged into a table of current reports. The totals are updated incrementally from
    the batch's deltas instead of being recomputed from that table.
    """

    schema = build_schema(
        industry=STRING, year=INT, layoff_events=LONG, total_laid_off=LONG
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._reports = get_report_table(spark, f"{folder}/reports")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._reports.replacements(batch_df, batch_id)) as replacements_df:
            self._reports.write(replacements_df.select("new.*"), batch_id)
            combined_df = self.table.read(before=batch_id).unionByName(
                compute_total_deltas(replacements_df)
            )
            self.table.write(
                roll_up(combined_df, ["industry", "year"]).filter(
                    F.col("layoff_events") > 0
                ),
                batch_id,
            )


class LiveFeedMonitor(LiveTable):
    """Daily counts of changes, retractions and non-retracted changes with missing values.

    The state store tracks each ``change_id``, so a change delivered multiple times is counted once.
    """

    schema = build_schema(
        change_day=DATE,
        changes=LONG,
        retractions=LONG,
        no_figures=LONG,
        undated=LONG,
        no_company=LONG,
    )
    order = ("change_day",)
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        not_retracted = ~F.col("retracted")
        metric_conditions = {
            "changes": F.lit(True),
            "retractions": F.col("retracted"),
            "no_figures": not_retracted & all_null(),
            "undated": not_retracted & parse_date(F.col("date")).isNull(),
            "no_company": not_retracted & F.col("company").isNull(),
        }
        # Duplicates of a change are identical, so max() simply returns their shared value.
        change_day = F.max(F.col("changed_at").cast("date")).alias("change_day")
        metric_exprs = (
            F.max(condition).cast("long").alias(name)
            for name, condition in metric_conditions.items()
        )
        return deduplicate_stream(stream_df, ["change_id"], change_day, *metric_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        day_col, *metric_cols = self.schema.names
        combined_df = self.table.read(before=batch_id).unionByName(
            batch_df.drop("change_id")
        )
        self.table.write(
            combined_df.groupBy(day_col).agg(
                *(F.sum(name).alias(name) for name in metric_cols)
            ),
            batch_id,
        )
