"""Tables maintained from a stream of raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip import schemas
from pinkslip.functions.rows import make_struct, explode_structs
from pinkslip.operators import marts
from pinkslip.operators.cleaning import (
    clean_for_reporting,
    drop_all_null,
    require_not_null,
    standardize_for_analysis,
)
from pinkslip.operators.totals import roll_up, union_by_name, totals_by
from pinkslip.scaling.reuse import cached
from pinkslip.sources.batches import UpsertTable, YearlyTable
from pinkslip.streaming.arrivals import batch_timestamp, deduplicate_stream
from pinkslip.streaming.live_table import LiveTable


class LiveCleanTable(LiveTable):
    """Streaming output of the analysis pipeline. The state holds each distinct row with a non-null measure."""

    schema = schemas.CLEAN_EVENTS
    stored_as = YearlyTable
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return standardize_for_analysis(
            deduplicate_stream(drop_all_null(stream), schemas.EVENTS.names)
        )


class LiveRollingTrend(LiveTable):
    """Streaming monthly mart. The state holds one total per month, from which each batch recomputes the mart."""

    schema = schemas.MART_ROLLING_TREND
    order = ("year_month",)
    output_mode = "complete"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return marts.monthly_totals(clean_for_reporting(stream))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(marts.finalize_rolling_trend(batch_df), batch_id)


class LiveCountrySummary(LiveTable):
    """Streaming country mart with exact distinct company counts.

    The state tracks the companies seen for each country. Each micro-batch emits only its own sums and newly
    seen companies, which are added to the previous version of the mart.
    """

    schema = schemas.MART_COUNTRY_SUMMARY
    order = ("rank",)
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Sums are keyed by batch, so every batch emits them. Companies are keyed by name, so each is emitted only once.
        entries = explode_structs(
            [
                make_struct(
                    batch=batch_timestamp(),
                    company=None,
                    jobs=F.col("total_laid_off"),
                    events=1,
                ),
                make_struct(batch=None, company=F.col("company"), jobs=0, events=0),
            ]
        )
        return deduplicate_stream(
            clean_for_reporting(stream).select("country", entries),
            ["country", "batch", "company"],
            F.sum("jobs").alias("total_laid_off"),
            F.sum("events").alias("layoff_events"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.withColumn(
            "companies", F.col("company").isNotNull().cast("long")
        )
        partial_totals = union_by_name(self.table.read(before=batch_id), increments)
        totals = roll_up(
            partial_totals, ["country"], F.sum("companies").alias("companies")
        )
        self.table.write(marts.finalize_country_summary(totals), batch_id)


class LiveCompanyRankings(LiveTable):
    """Streaming company mart. The state holds every company's profile, and each micro-batch emits the updated ones.

    As long as no top-ranked company's total decreases, only an updated company can enter the top N, so it is enough
    to rank the updates and the previous top N. A negative layoff count can move an unchanged company into the top N.
    To handle that case, profiles are also upserted into a table, which is then ranked in full.
    """

    schema = schemas.MART_COMPANY_RANKINGS
    order = ("rank",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._profiles = UpsertTable(
            spark,
            f"{folder}/profiles",
            schemas.COMPANY_PROFILES,
            key="company",
            version=["layoff_events"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Update mode allows only one aggregation, so it must also compute the most frequent industry and country.
        return totals_by(
            require_not_null(clean_for_reporting(stream), ["company"]),
            ["company"],
            F.min("date").alias("first_layoff"),
            F.max("date").alias("last_layoff"),
            F.mode("industry", deterministic=True).alias("industry"),
            F.mode("country", deterministic=True).alias("country"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates:
            self._profiles.write(updates, batch_id)
            self.table.write(
                marts.finalize_company_rankings(self._contenders(updates, batch_id)),
                batch_id,
            )

    def _contenders(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return the candidate profiles for the new top N. Both broadcasts are limited to the previous top N."""
        previous_top = self.table.read(before=batch_id).select(*updates.columns)
        previous_totals = previous_top.select(
            "company", F.col("total_laid_off").alias("former_total")
        )
        updated_top = updates.join(F.broadcast(previous_totals), "company")
        if not updated_top.filter(
            F.col("total_laid_off") < F.col("former_total")
        ).isEmpty():
            return self._profiles.read()
        return updates.unionByName(
            previous_top.join(F.broadcast(updated_top), "company", "anti")
        )
