"""Report KPI cards: unfiltered, per saved slicer state, and per single-value slicer selection."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators import marts, measures, slicers
from pinkslip.plans.inputs import load_reporting_events
from pinkslip.sources.tables import SLICER_STATES


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: layoffs, events, companies, countries, averages and formatted totals."""
    return load_reporting_events(spark, data_dir).agg(*measures.headline_cards())


def top_company_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company with the most layoffs and its total."""
    return marts.top_company_totals(load_reporting_events(spark, data_dir), 1).agg(
        *measures.top_company_cards()
    )


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2023 total and the growth label for each selectable year."""
    return measures.yearly_kpis(
        marts.mart_yearly_trend(load_reporting_events(spark, data_dir))
    )


def rolling_peak_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak three-month rolling average and its caption."""
    return marts.mart_rolling_trend(load_reporting_events(spark, data_dir)).agg(
        *measures.rolling_peak_cards()
    )


def industry_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average Hardware event size, the AI total and their ratio."""
    return marts.mart_industry_summary(load_reporting_events(spark, data_dir)).agg(
        *measures.industry_cards()
    )


def focus_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2023, AI and United States cards under each saved slicer setting."""
    return slicers.focus_kpis(
        load_reporting_events(spark, data_dir), SLICER_STATES.read(spark, data_dir)
    )


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs, event and company counts, and average event size for each saved slicer state."""
    return slicers.sliced_kpis(
        load_reporting_events(spark, data_dir), SLICER_STATES.read(spark, data_dir)
    )


def sliced_company_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 companies by layoffs for each saved slicer state."""
    return slicers.sliced_company_rankings(
        load_reporting_events(spark, data_dir), SLICER_STATES.read(spark, data_dir)
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cube over industry and year, including subtotals and the grand total."""
    return slicers.slicer_cube(load_reporting_events(spark, data_dir))
