"""Company-level queries: layoff history, concentration, name resolution and clustering."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.models import segments
from pinkslip.operators import companies, names
from pinkslip.plans.inputs import facts, raw, load_reporting_events


def company_layoff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's layoff dates, the intervals between them and its running total."""
    return companies.company_layoff_history(facts(spark, data_dir))


def company_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each industry's layoffs are among its companies."""
    return companies.company_concentration(facts(spark, data_dir))


def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant to its canonical name."""
    return names.resolve_company_names(raw(spark, data_dir))


def resolved_company_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 companies by total layoffs across all their name variants."""
    return names.resolved_company_rankings(
        load_reporting_events(spark, data_dir), resolve_company_names(spark, data_dir)
    )


def cluster_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into four segments by layoff frequency and severity."""
    return segments.cluster_companies(load_reporting_events(spark, data_dir))
