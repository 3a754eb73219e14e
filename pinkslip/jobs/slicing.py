"""Slicing job: run the self-serve slice queries against the clean table with analyst-supplied parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pinkslip.operators import slices
from pinkslip.operators.saved_requests import SLICE_BUILDERS, requested_slices
from pinkslip.operators.views import fact_view


def query_slice(
    spark: SparkSession,
    table: str,
    name: str,
    industry: str = "%",
    country: str = "%",
    year_start: int = 1,
    year_end: int = 9999,
    top_n: int = 10,
) -> DataFrame:
    """Return the named slice in its sort order, scanning only the required years.

    Parameters that do not apply to the slice are ignored.
    """
    facts = fact_view(spark.table(table))
    year_range = (year_start, year_end)
    queries = {
        "slice_by_sector": lambda: slices.slice_by_sector(facts, industry, top_n),
        "slice_by_region": lambda: slices.slice_by_region(facts, country, *year_range),
        "slice_by_timeline": lambda: slices.slice_by_timeline(facts, *year_range),
        "slice_combined": lambda: slices.slice_combined(
            facts, industry, country, *year_range
        ),
        "slice_rolling_trend": lambda: slices.slice_rolling_trend(
            facts, country, industry
        ),
    }
    return queries[name]()


def run_slice_requests(
    table: str, requests: DataFrame, names: Sequence[str] = tuple(SLICE_BUILDERS)
) -> DataFrame:
    """Compute the named slices for every saved request and return them as a single DataFrame."""
    return requested_slices(
        fact_view(requests.sparkSession.table(table)), requests, names
    )
