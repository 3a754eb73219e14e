"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pinkslip.plans import (
    analysis,
    companies,
    deliveries,
    estimates,
    jobs,
    kpis,
    marts,
    quality,
    slices,
    steps,
    streams,
    trends,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    deliveries,
    quality,
    steps,
    analysis,
    views,
    slices,
    marts,
    kpis,
    trends,
    companies,
    estimates,
    jobs,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
