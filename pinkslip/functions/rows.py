"""Helpers for referencing columns, building and exploding structs, and argmax aggregation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_struct(**fields: object) -> Column:
    """Build a struct from keyword arguments. Non-column values are treated as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each."""
    return F.inline(F.array(*structs))


def argmax(value: Column, score: Column) -> Column:
    """Return the value with the highest score in a group. Unlike ``max_by``, break ties by the smallest value."""
    return F.min(make_struct(handicap=-score, value=value))["value"]
