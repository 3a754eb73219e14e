"""Filters that apply an operator's results to the documents table while avoiding a shuffle of the text.

Filtering is keyed on ``doc_id``. Rows with the same id are kept or dropped together, and matching is null-safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``exclusions``, preserving all columns."""
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    excluded_ids = checkpoint_reliably(exclusions.select(join_key).distinct())
    return join_lookup(
        docs.select(join_key, F.struct("*").alias("row")), excluded_ids, ["key"], "anti"
    ).select("row.*")


def keep_group_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the documents whose id is their group's ``component_id``, deduplicated by id and text."""
    is_representative = F.bool_or(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).alias("leads")
    duplicate_ids = checkpoint_reliably(
        groups.groupBy("doc_id")
        .agg(is_representative, F.count("*").alias("rows"))
        .filter("NOT leads OR rows > 1")
    )
    representatives = exclude_documents(docs, duplicate_ids.filter(~F.col("leads")))
    # Ids are usually unique, in which case the text does not need to be shuffled.
    if not duplicate_ids.filter("leads").count():
        return representatives
    # Compare rows as strings because map columns are not orderable.
    first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    rows = representatives.select(F.struct("*").alias("row"))
    return (
        rows.groupBy("row.doc_id", F.sha2("row.text", 256))
        .agg(first_row)
        .select("row.*")
    )
