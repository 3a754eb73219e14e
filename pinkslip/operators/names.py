"""Entity resolution for company names, so whitespace, case and typo variants are ranked as one company.

Spellings are compared by their :func:`~pinkslip.functions.text.match_key`. Two spellings match if their keys are
equal, or if both keys meet the minimum length and have an edit distance of 1 (one insertion, deletion or
substitution). Each group is a connected component of the match graph.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.functions.rows import argmax
from pinkslip.functions.text import match_key
from pinkslip.operators.cleaning import require_not_null
from pinkslip.operators.marts import TOP_COMPANIES, company_order
from pinkslip.operators.totals import roll_up, totals_by
from pinkslip.scaling.components import connected_components
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.ordering import rank_top
from pinkslip.scaling.reuse import checkpoint_reliably

# Shorter names that differ by one character often belong to different companies.
MIN_TYPO_LENGTH = 8


def resolve_company_names(
    raw_df: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each spelling to its ``canonical_company``, along with its row count and group size.

    The canonical name is the group's most frequent spelling, with ties going to the first in code point order.
    """
    company = F.col("company")
    counts_df = (
        require_not_null(raw_df, ["company"])
        .groupBy("company")
        .agg(F.count("*").alias("spelling_rows"))
    )
    spellings_df = checkpoint_reliably(counts_df.withColumn("key", match_key(company)))

    keys_df = (
        spellings_df.filter(F.length("key") >= min_typo_length).select("key").distinct()
    )
    components_df = connected_components(_build_typo_edges(keys_df)).toDF(
        "key", "component"
    )
    # Punctuation-only names have no match key. Fall back to the name itself, which cannot collide with any key.
    group_key = F.coalesce("component", "key", company).alias("group")
    members_df = join_lookup(spellings_df, components_df, ["key"], "left").select(
        "company", "spelling_rows", group_key
    )

    groups_df = members_df.groupBy("group").agg(
        argmax(company, F.col("spelling_rows")).alias("commonest"),
        F.count("*").alias("spellings"),
        F.sum("spelling_rows").alias("rows"),
    )
    # Most groups contain a single spelling and can be left out of the lookup.
    return join_lookup(
        members_df,
        checkpoint_reliably(groups_df.filter(F.col("spellings") > 1)),
        ["group"],
        "left",
    ).select(
        "company",
        "spelling_rows",
        F.coalesce("commonest", company).alias("canonical_company"),
        F.coalesce("spellings", F.lit(1)).alias("group_spellings"),
        F.coalesce("rows", "spelling_rows").alias("group_rows"),
    )


def _delete_char_at(key: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position``. Position 0 returns the key unchanged."""
    return F.concat(
        F.substring(key, F.lit(1), position - 1), F.substr(key, position + 1)
    )


def _build_typo_edges(keys_df: DataFrame) -> DataFrame:
    """Return a subset of the edges between keys at edit distance 1 that yields the same connected components.

    Each key is expanded into itself and its single-character deletion variants. Keys that produce the same variant
    at the same position differ by a substitution, and a variant that is itself a key indicates a deletion. Matching
    keys are linked to one representative rather than pairwise, so the edge count grows linearly.

    Nearly all variants are unique, so the large shuffle carries only their hashes. The strings are joined back
    and compared only for hashes shared by multiple keys. Because keys are distinct, the number sharing a variant
    is bounded by the possible single-character insertions, regardless of how often a company occurs.
    """
    indexed_df = checkpoint_reliably(
        keys_df.withColumn("key_id", F.monotonically_increasing_id())
    )
    key, position = F.col("key"), F.col("place")
    variant = _delete_char_at(key, position)

    hash_window = Window.partitionBy("rest_hash")
    shared_hashes_df = (
        indexed_df.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(key))))
        .select("key_id", "place", F.xxhash64(variant).alias("rest_hash"))
        .withColumn(
            "is_shared",
            F.min("key_id").over(hash_window) != F.max("key_id").over(hash_window),
        )
        .filter("is_shared")
    )
    deletion_match = F.min(F.when(position == 0, key)).over(Window.partitionBy("rest"))
    substitution_match = F.min(key).over(Window.partitionBy("rest", "place"))
    candidates_df = shared_hashes_df.join(indexed_df, "key_id").withColumn(
        "rest", variant
    )
    return candidates_df.select(
        key, F.coalesce(deletion_match, substitution_match).alias("neighbour")
    )


def resolved_company_rankings(
    reported: DataFrame, names_df: DataFrame, limit: int = TOP_COMPANIES
) -> DataFrame:
    """Rank the top companies by layoffs, aggregating all spellings under their canonical name.

    ``names_df`` is the output of :func:`resolve_company_names`. Both sides of the join have one row per spelling.
    """
    spelling_totals_df = totals_by(
        require_not_null(reported, ["company"]), ["company"]
    ).join(names_df, "company")
    totals_df = roll_up(
        spelling_totals_df, ["canonical_company"], F.count("*").alias("spellings")
    )
    return rank_top(
        totals_df.withColumnRenamed("canonical_company", "company"),
        company_order(),
        limit,
    )
