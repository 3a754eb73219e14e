"""Detect licences by the digest of their canonical text.

Copies of a licence may differ in case, layout, punctuation, list numbering, copyright lines and some spellings,
roughly as the SPDX matching guidelines allow. Canonicalization removes these differences, so copies can be matched
by joining on a hash. Any other change in wording prevents a match, because it may change the licence terms.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinkslip.llm.licence_texts import iter_licence_texts
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably, with_columns_once

# Require a copyright symbol or a year to avoid matching a sentence that happens to wrap before "copyright".
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)[ \t]*+\d{4})[^\n]*+"
)
_RESERVED_RIGHTS = r"(?:\n\W*+all rights reserved)?"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)](?=[ \t]++\w)"
_LINE_PADDING = r"\n[ \t#*/;%>!-]*+"
_IGNORED = f"{_LINE_PADDING}(?:{_COPYRIGHT_LINE}{_RESERVED_RIGHTS}|{_LIST_NUMBER})"

# Maps spelling variants to their canonical form. Applied after spaces have been removed.
_EQUIVALENT_SPELLINGS = {
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "dgement": "dgment",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "licenc": "licens",
    "programme": "program",
    "whilst": "while",
}


def canonicalize_text(text: Column) -> Column:
    """Reduce text to lowercase letters, digits and newlines.

    Also removes copyright lines and list numbering, and normalizes spelling variants.
    """
    lowercased = F.replace(
        F.concat(F.lit("\n"), F.lower(text)), F.lit("\r\n"), F.lit("\n")
    )
    cleaned = F.replace(
        F.regexp_replace(lowercased, _IGNORED, "\n"), F.lit("&"), F.lit("and")
    )
    canonical = F.regexp_replace(cleaned, r"[^a-z\n\p{L}\p{N}]+", "")
    for variant, replacement in _EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(replacement))
    return F.replace(canonical, F.lit("copyright\nowner"), F.lit("copyright\nholder"))


def _digest(canonical: Column) -> Column:
    return F.sha2(F.replace(canonical, F.lit("\n")), 256)


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in licences and notices as a DataFrame with ``licence`` and ``text`` columns."""
    serialized = "\f".join(
        f"{licence}\t{text}" for licence, text in iter_licence_texts()
    )
    entries = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit(serialized), "\f")).alias("entry")
    )
    licence, text = (F.split("entry", "\t", 2)[index] for index in (0, 1))
    return entries.select(licence.alias("licence"), text.alias("text"))


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, the ``digest`` of its full text, and the licences it contains.

    ``licence`` is the licence that matches the whole document, or null. ``licences`` lists that match plus any
    that match a complete paragraph or line, such as a notice below an article.

    The reference texts have the columns ``licence, text``; for duplicate texts, the name that sorts first is used.
    Null text is treated as empty and never matches. Results are deduplicated by ID (including null) and digest.
    Other columns are ignored, and empty input produces no rows.
    """
    licences = load_known_licences(docs.sparkSession) if licences is None else licences
    digests = licences.select(
        "licence", _digest(canonicalize_text(F.col("text"))).alias("part_digest")
    )
    unique_digests = digests.groupBy("part_digest").agg(F.min("licence").alias("found"))
    licence_lookup = checkpoint_reliably(unique_digests).filter(
        F.col("part_digest") != _digest(F.lit(""))
    )

    canonical_columns = {"canonical": canonicalize_text(F.coalesce("text", F.lit("")))}
    texts = with_columns_once(docs.select("doc_id", "text"), canonical_columns)
    paragraphs = F.when(
        F.col("canonical").contains("\n\n"), F.split("canonical", "\n\n")
    ).otherwise(F.array())
    # A null part is a sentinel for the full text.
    parts = F.concat(F.array(F.lit(None)), paragraphs, F.split("canonical", "\n"))
    doc_parts = texts.withColumn("digest", _digest(F.col("canonical"))).select(
        "doc_id", "digest", F.explode(parts)
    )
    part_digests = doc_parts.select(
        "doc_id",
        "digest",
        F.col("col").isNull().alias("is_entire"),
        F.coalesce(_digest(F.col("col")), "digest").alias("part_digest"),
    )
    return (
        join_lookup(part_digests, licence_lookup, ["part_digest"], "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(F.col("is_entire"), F.col("found"))).alias("licence"),
            F.sort_array(F.collect_set("found")).alias("licences"),
        )
    )
