"""Predict the industry of events that lack one, instead of reporting them as unknown.

The model is a decision list that applies the first matching rule:

1. For a known company, use the most frequent industry among its events.
2. For an unseen company, use the most predictive word in its name, such as "Pay" or "Biolabs".
3. Otherwise, use the most frequent industry for the same city, country and funding stage.
4. Fall back to the most frequent industry overall.

The rules grow with the number of companies, so they are kept as distributed tables.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.rows import argmax
from pinkslip.functions.text import ascii_lower, match_key, strip
from pinkslip.models.holdout import split_by_time
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably
from pinkslip.schemas import UNKNOWN

_CONTEXT_COLUMNS = ["hq_city", "country", "stage"]

# Smooth each rule with this many pseudo-votes for other labels, so rare words get lower confidence.
_PRIOR_VOTES = 2


def _explode_words() -> Column:
    words = F.regexp_extract_all(
        ascii_lower(F.col("company")), F.lit(r"([\p{L}\p{M}\p{N}]+)")
    )
    return F.explode(F.array_distinct(words)).alias("word")


def _build_majority_rules(
    label_votes: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return the ``label`` with the most ``votes`` and its ``confidence``, grouped by ``feature_cols``."""
    votes = F.col("votes")
    vote_counts = label_votes.groupBy(*feature_cols, "label").agg(
        F.sum(votes).alias("votes")
    )
    return vote_counts.groupBy(*feature_cols).agg(
        argmax(F.col("label"), votes).alias("label"),
        (F.max(votes) / (F.sum(votes) + _PRIOR_VOTES)).alias("confidence"),
    )


def _predict_by_name(label_votes: DataFrame, names: DataFrame) -> DataFrame:
    """Predict a ``label`` for each company name that matches a company rule or a word rule."""
    company_key = match_key(F.col("company")).alias("company_key")
    by_spelling = label_votes.groupBy("company", "label").agg(
        F.sum("votes").alias("votes")
    )
    vote_counts = checkpoint_reliably(by_spelling.select("*", company_key))
    company_rules = checkpoint_reliably(
        _build_majority_rules(vote_counts, ["company_key"])
    )
    by_company = checkpoint_reliably(
        join_lookup(
            names.select("company", company_key), company_rules, ["company_key"], "left"
        )
    )

    # Count one vote per company for each word, so a single large company cannot dominate the words in its name.
    word_votes = vote_counts.select(
        "company_key", "label", _explode_words(), F.lit(1).alias("votes")
    ).distinct()
    unmatched_name_words = by_company.filter(F.col("label").isNull()).select(
        "company", _explode_words()
    )
    by_word = (
        join_lookup(
            unmatched_name_words,
            checkpoint_reliably(_build_majority_rules(word_votes, ["word"])),
            ["word"],
        )
        .groupBy("company")
        .agg(argmax(F.col("label"), F.col("confidence")).alias("label"))
    )
    return (
        by_company.filter(F.col("label").isNotNull())
        .select("company", "label")
        .unionByName(by_word)
    )


def predict_missing_industry(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the distinct dated events that lack an industry or fall on or after ``cutoff``, with a prediction.

    ``predicted_industry`` is always a label from the training events, and is null only if there are none.
    """
    label = strip(F.col("industry"))
    training, to_score = split_by_time(
        raw,
        ~label.isin("", UNKNOWN),
        cutoff,
        ["company", "industry", *_CONTEXT_COLUMNS],
    )
    label_votes = training.withColumns({"label": label, "votes": F.lit(1)})

    by_name = _predict_by_name(label_votes, to_score.select("company").distinct()).toDF(
        "company", "by_name"
    )
    by_context = _build_majority_rules(label_votes, _CONTEXT_COLUMNS).select(
        *_CONTEXT_COLUMNS, F.col("label").alias("by_setting")
    )
    most_frequent_label = _build_majority_rules(label_votes, []).first().label

    prediction = F.coalesce("by_name", "by_setting", F.lit(most_frequent_label)).alias(
        "predicted_industry"
    )
    return (
        to_score.transform(
            join_lookup, checkpoint_reliably(by_name), ["company"], "left"
        )
        .transform(
            join_lookup, checkpoint_reliably(by_context), _CONTEXT_COLUMNS, "left"
        )
        .select(*raw.columns, prediction)
    )
