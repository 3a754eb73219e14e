"""Filter URLs using association rules mined from labelled examples.

FP-growth finds token sets that frequently co-occur with a verdict. Those with enough support and confidence become
rules, unless a subset predicts at least as well. An inverted index keys each rule by its rarest token, so each URL
is checked against only a few candidate rules.
"""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.functions.rows import make_struct
from pinkslip.llm.urls import (
    ALLOW,
    BLOCK,
    CuratedRule,
    extract_host,
    match_curated_rule,
    extract_path,
    tokenize_url,
)
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably

# FP-growth enumerates every subset of a frequent basket, so a URL with more tokens than this is split into several
# baskets. This affects performance only, not the mined rules.
_BASKET_TOKENS = 9


def _contains_all(tokens: Column | str, required: Column | str) -> Column:
    return F.size(F.array_except(required, tokens)) == 0


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to rules whose ``antecedent`` is a subset of ``tokens``. A rule's first token is the join key."""
    index = rules.withColumn("token", F.col("antecedent")[0])
    candidates = join_lookup(
        df.withColumn("token", F.explode("tokens")), index, ["token"]
    )
    return candidates.filter(_contains_all("tokens", "antecedent"))


def _build_baskets(examples: DataFrame, max_tokens: int) -> DataFrame:
    """Build small ``items`` baskets that together cover each example's verdict with any ``max_tokens`` of its tokens.

    Tokens are split into chunks, and each combination of ``max_tokens`` chunks is a basket. A typical URL yields one.
    """
    chunk_size = max(_BASKET_TOKENS // max_tokens, 1)
    chunk_index = F.col("part")
    num_chunks = F.greatest(
        F.ceil(F.size("tokens") / chunk_size).cast("int"), F.lit(max_tokens)
    )
    baskets = examples.select(
        "tokens", F.array("verdict").alias("items"), F.lit(-1).alias("part")
    )
    for remaining in range(max_tokens, 0, -1):
        exploded = baskets.withColumn(
            "part", F.explode(F.sequence(chunk_index + 1, num_chunks - remaining))
        )
        baskets = exploded.withColumn(
            "items",
            F.concat(
                "items", F.slice("tokens", chunk_index * chunk_size + 1, chunk_size)
            ),
        )
    return baskets.select("items")


def _mine_frequent_itemsets(
    examples: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return candidate rules as an ``antecedent``, sorted rarest token first, and a ``consequent`` verdict.

    The baskets of a long URL overlap, so the support of some itemsets is overestimated at this stage.
    """
    postings = examples.select("example", "verdict", F.explode("tokens").alias("token"))
    is_block = F.col("verdict") == BLOCK
    has_single_verdict = (F.bool_and(is_block) == F.bool_or(is_block)).alias(
        "is_decisive"
    )
    token_counts = postings.groupBy("token").agg(
        F.count("*").alias("count"), has_single_verdict
    )
    frequent_tokens = checkpoint_reliably(
        token_counts.filter(F.col("count") >= min_count)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]

    # No itemset predicts better than a token that always has the same verdict, so such a token gets its own basket.
    singleton_key = F.when(F.col("is_decisive"), F.col("token"))
    grouped_postings = join_lookup(postings, frequent_tokens, ["token"]).groupBy(
        "example", "verdict", singleton_key
    )
    baskets = checkpoint_reliably(
        _build_baskets(grouped_postings.agg(rarest_first.alias("tokens")), max_tokens)
    )
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(baskets.count(), min_count))
        .fit(baskets)
        .freqItemsets
    )

    verdicts = F.lit([ALLOW, BLOCK])
    candidates = itemsets.filter(F.size("items").between(2, max_tokens + 1)).select(
        "items", F.explode(F.array_intersect("items", verdicts)).alias("consequent")
    )
    candidate_tokens = candidates.withColumn(
        "token", F.explode(F.array_except("items", verdicts))
    )
    grouped_candidates = join_lookup(
        candidate_tokens, frequent_tokens, ["token"]
    ).groupBy("items", "consequent")
    return checkpoint_reliably(
        grouped_candidates.agg(rarest_first.alias("antecedent")).drop("items")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    min_count: int = 5,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine rules from ``url, verdict`` rows: ``antecedent`` tokens, ``consequent``, ``support`` and ``confidence``.

    A rule has at most ``max_tokens`` tokens, and must correctly classify at least ``min_count`` URLs and a
    ``min_support`` fraction of all URLs. Support and confidence are computed over all tokens of all labelled URLs.
    Rows are deduplicated, and verdicts other than ``allow`` and ``block`` are ignored. Empty input yields no rules.
    """
    if max_tokens < 1:
        raise ValueError("a rule must be allowed at least one token")
    deduplicated = (
        labelled_urls.select("url", "verdict")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    example_columns = {
        "example": F.monotonically_increasing_id(),
        "tokens": tokenize_url(F.col("url")),
    }
    examples = checkpoint_reliably(
        deduplicated.withColumns(example_columns).drop("url")
    )
    total = examples.count()
    min_correct = max(min_count, math.ceil(min_support * total), 1)
    candidates = _mine_frequent_itemsets(examples, min_correct, max_tokens)

    num_correct = F.count_if(F.col("verdict") == F.col("consequent"))
    grouped = _join_matching_rules(examples, candidates).groupBy(
        "antecedent", "consequent"
    )
    rules = grouped.agg(
        (num_correct / max(total, 1)).alias("support"),
        (num_correct / F.count("*")).alias("confidence"),
    )
    has_min_support = F.col("support") >= min_correct / max(total, 1)
    rules = checkpoint_reliably(
        rules.filter(has_min_support & (F.col("confidence") >= min_confidence))
    )

    subset_pairs = _join_matching_rules(
        rules.drop("support").toDF("tokens", "verdict", "own_confidence"), rules
    )
    redundant = subset_pairs.filter(
        (F.size("antecedent") < F.size("tokens"))
        & (F.col("consequent") == F.col("verdict"))
        & (F.col("confidence") >= F.col("own_confidence"))
    )
    join_keys = ["antecedent", "consequent"]
    return checkpoint_reliably(
        rules.join(
            redundant.select("tokens", "verdict").toDF(*join_keys), join_keys, "anti"
        )
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, curated_rules: Sequence[CuratedRule] = ()
) -> DataFrame:
    """Return the ``host``, ``path``, ``verdict`` and matching rules for each ``page_id, url`` row.

    The curated ``rule`` takes precedence over the ``mined_rule``, and pages with neither are allowed. The matching
    mined rule with the highest ``confidence`` is used; ties prefer blocking rules, then higher support.

    A null or malformed URL has no host, path or tokens and is allowed. Rows with null or duplicate ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    url = F.col("url")
    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "tokens": tokenize_url(url),
    }
    with_row_id = pages.select(
        "page_id", url, F.monotonically_increasing_id().alias("page")
    )
    parsed = checkpoint_reliably(with_row_id.withColumns(url_columns).drop("url"))
    precedence = make_struct(
        doubt=-F.col("confidence"),
        allows=F.col("consequent") == ALLOW,
        rarity=-F.col("support"),
        name=F.array_join(F.sort_array("antecedent"), " "),
        verdict=F.col("consequent"),
    )
    best_rules = (
        _join_matching_rules(parsed.select("page", "tokens"), mined_rules)
        .groupBy("page")
        .agg(F.min(precedence).alias("mined"))
    )
    classified = parsed.join(best_rules, "page", "left").withColumn(
        "listed", match_curated_rule(F.col("host"), F.col("path"), curated_rules)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.col("mined.name").alias("mined_rule"),
        (-F.col("mined.doubt")).alias("confidence"),
    )
