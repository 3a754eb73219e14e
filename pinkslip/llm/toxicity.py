"""Score documents for toxicity and reject them using per-language thresholds.

The classifier is fitted on a bounded sample of the labelled documents. It then scores the full text of every
document on the executors, and the thresholds are calibrated on all labelled documents.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.functions.rows import make_struct
from pinkslip.llm.arrays import map_text_batches, split_text_batches
from pinkslip.llm.text_cnn import (
    TextCnnConfig,
    TextCnn,
    sigmoid,
    get_embedding_indices,
    train,
)
from pinkslip.llm.tiling import karp_rabin
from pinkslip.llm.words import hash_words
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably, stage_as_parquet

# Thresholds are searched in steps of 0.01.
_THRESHOLD_STEPS = 100

# Words per shingle. Training texts with the same minimum shingle hash are treated as near-duplicates.
_DEDUP_SHINGLE_SIZE = 5


class SampleLimits(NamedTuple):
    """Per-class size limits for the training sample.

    Texts are never truncated, and any text larger than a sixteenth of the byte budget is skipped.
    """

    documents: int = 4_000
    text_bytes: int = 16 << 20


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Return ``text`` and ``toxic`` for a sample of labelled documents, selected and sorted by id hash."""
    id_hash = F.xxhash64("doc_id")
    clean, toxic = (
        labels.filter(F.col("toxic") == label).orderBy(id_hash).limit(limits.documents)
        for label in (0, 1)
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    candidates = docs.select("doc_id", "text").filter(size <= limits.text_bytes // 16)
    candidates = checkpoint_reliably(
        candidates.join(F.broadcast(clean.union(toxic)), "doc_id").distinct()
    )
    # The window only processes the sizes of the sampled ids, so its input is bounded.
    sizes = candidates.groupBy("doc_id", "toxic").agg(F.sum(size).alias("size"))
    running_totals = sizes.withColumn(
        "spent", F.sum("size").over(Window.partitionBy("toxic").orderBy(id_hash))
    )
    ids_within_budget = running_totals.filter(
        F.col("spent") <= limits.text_bytes
    ).select("doc_id")
    sample = candidates.join(F.broadcast(ids_within_budget), "doc_id").select(
        id_hash.alias("lot"), "text", "toxic"
    )
    return sample.toArrow().sort_by([("lot", "ascending"), ("text", "ascending")])


def _deduplicate_examples(
    sample: pa.Table, table_bits: int
) -> dict[tuple[int, int], np.ndarray]:
    """Keep the first text in each group of near-duplicates, keyed by minimum shingle hash and label."""
    examples = {}
    for batch in split_text_batches(sample.to_batches()):
        words = hash_words(batch["text"])
        texts = get_embedding_indices(words, table_bits)
        hashes_per_text = np.split(words.hashes, words.bounds[1:-1])
        for text, hashes, label in zip(
            texts, hashes_per_text, batch["toxic"].tolist(), strict=True
        ):
            shingles = karp_rabin(hashes, min(_DEDUP_SHINGLE_SIZE, len(hashes)))
            examples.setdefault((int(shingles.min()), label), text)
    return examples


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Fit a classifier to the texts of ``docs`` and the ``doc_id, toxic`` rows of ``labels``.

    Labels other than 0 and 1 are ignored, and conflicting labels for an id resolve to toxic. Near-duplicates are
    removed, or every rare word in them would appear predictive. With fewer than two classes there is nothing to
    learn, and every text scores approximately the fraction of toxic labels.
    """
    valid_labels = checkpoint_reliably(
        _clean_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    )
    examples = _deduplicate_examples(
        _sample_labelled_docs(docs, valid_labels, limits), config.table_bits
    )
    pa.default_memory_pool().release_unused()
    sample_labels = [label for _, label in examples]
    class_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("toxic").count().collect())
    if len(set(sample_labels)) < 2:
        model = train([], [], config)
        model.output[:] = model.output_bias[:] = 0
    else:
        model = train(list(examples.values()), sample_labels, config)
        model.output_bias -= math.log(sample_labels.count(1) / sample_labels.count(0))
    # The sample overrepresents the minority class, so replace its prior odds with those of the full label set.
    model.output_bias += math.log((class_counts[1] + 0.01) / (class_counts[0] + 1))
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``score``. The score, from 0 to 1, depends only on the full text."""
    weights = docs.sparkSession.sparkContext.broadcast(vars(model))
    table_bits = len(model.table).bit_length() - 1

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        logits = list(
            map(
                TextCnn(**weights.value).logit,
                get_embedding_indices(hash_words(batch["text"]), table_bits),
            )
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": sigmoid(logits)}
        )

    texts = docs.select(F.col("doc_id").cast("long"), "lang", "text")
    return map_text_batches(
        texts, score_batch, "doc_id long, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, default: float, reg_param: float = 10.0
) -> DataFrame:
    """Find the ``threshold`` that minimizes misclassification cost for each labelled ``lang``, including null.

    A false positive costs ``default`` and a false negative ``1 - default``, which makes ``default`` the optimal
    threshold for calibrated probabilities. An L1 penalty of ``reg_param`` times the distance from ``default`` keeps
    languages with few labels close to it.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts = (
        scores.join(_clean_labels(labels), "doc_id")
        .groupBy("lang", "toxic", score_bin)
        .count()
    )
    grid = counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    is_toxic = F.col("toxic") == 1
    is_rejected = F.col("step") >= F.col("cut")
    threshold = F.col("cut") / _THRESHOLD_STEPS

    def count_docs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    error_cost = default * count_docs(is_rejected & ~is_toxic) + (
        1 - default
    ) * count_docs(is_toxic & ~is_rejected)
    costs = grid.groupBy("lang", "cut").agg(
        (error_cost + reg_param * F.abs(threshold - default)).alias("cost")
    )
    return costs.groupBy("lang").agg(
        F.min(make_struct(cost=F.col("cost"), at=threshold))["at"].alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.3,
    model: TextCnn | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``score``, per-language ``threshold`` and ``rejected`` flag.

    If no ``model`` is given, one is fitted to these documents. Null texts are scored as empty. Languages without
    labels use the default threshold. Rows with null or duplicate ids are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    scores = stage_as_parquet(
        score_toxicity(docs, model or fit_toxicity(docs, labels)), "toxicity"
    )
    join_key = F.struct("lang").alias("language")
    thresholds = checkpoint_reliably(
        calibrate_thresholds(scores, labels, default_threshold).select(
            join_key, "threshold"
        )
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return join_lookup(
        scores.select("*", join_key), thresholds, ["language"], "left"
    ).select(
        *scores.columns,
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )
