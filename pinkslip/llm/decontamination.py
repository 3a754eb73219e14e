"""Detect documents that contain a benchmark item, even if it is fragmented or reordered.

A *seed* is a word n-gram, where n is the minimum tile length. Documents and items are joined on their seeds, and
greedy string tiling runs on each pair that shares enough of them. A document is contaminated if the tiles cover
enough of the item.

The corpus is scanned once and never shuffled. A size-capped Bloom filter of the benchmark seeds reduces each
document to an *excerpt*: the words covered by matching seeds. Every tile lies within it, so no matches are lost.

Benchmarks repeat their instructions across many items, which would pair each of those items with every document
containing the phrase. To avoid this join explosion, an item's most frequent seeds are excluded from the join,
provided that they cannot reach the coverage threshold on their own.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pinkslip.functions.rows import argmax
from pinkslip.llm.arrays import to_list_array, map_text_batches
from pinkslip.llm.tiling import Tile, greedy_string_tiling, karp_rabin
from pinkslip.llm.words import HashedWords, hash_words
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably, stage_as_parquet

# The Bloom filter uses about 16 64-bit words per seed, capped at 32 MB. Overfilling it only adds false positives.
_BLOOM_WORDS_PER_SEED = 16
_MAX_FILTER_BITS = 22

# Sentinel inserted between non-contiguous spans of an excerpt so that no tile crosses a gap.
_SEPARATOR = 0

_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))


def _compute_seeds(words: HashedWords, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every n-gram that does not cross a text boundary."""
    hashes = karp_rabin(words.hashes, length)
    is_valid_start = np.ones(len(words.hashes) + length, bool)
    is_valid_start[words.bounds[:, None] - np.arange(1, length)] = False
    starts = np.flatnonzero(is_valid_start[: len(hashes)])
    return starts, hashes[starts]


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_items(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(batch["text"])
        starts, seeds = _compute_seeds(words, min_match)
        columns = [
            batch["item_id"],
            to_list_array(words.hashes, words.bounds),
            to_list_array(seeds, starts.searchsorted(words.bounds)),
        ]
        return pa.record_batch(columns, ["item_id", "item_words", "seeds"])

    texts = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    items = map_text_batches(
        texts, tokenize_items, "item_id long, item_words array<long>, seeds array<long>"
    )
    return checkpoint_reliably(
        items.withColumn("item", F.monotonically_increasing_id())
    )


def _select_signature_seeds(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's signature seeds, at least one of which must occur in any document that leaks the item.

    ``granted`` is the number of item words covered by the excluded frequent seeds, which are assumed to match.
    """
    frequency = F.col("uses")
    repeated_seeds = checkpoint_reliably(
        item_seeds.groupBy("seed").agg(F.count("*").alias("uses")).where(frequency > 1)
    )
    with_frequency = join_lookup(item_seeds, repeated_seeds, ["seed"], "left")
    word_index = F.explode(F.sequence("start", F.col("start") + min_match - 1))
    repeated_seed_words = with_frequency.where(frequency.isNotNull()).withColumn(
        "word", word_index
    )
    frequency_by_word = repeated_seed_words.groupBy("item", "words", "word").agg(
        F.max(frequency).alias("uses")
    )
    running_coverage = frequency_by_word.withColumn(
        "granted",
        F.count("*").over(Window.partitionBy("item").orderBy(frequency.desc())),
    )
    below_threshold = running_coverage.where(
        F.col("granted") / F.col("words") < min_coverage
    )
    cutoffs = below_threshold.groupBy("item").agg(
        F.min(frequency).alias("cut"), F.max("granted").alias("granted")
    )
    signature_seeds = with_frequency.join(cutoffs, "item", "left").where(
        F.coalesce(frequency < F.col("cut"), F.lit(True))
    )
    return checkpoint_reliably(
        signature_seeds.select("item", "words", "granted", "seed").fillna(0, "granted")
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's high bits select a 64-bit word, and its low 12 bits set two bits in it."""
    index_bits = min(
        (_BLOOM_WORDS_PER_SEED * item_seeds.count() + 1).bit_length(), _MAX_FILTER_BITS
    )
    bit_mask = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    blocks = (
        item_seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bloom = np.zeros(1 << index_bits, np.int64)
    bloom[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    blocks = bloom[(seeds >> np.uint64(65 - len(bloom).bit_length())).view(np.int64)]
    return (blocks >> (seeds & 63) & blocks >> (seeds >> 6 & 63) & 1).astype(bool)


def _extract_candidate_excerpts(
    docs: DataFrame, bloom: np.ndarray, min_match: int
) -> DataFrame:
    """Return each row's ``seeds`` that pass the Bloom filter, the ``doc_words`` they cover and their ``positions``."""
    broadcast_bloom = docs.sparkSession.sparkContext.broadcast(bloom)

    def extract_excerpts(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(batch["text"])
        starts, seeds = _compute_seeds(words, min_match)
        is_hit = _might_contain(broadcast_bloom.value, seeds)
        covered_indices = np.unique(starts[is_hit, None] + np.arange(min_match))
        offsets = covered_indices.searchsorted(words.bounds)
        columns = {
            "doc_id": batch["doc_id"],
            "seeds": to_list_array(
                seeds[is_hit], starts[is_hit].searchsorted(words.bounds)
            ),
            "doc_words": to_list_array(words.hashes[covered_indices], offsets),
            "positions": to_list_array(
                covered_indices - np.repeat(words.bounds[:-1], np.diff(offsets)),
                offsets,
            ),
        }
        return pa.record_batch(columns)

    schema = (
        "doc_id long, seeds array<long>, doc_words array<long>, positions array<long>"
    )
    excerpts = map_text_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), extract_excerpts, schema
    )
    return stage_as_parquet(
        excerpts.withColumn("doc", F.monotonically_increasing_id()), "excerpts"
    )


def _find_candidate_pairs(
    doc_seeds: DataFrame, item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the ``doc``, ``item`` pairs whose upper bound on coverage reaches ``min_coverage``.

    Each shared seed covers at most ``min_match`` words.
    """
    shared_seeds = join_lookup(
        doc_seeds,
        _select_signature_seeds(item_seeds, min_match, min_coverage),
        ["seed"],
    )
    seed_counts = shared_seeds.groupBy("doc", "item", "words", "granted").count()
    return seed_counts.where(
        (F.col("count") * min_match + F.col("granted")) / F.col("words") >= min_coverage
    )


def _compute_tiles(min_match: int) -> Column:
    def tile_pair(
        item: np.ndarray, excerpt: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_words = np.insert(excerpt, gaps, _SEPARATOR)
        doc_positions = np.insert(positions, gaps, -1)
        tiles = greedy_string_tiling(
            item.view(np.uint64), doc_words.view(np.uint64), min_match
        )
        return [
            (item_start, doc_positions[excerpt_start], length)
            for item_start, excerpt_start, length in tiles
        ]

    @F.arrow_udf(from_arrow_type(_TILES_TYPE))
    def tile_batch(
        items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        pairs = zip(items, excerpts, positions, strict=True)
        return pa.array(
            [tile_pair(*(cell.values.to_numpy() for cell in pair)) for pair in pairs],
            _TILES_TYPE,
        )

    return tile_batch("item_words", "doc_words", "positions")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the ``doc_id`` and a ``contaminated`` flag for each row of ``docs``.

    ``benchmark`` has the columns ``item_id, text``. A document is contaminated if tiles of at least ``min_match``
    words cover at least ``min_coverage`` of an item's words, ignoring case and punctuation. ``leaked_items`` counts
    such items. ``item_id``, ``coverage`` and ``tiles`` describe the one with the highest coverage, with ties broken
    by the smallest ID. Tiles are measured in words, with zero-based offsets. A clean document has a null item, null
    tiles and a coverage of 0.

    Documents and items whose text is null or shorter than ``min_match`` words never match. Rows with null or
    duplicate document IDs are preserved, and benchmark items are deduplicated. Other columns are ignored. If the
    benchmark is empty, all documents are clean.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, min_match)
    item_seeds = items.select(
        "item",
        F.size("item_words").alias("words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    excerpts = _extract_candidate_excerpts(
        docs, _build_bloom_filter(item_seeds), min_match
    )

    candidate_docs = excerpts.where(F.size("seeds") > 0)
    doc_seeds = candidate_docs.select(
        "doc", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    candidate_pairs = _find_candidate_pairs(
        doc_seeds, item_seeds, min_match, min_coverage
    )
    pairs_with_items = join_lookup(candidate_pairs, items.drop("seeds"), ["item"])
    tiled_pairs = checkpoint_reliably(
        pairs_with_items.join(
            candidate_docs.select("doc", "doc_words", "positions"), "doc"
        ).select("doc", "item_id", "words", _compute_tiles(min_match).alias("tiles"))
    )

    coverage = F.aggregate(
        "tiles.length", F.lit(0.0), lambda acc, length: acc + length
    ) / F.col("words")
    leaks = tiled_pairs.withColumn("coverage", coverage).where(
        F.col("coverage") >= min_coverage
    )
    top_leak = argmax(
        F.struct("item_id", "coverage", "tiles"), F.col("coverage")
    ).alias("worst")
    leaks_by_doc = leaks.groupBy("doc").agg(
        F.count("*").alias("leaked_items"), top_leak
    )
    return (
        excerpts.select("doc", "doc_id")
        .join(leaks_by_doc, "doc", "left")
        .select(
            "doc_id",
            F.col("leaked_items").isNotNull().alias("contaminated"),
            "leaked_items",
            "worst.*",
        )
        .fillna(0, ["leaked_items", "coverage"])
    )
