"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most ``2 r`` bits if and only if some *variant* is within ``r`` bits of both. Each
distinct fingerprint therefore emits every variant in its Hamming ball, and equal variants are grouped.

Hamming balls are large (2,081 variants for a distance of 4), so variants are shuffled in compact form. They are
bucketed by bit prefix (the ``cell`` column), and one *probe* row represents all of a fingerprint's variants in a
bucket. The task that receives the bucket expands them. Oversized buckets are split on longer prefixes until they fit.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.llm.arrays import map_text_batches
from pinkslip.scaling.components import connected_components
from pinkslip.scaling.joins import join_lookup
from pinkslip.scaling.reuse import checkpoint_reliably, stage_as_parquet

_BITS = 64
_HASH_SEED = 42

# Long texts are tokenized in chunks of about this many bytes and hashed in batches of this many shingles.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")
_SHINGLE_BATCH_SIZE = 0xFFFF

# Minimum prefix length in bits, and the number of bits added when splitting an oversized bucket.
_CELL_STEP = 10

_FINGERPRINTS_PER_TASK = 100_000


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    iterators = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(
            *(islice(it, offset, None) for offset, it in enumerate(iterators)),
            strict=False,
        ),
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    hashes = map(
        xxhash.xxh64_digest, _iter_shingles(text, shingle_words), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of more than half
    the shingles. A text with too few words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [_simhash(text or b"", shingle_words) for text in texts], pa.int64()
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})

    return map_text_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        fingerprint_batch,
        "doc_id long, fingerprint long",
    )


def _generate_flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return all ``num_bits``-bit masks with at most ``max_flips`` bits set, in ascending popcount order."""
    bit_masks = [1 << bit for bit in range(num_bits)]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bit_masks, count)
    ]


def _hamming_ball_sizes(num_bits: int, radius: int) -> list[int]:
    """Return the number of masks :func:`_generate_flip_masks` produces for each ``max_flips`` up to ``radius``."""
    return [
        sum(math.comb(num_bits, count) for count in range(max_flips + 1))
        for max_flips in range(radius + 1)
    ]


def _remaining_flips(prefix_bits: int, radius: int) -> Column:
    """Return the number of bit flips a probe has left for the bits after its prefix."""
    prefix = (
        F.shiftrightunsigned("fingerprint", _BITS - prefix_bits)
        if prefix_bits
        else F.lit(0)
    )
    return radius - F.bit_count(F.col("cell").bitwiseXOR(prefix))


def _extend_prefixes(
    probes: DataFrame, prefix_bits: int, next_prefix_bits: int, radius: int
) -> DataFrame:
    """Split each probe into one row per distinct ``next_prefix_bits``-bit prefix of its variants."""
    added_bits = next_prefix_bits - prefix_bits
    num_masks = F.lit(_hamming_ball_sizes(added_bits, radius))[
        _remaining_flips(prefix_bits, radius)
    ]
    flip_mask = F.explode(
        F.slice(F.lit(np.array(_generate_flip_masks(added_bits, radius))), 1, num_masks)
    ).alias("flip")
    extension = F.shiftrightunsigned(
        "fingerprint", _BITS - next_prefix_bits
    ).bitwiseAND((1 << added_bits) - 1)
    prefix = F.shiftleft("cell", added_bits).bitwiseOR(
        extension.bitwiseXOR(F.col("flip"))
    )
    return probes.select("cell", "fingerprint", flip_mask).select(
        prefix.alias("cell"), "fingerprint"
    )


def _link_collisions(probes: DataFrame, prefix_bits: int, radius: int) -> DataFrame:
    """Link fingerprints that share a variant to the one nearest that variant, giving a star instead of all pairs."""
    suffix_masks = [
        np.array(_generate_flip_masks(_BITS - prefix_bits, max_flips), np.uint64)
        for max_flips in range(radius + 1)
    ]
    suffix_bits = np.uint64(_BITS - prefix_bits)

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        fingerprints = np.sort(bucket["fingerprint"].to_numpy().view(np.uint64))
        prefix_masks = (
            fingerprints >> suffix_bits ^ np.uint64(bucket["cell"][0].as_py())
        ) << suffix_bits
        remaining_flips = radius - np.bitwise_count(prefix_masks)
        groups = [
            (np.flatnonzero(remaining_flips == count), masks)
            for count, masks in enumerate(suffix_masks)
        ]
        variants = np.concatenate(
            [
                ((fingerprints ^ prefix_masks)[rows, None] ^ masks).ravel()
                for rows, masks in groups
            ]
        )
        source_rows = np.concatenate(
            [np.repeat(rows, len(masks)) for rows, masks in groups]
        )

        order = np.argsort(variants)
        same_as_next = np.diff(variants[order]) == 0
        collisions = order[
            np.append(same_as_next, False) | np.append(False, same_as_next)
        ]
        _, run_starts, run_lengths = np.unique(
            variants[collisions], return_index=True, return_counts=True
        )
        distances = np.bitwise_count(
            variants[collisions] ^ fingerprints[source_rows[collisions]]
        ).astype(np.int64)
        hubs = np.minimum.reduceat(
            distances * len(fingerprints) + source_rows[collisions], run_starts
        ) % len(fingerprints)
        src, dst = np.divmod(
            np.unique(
                np.repeat(hubs, run_lengths) * len(fingerprints)
                + source_rows[collisions]
            ),
            len(fingerprints),
        )
        signed = fingerprints.view(np.int64)
        not_self_loop = src != dst
        return pa.table(
            {"one": signed[src[not_self_loop]], "other": signed[dst[not_self_loop]]}
        )

    return probes.groupBy("cell").applyInArrow(
        find_bucket_edges, "one long, other long"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, max_bucket_size: int = 2_000_000
) -> DataFrame:
    """Return edges between ``fingerprints`` within ``max_distance`` bits, enough to connect every such pair.

    The fingerprints must be distinct. ``max_bucket_size`` limits the number of variants a task expands at once.
    It affects the execution plan but never connectivity.
    """
    radius = (max_distance + 1) // 2
    num_fingerprints = fingerprints.count()
    # Uniformly distributed variants fill an eighth of each bucket, so only heavily skewed buckets need splitting.
    min_buckets = (
        8 * num_fingerprints * _hamming_ball_sizes(_BITS, radius)[-1] // max_bucket_size
    )
    prefix_bits = 0
    next_prefix_bits = min(max(min_buckets.bit_length(), _CELL_STEP), _BITS - 1)
    probes = fingerprints.select(F.lit(0).cast("long").alias("cell"), "fingerprint")
    # Repartition explicitly: Spark sizes tasks by their input, but these tasks expand it about a hundredfold.
    probes = checkpoint_reliably(
        probes.repartition(
            num_fingerprints // _FINGERPRINTS_PER_TASK + 1, "fingerprint"
        )
    )
    edges = probes.limit(0).toDF("one", "other")
    while True:
        probes = _extend_prefixes(probes, prefix_bits, next_prefix_bits, radius)
        prefix_bits = next_prefix_bits
        next_prefix_bits = min(next_prefix_bits + _CELL_STEP, _BITS - 1)
        num_variants = F.sum(
            F.lit(_hamming_ball_sizes(_BITS - prefix_bits, radius))[
                _remaining_flips(prefix_bits, radius)
            ]
        )
        bucket_sizes = probes.groupBy("cell").agg(num_variants.alias("variants"))
        oversized = checkpoint_reliably(
            bucket_sizes.filter(F.col("variants") > max_bucket_size).select("cell")
        )
        if prefix_bits == next_prefix_bits or not oversized.count():
            break
        edges = edges.union(
            _link_collisions(
                join_lookup(probes, oversized, ["cell"], "anti"), prefix_bits, radius
            )
        )
        probes = checkpoint_reliably(join_lookup(probes, oversized, ["cell"], "semi"))
    edges = edges.union(_link_collisions(probes, prefix_bits, radius))
    undirected_edges = edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return undirected_edges.distinct().filter(
        F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 2_000_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated first, so exact duplicates expand only one Hamming ball. Null and blank texts form
    one group. Duplicate rows and ids are preserved. A row with a null id gets the component of its text, which is
    null if no row in the group has an id. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = stage_as_parquet(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    vertices = checkpoint_reliably(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("rows")
        )
    )
    edges = find_fingerprint_edges(vertices, max_distance, max_bucket_size)
    with_roots = vertices.join(
        connected_components(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = checkpoint_reliably(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("id").alias("component_id"), F.sum("rows").alias("rows")
    )
    components = checkpoint_reliably(components.filter(F.col("rows") > 1).drop("rows"))
    component_lookup = checkpoint_reliably(
        join_lookup(with_roots, components, ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
