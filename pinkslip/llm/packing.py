"""Bulk-synchronous best-fit packing of document pieces into training sequences.

Each superstep range-sorts the pending pieces together with the gaps (the free space in each sequence), largest
first. A sweep in that order matches each piece to the smallest preceding gap that is still free. When pieces compete
for a gap, the higher-ranked one gets it and the rest move on to the next. Each gap then shrinks by the assigned size.

The sweep does not need a sequential pass. As in bracket matching, a gap increments the nesting level and a piece
decrements it, so a piece matches the preceding gap on its level and levels can be processed independently. Only
counts per size and range partition are gathered, and their number is bounded by the capacity, not the data size.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinkslip.llm.numbering import (
    range_partition_and_sort,
    tie_breakers,
    with_row_identity,
)
from pinkslip.scaling.reuse import checkpoint_reliably, stage_as_parquet

# Large gaps are split into slots. Beyond roughly this many per pending piece, extra slots would go unused.
_SLOTS_PER_PIECE = 4


def _is_piece() -> Column:
    return F.col("copy").isNotNull()


def _compute_size_histograms(
    pending: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts of pending pieces and of gaps, each indexed by size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in pending.groupBy(_is_piece(), "size").count().collect():
        counts[int(is_piece), size] = count
    return counts[1], counts[0]


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, from the token and piece counts at or above each size."""
    sizes = np.arange(len(piece_counts))
    capacity, lower_bound = sizes[-1], 0
    for size in np.flatnonzero(piece_counts):
        excess_tokens = (piece_counts[size:] - gap_counts[size:]) @ sizes[size:]
        excess_pieces = piece_counts[size:].sum() - gap_counts @ (sizes // size)
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // size)),
        )
    return int(lower_bound)


def _split_gaps_into_slots(
    pending: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Split each gap into equal slots, each big enough for the largest pending piece that fits the gap.

    This lets a sequence take many small pieces in one superstep. Gaps too small for any piece are dropped.
    """
    sizes = np.arange(len(piece_counts))
    largest_fitting = np.maximum.accumulate(np.where(piece_counts > 0, sizes, 0))
    max_slots = np.where(
        largest_fitting > 0, sizes // np.maximum(largest_fitting, 1), 0
    )
    slots_by_size = np.minimum(
        max_slots,
        -(-_SLOTS_PER_PIECE * piece_counts.sum() // gap_counts[max_slots > 0].sum()),
    )
    lookup = F.from_json(F.lit(str(slots_by_size.tolist())), "array<int>")
    with_slot_counts = pending.withColumn(
        "shares", F.when(_is_piece(), 1).otherwise(lookup[F.col("size")])
    )
    return with_slot_counts.filter(F.col("shares") > 0).select(
        "row",
        "copy",
        "sequence_id",
        F.col("size").alias("whole"),
        F.floor(F.col("size") / F.col("shares")).cast("int").alias("size"),
        F.when(_is_piece(), -1).otherwise(1).alias("step"),
        F.explode(F.sequence(F.lit(1), "shares")).alias("share"),
    )


def _with_levels(pieces_and_slots: DataFrame) -> DataFrame:
    """Sort the pieces and slots and add the nesting ``level``, measured after each slot and before each piece."""
    sort_keys = [
        F.desc("size"),
        F.desc("step"),
        "sequence_id",
        "share",
        *tie_breakers(),
    ]
    sorted_rows = range_partition_and_sort(pieces_and_slots, sort_keys)
    run_keys = ["range", "size", "step"]
    runs = sorted_rows.groupBy(*run_keys).agg(
        F.sum("step").alias("rise"), F.min("place").alias("first")
    )
    start_level = F.sum("rise").over(Window.orderBy("range", "first")) - F.col("rise")
    # Small enough to broadcast: at most two runs per size, plus one per range partition.
    run_starts = F.broadcast(
        runs.select(*run_keys, "first", start_level.alias("reached"))
    )
    prev_level = F.col("reached") + F.col("step") * (F.col("place") - F.col("first"))
    return sorted_rows.join(run_starts, run_keys).withColumn(
        "level", F.greatest(prev_level, prev_level + F.col("step"))
    )


def _min_eligible_length(piece_counts: np.ndarray) -> int:
    """Return the minimum length to place now: over half the longest piece if that exceeds capacity / 4, else 1."""
    max_length = int(np.flatnonzero(piece_counts)[-1])
    capacity = len(piece_counts) - 1
    return max_length // 2 + 1 if 4 * max_length > capacity else 1


def _run_superstep(
    pieces_and_slots: DataFrame, capacity: int, min_length: int
) -> DataFrame:
    """Return all pieces and the remaining gaps, with ``sequence_id`` and ``offset`` set on matched pieces."""
    # Window partitions are bounded: a level has at most two rows per size, and a sequence at most one piece per token.
    level_window = Window.partitionBy("level").orderBy("range", "place")
    gap = F.struct("sequence_id", "whole")
    best_fit_gap = F.when(F.col("size") >= min_length, F.lag(gap).over(level_window))
    matched = _with_levels(pieces_and_slots).withColumn(
        "gap", F.when(_is_piece(), best_fit_gap).otherwise(gap)
    )
    matched = matched.filter(F.col("share") == 1).select(
        "row", "copy", "size", "range", "place", "gap.*"
    )

    sequence_window = Window.partitionBy(F.coalesce("sequence_id", -1 - F.col("copy")))
    preceding_window = sequence_window.orderBy(
        ~_is_piece(), "range", "place"
    ).rowsBetween(Window.unboundedPreceding, -1)
    free_space = F.col("whole") - F.coalesce(
        F.sum("size").over(preceding_window), F.lit(0)
    )
    return matched.withColumn("room", free_space).select(
        "row",
        "copy",
        "sequence_id",
        F.when(_is_piece(), F.col("size"))
        .otherwise(F.col("room"))
        .cast("int")
        .alias("size"),
        (capacity - F.col("room")).alias("offset"),
    )


def _assign_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run supersteps until every (``row``, ``copy``) pair is assigned a ``sequence_id`` and ``offset``."""
    length = F.col("row")["length"]
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"lengths must be 1 to {capacity}")
    )
    null_long = F.lit(None).cast("long")
    state = pieces.withColumns(
        {"sequence_id": null_long, "size": size.cast("int"), "offset": null_long}
    )
    is_assigned = _is_piece() & F.col("sequence_id").isNotNull()
    assignments, num_sequences = [state.limit(0)], 0
    while True:
        pending = state.filter(~is_assigned)
        piece_counts, gap_counts = _compute_size_histograms(pending, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.union, assignments).drop("size")
        num_new = _min_additional_sequences(piece_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new
        ).toDF("sequence_id")
        pending = pending.unionByName(
            new_sequences.withColumn("size", F.lit(capacity)), allowMissingColumns=True
        )
        gap_counts[capacity] += num_new
        num_sequences += num_new
        state = checkpoint_reliably(
            _run_superstep(
                _split_gaps_into_slots(pending, piece_counts, gap_counts),
                capacity,
                _min_eligible_length(piece_counts),
            )
        )
        assignments.append(state.filter(is_assigned))


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Every ``length`` must be between 1 and ``capacity``. Other columns may have any type and are shuffled in every
    superstep, so drop the token ids first or use :func:`build_packed_sequences`. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Ties on length are broken by a row hash, so the result does not depend on the
    physical layout of the input. Duplicate rows are each assigned, and empty input gives empty output.
    """
    assigned = _assign_pieces(
        with_row_identity(pieces.drop("sequence_id", "offset")), capacity
    )
    return assigned.select("row.*", "sequence_id", "offset")


def build_packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack ``doc_id, length, ids`` rows into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    The pieces are materialized once, and token ids are joined back only after assignment. Every row is packed
    exactly once, even with a null or duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    row = F.struct("doc_id", "length", F.xxhash64("ids").alias("content")).alias("row")
    staged = stage_as_parquet(
        pieces.select(row, F.monotonically_increasing_id().alias("copy"), "ids"),
        "pieces",
    )
    assigned = _assign_pieces(staged.drop("ids"), capacity).join(
        staged.drop("row"), "copy"
    )
    parts = F.sort_array(F.collect_list(F.struct("offset", "row.doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assigned.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
