"""Exact top-k inner product search over integer vectors.

Queries are hash-partitioned into blocks and candidates into shards. One task handles each (block, shard) pair with a
tiled matrix multiplication, keeping only each query's top hits. The partial results are merged by tree aggregation.
Nothing is broadcast or collected, and no task holds more than one block and one shard.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.llm.arrays import lengths_to_offsets
from pinkslip.scaling.reuse import stage_as_parquet

_LONG = np.iinfo(np.int64)
_SHARD_TOP_K_SCHEMA = (
    "query_id long, shard long, top array<struct<handicap: long, vec_id: long>>"
)


class TilingConfig(NamedTuple):
    """Partitioning and tiling settings. They affect the execution plan but never the result.

    Block and shard sizes are measured in vector components. Larger sizes mean less replication in the shuffle.
    """

    block_values: int = 1 << 22
    shard_values: int = 1 << 21
    tile_scores: int = 1 << 22
    merge_fan_in: int = 64


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if the vector or any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _cast_for_exact_matmul(
    queries: np.ndarray, shard: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast the queries and the transposed shard to the fastest dtype that keeps their product exact."""
    dim = min(queries.shape[1], shard.shape[1])
    bound = dim
    for matrix in (queries, shard):
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    dtype = (
        np.float32
        if bound < 2**24
        else np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
    )
    return queries[:, :dim].astype(dtype), shard[:, :dim].T.astype(dtype)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, without sorting. Ties go to the lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
    mask = scores >= thresholds
    for row in np.flatnonzero(mask.sum(axis=1) > k):
        excess = mask[row].sum() - k
        mask[row, np.flatnonzero(scores[row] == thresholds[row])[-excess:]] = False
    return mask


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool, tile_scores: int
) -> pa.Table:
    """Return each query's top hits in one shard. ``handicap`` is the bitwise NOT of the score, so the best sort first."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_for_exact_matmul(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    tile_hits = [np.empty((3, 0), np.int64)]
    tile_rows = max(tile_scores // max(len(vec_ids), 1), 1)
    for start in range(0, len(query_ids) if len(vec_ids) else 0, tile_rows):
        scores = queries[start : start + tile_rows] @ candidates
        if scores.dtype == object:
            scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        # Take one extra hit in case the query matches itself. The merge truncates the list to k.
        rows, columns = np.nonzero(_top_k_mask(scores, k + exclude_self))
        tile_hits.append(
            np.stack(
                [
                    start + rows,
                    ~scores[rows, columns].astype(np.int64),
                    vec_ids[columns],
                ]
            )
        )
    hits = np.concatenate(tile_hits, axis=1)
    rows, inverted_scores, ids = (
        hits[:, query_ids[hits[0]] != hits[2]] if exclude_self else hits
    )
    entries = pa.StructArray.from_arrays([inverted_scores, ids], ["handicap", "vec_id"])
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(query_ids))).astype(
        np.int32
    )
    return pa.table(
        {
            "query_id": query_ids,
            "shard": block["shard"],
            "top": pa.ListArray.from_arrays(offsets, entries),
        }
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return stage_as_parquet(
        valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _compute_num_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    return (
        vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    ) // values_per_partition + 1


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the vectors and replicate each one for every partition on the other side of the cogroup."""
    return vectors.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id"), num_partitions).alias(partition_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))).alias(
            replica_col
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id.
    With ``exclude_self``, a query never matches the candidate with the same id.

    Rows with a null id, vector or component are dropped, and duplicate ids keep only the smallest vector.
    Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. If either input is empty,
    so is the result.
    """
    if k < 1 or tiling.merge_fan_in < 2:
        raise ValueError(
            "k must be at least 1, and the merge must join at least 2 lists"
        )
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    num_blocks = _compute_num_partitions(queries, tiling.block_values)
    num_shards = _compute_num_partitions(candidates, tiling.shard_values)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self, tiling.tile_scores)

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    top_hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, _SHARD_TOP_K_SCHEMA
    )

    parent_shard = F.floor(F.col("shard") / tiling.merge_fan_in).alias("shard")
    merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias(
        "top"
    )
    top_hits = top_hits.groupBy("query_id", parent_shard).agg(merged_hits)
    while (num_shards := -(-num_shards // tiling.merge_fan_in)) > 1:
        top_hits = top_hits.groupBy("query_id", parent_shard).agg(merged_hits)
    return top_hits.select(
        "query_id", F.posexplode("top").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        F.bitwise_not("hit.handicap").alias("score"),
    )
