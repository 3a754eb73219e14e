"""Deterministic shuffling of a table into shards, using a Feistel permutation of its row numbers.

The permutation follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). A row's shard and slot are
determined by its row number, the row count and the seed. The inverse permutation gives the row in any slot.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinkslip.llm.numbering import tie_breakers, with_row_identity, with_row_number

_FEISTEL_ROUNDS = 6


def permute_index(
    index: Column, count: int, seed: int, inverse: bool = False
) -> Column:
    """Apply the seeded permutation of ``[0, count)`` to ``index``, or its inverse if ``inverse`` is set.

    The Feistel network's domain size is the smallest perfect square of at least ``count``. Out-of-range results are
    permuted again until they are in range (cycle walking). A walk visits each out-of-range value at most once, so
    the number of such values bounds both the walk length and the number of rows that need a walk.
    """
    modulus = math.isqrt(max(count, 1) - 1) + 1
    round_keys = (
        F.sequence(F.lit(_FEISTEL_ROUNDS), F.lit(1))
        if inverse
        else F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))
    )

    def apply_round(value: Column, round_key: Column) -> Column:
        left = F.call_function("div", value, F.lit(modulus))
        right = value % modulus
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_key, left if inverse else right),
            modulus,
        )
        if inverse:
            return F.pmod(right - round_hash, modulus) * modulus + left
        return right * modulus + (left + round_hash) % modulus

    def apply_network(value: Column) -> Column:
        return F.aggregate(round_keys, value, apply_round)

    def cycle_walk(start: Column) -> Column:
        steps = F.array_repeat(start, modulus * modulus - count)
        return F.aggregate(
            steps,
            start,
            lambda value, _: F.when(value < count, value).otherwise(
                apply_network(value)
            ),
        )

    def ensure_in_range(value: Column) -> Column:
        return F.when(value < count, value).otherwise(cycle_walk(value))

    return F.aggregate(round_keys, index.cast("long"), apply_round, ensure_in_range)


def assign_shards(df: DataFrame, key: str, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered in ``key`` order, so the result does not depend on the physical layout of the input. Null keys
    sort first, and ties are broken by a row hash. Duplicate rows each get their own slot. Existing ``shard`` and
    ``slot`` columns are replaced, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with_ids = with_row_identity(df)
    numbered = with_row_number(with_ids, [F.col("row")[key], *tie_breakers()])
    position = permute_index(F.col("row_number"), with_ids.count(), seed).alias(
        "position"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered.select("row", position).select(
        *passthrough_cols,
        (F.col("position") % num_shards).cast("int").alias("shard"),
        F.call_function("div", F.col("position"), F.lit(num_shards)).alias("slot"),
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives its rows in slot order."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)
