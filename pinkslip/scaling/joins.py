"""Joins between a large, potentially skewed table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES_CONF = "spark.pinkslip.maxBroadcastBytes"
MAX_ROWS_PER_KEY_CONF = "spark.pinkslip.maxRowsPerKey"

_DEFAULTS = {MAX_BROADCAST_BYTES_CONF: 32 * 1024 * 1024, MAX_ROWS_PER_KEY_CONF: 250_000}

# Caps the number of hot keys. Any key excluded by the cap accounts for less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether a table is within ``spark.pinkslip.maxBroadcastBytes``.

    Its size in Spark's row format is taken to be a word per column plus its values as text.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * (len(df.columns) + 1)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_int_conf(df, MAX_BROADCAST_BYTES_CONF)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fits: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, using a broadcast or salted join to handle skewed join keys.

    The lookup table is broadcast if ``fits`` is true. If ``fits`` is None, its size is measured here, so it
    should be cheap to read twice. If it does not fit, both sides are shuffled, and each key with more than
    ``spark.pinkslip.maxRowsPerKey`` rows is salted across as many tasks as needed.

    ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if fits is None:
        fits = fits_broadcast(lookup)
    if fits:
        return rows.join(F.broadcast(lookup), list(on), how)
    return _salted_join(rows, lookup, on, how)


def prefilter_if_broadcastable(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they are small enough to broadcast; otherwise return ``df`` unchanged.

    Use this before a shuffle that would drop the unmatched rows anyway. It removes most of the shuffle input
    when a small batch is matched against a large stored table.
    """
    return (
        df.join(F.broadcast(keys), keys.columns, "semi") if fits_broadcast(keys) else df
    )


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted by row hash, replicating their lookup rows for every salt value."""
    key_hash = F.xxhash64(*on)
    hot_keys = (
        df.groupBy(key_hash.alias("_key"))
        .agg(
            F.ceil(F.count("*") / _get_int_conf(df, MAX_ROWS_PER_KEY_CONF)).alias(
                "_parts"
            )
        )
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), "_key")
        .limit(_MAX_HOT_KEYS)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(hot_keys), key_hash == F.col("_key"), "left")

    salt_count = F.coalesce("_parts", F.lit(1))
    # Only rows with hot keys are hashed. Cast to string first because Spark cannot hash map columns.
    salt = F.when(
        salt_count > 1,
        F.pmod(F.xxhash64(F.struct(*df.columns).cast("string")), salt_count),
    ).otherwise(0)
    salted_df = with_salt_count(df).select(*df.columns, salt.alias("_part"))
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_part")
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication and could trigger a broadcast.
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_part"], how).drop(
        "_part"
    )
