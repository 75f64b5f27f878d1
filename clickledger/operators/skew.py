"""Join strategies and hot key splitting to mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.session import materialize, shuffle_partitions

HOT_KEY_ROWS = 20_000

# Broadcast thresholds: a measured size, or a row count for rows with only a few numeric columns.
BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_ROWS = 500_000
_ROW_OVERHEAD_BYTES = 48
_SHARES_PER_TASK = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    Large files are rejected without a scan. Small ones may be highly compressed, so are measured.
    """
    file_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(file_bytes)) > BROADCAST_BYTES:
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if it fits. The other join side must have no hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize `df` and apply `broadcast_if_small`. The result is intended for joins only."""
    return broadcast_if_small(materialize(df))


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a materialized `lookup` DataFrame of any size.

    A small lookup is broadcast to avoid shuffling `df`. A large one uses a salted join.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys in `df` to spread them across tasks.

    Keys are counted first. Any key exceeding a small fraction of a task's load is split into salt
    buckets of that size, and its `side` rows are replicated to each. Salts are derived from row
    content, so task retries are deterministic; heavily duplicated rows should be pre-aggregated.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = materialize(df.groupBy(key_hash.alias("_hot")).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = (
        total_rows // (_SHARES_PER_TASK * shuffle_partitions(df.sparkSession)) + 1
    )
    # Fewer than `_SHARES_PER_TASK` keys per task can exceed the bucket size, for any distribution.
    hot_keys = key_counts.filter(F.col("count") > bucket_size)
    hot_keys = F.broadcast(
        hot_keys.select("_hot", F.ceil(F.col("count") / bucket_size).alias("_shares"))
    )

    is_hot = key_hash == F.col("_hot")
    num_salts = F.coalesce("_shares", F.lit(1))
    salt = F.pmod(F.xxhash64(F.lit("share"), *df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = df.join(hot_keys, is_hot, "left").select(*df.columns, salt.alias("_share"))
    replicated = side.join(hot_keys, is_hot, "left").select(
        *side.columns, all_salts.alias("_share")
    )
    return salted.join(replicated, [*keys, "_share"], how).drop("_share")


def split_hot_keys(
    df: DataFrame, key: str, threshold: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of regular keys and rows of hot keys (None if there are no hot keys).

    A key is hot if it has more than `threshold` rows. For the cost of a single-column count,
    regular keys can use the cheapest plan and only hot keys pay for skew handling. Keys are counted
    by hash, so a collision may occasionally classify a regular key as hot.
    """
    key_hash = F.xxhash64(key)
    hot_keys = materialize(
        df.groupBy(key_hash.alias("_hash")).count().filter(F.col("count") > threshold)
    )
    hot_key_count = hot_keys.count()
    if hot_key_count == 0:
        return df, None
    if hot_key_count <= MAX_BROADCAST_ROWS:
        hot_keys = F.broadcast(hot_keys)
    is_hot = key_hash == F.col("_hash")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )
