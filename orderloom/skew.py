"""Helpers for handling data skew when one shop, tab or key accounts for a large share of the rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In a fan-out join, each key gets one salt value per this many matching rows.
ROWS_PER_SALT = 256

MAX_BROADCAST_BYTES = 48 << 20

# Uncompressed bytes a task can sort twice (for a window and for a write) without spilling.
BYTES_PER_RANGE = 64 << 20


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(materialized_df: DataFrame, row_bytes: str) -> int:
    """Estimate the in-memory size of a materialized DataFrame, given a SQL expression for the row size."""
    return materialized_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def key_size_expr(*columns: str) -> str:
    """Return a SQL expression for the in-memory size of a key made of string columns."""
    return f"64 + octet_length(concat_ws('', {', '.join(columns)}))"


def fits_broadcast(materialized_df: DataFrame, row_bytes: str) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast, given a row size SQL expression.

    Spark's own estimate uses the on-disk size, which is unreliable for highly compressible text.
    """
    return estimate_size_bytes(materialized_df, row_bytes) <= MAX_BROADCAST_BYTES


def broadcast_if_small(materialized_df: DataFrame, row_bytes: str) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df, row_bytes)
        else materialized_df
    )


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to a DataFrame that may have a skewed join key.

    Adaptive query execution (AQE) splits a hot key only if both join sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so the join would skip that shuffle and send the
    hot key to one task. The coalesce merges no partitions, but clears the known output partitioning.
    """
    return aggregated_df.coalesce(_get_shuffle_partitions(aggregated_df))


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns``, for use as the right side of a semi or anti join."""
    return prepare_skew_join_lookup(df.select(*columns).distinct())


def filter_by_groups(
    df: DataFrame, groups_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows that match ``groups_df`` on its columns, or drop them with ``left_anti``. The join is null-safe."""
    group_key = F.struct(*groups_df.columns)
    return df.join(
        distinct_keys(groups_df.select(group_key.alias("_group")), "_group"),
        group_key == F.col("_group"),
        how,
    )


def filter_by_stored_groups(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Like ``filter_by_groups``, for materialized, distinct string keys. Avoids a shuffle if they fit a broadcast."""
    group_key = F.struct(*groups_df.columns)
    keys_df = broadcast_if_small(groups_df, key_size_expr(*groups_df.columns)).select(
        group_key.alias("_group")
    )
    return df.join(keys_df, group_key == F.col("_group"), "left_semi")


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching the materialized ``keys_df``, filtering by hash without a shuffle."""
    return split_by_hash_match(df, keys_df)[0]


def split_by_hash_match(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the candidates ``prefilter_by_hash`` keeps and the rows that cannot match ``keys_df``."""
    if not fits_broadcast(keys_df, row_bytes="32"):
        return df, df.limit(0)
    key_hash = F.xxhash64(*keys_df.columns)
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("_digest")))
    hash_matches = key_hash == F.col("_digest")
    return df.join(hashes_df, hash_matches, "left_semi"), df.join(
        hashes_df, hash_matches, "left_anti"
    )


def repartition_by_sized_ranges(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Range-partition a DataFrame of up to ``size`` bytes so that each partition can be sorted in memory.

    AQE uses the compressed size, and never exceeds the session's shuffle partition count.
    """
    if size <= BYTES_PER_RANGE:
        return df.repartitionByRange(*columns)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        cores * ceil(size / (cores * BYTES_PER_RANGE)), *columns
    )


def fan_out_join(
    df: DataFrame, members_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join ``df`` to ``members_df`` on a salted ``key``, for joins whose output is much larger than the input.

    AQE detects skew from the input size and would leave a large group in a single task. Instead, each
    row gets one of its group's salts by hashing ``salt_by``, and each member is replicated to all of them.
    """
    num_partitions = _get_shuffle_partitions(df)
    salt_counts_df = prepare_skew_join_lookup(
        members_df.groupBy(key).agg(
            F.expr(
                f"least(ceil(count(*) / {ROWS_PER_SALT}), {num_partitions}) AS salts"
            )
        )
    )
    left_df = df.join(salt_counts_df, key).selectExpr(
        "* EXCEPT (salts)", f"pmod(xxhash64({salt_by}), salts) AS salt"
    )
    right_df = members_df.join(salt_counts_df, key).selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, salts - 1)) AS salt"
    )
    return (
        left_df.repartition(num_partitions, key, "salt")
        .join(right_df.hint("merge"), [key, "salt"])
        .drop("salt")
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to keep every core busy. Larger scans are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > 2 * cores else df.repartition(cores)
