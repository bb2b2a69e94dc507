"""Join helpers for nullable and skewed join keys."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Keys in more than HOT_KEY_FRACTION of the rows are salted across NUM_SALT_BUCKETS buckets.
HOT_KEY_FRACTION = 0.001
NUM_SALT_BUCKETS = 256
# Maximum number of keys to push down as an IN filter, which lets the data source skip files.
MAX_FILTER_KEYS = 200


def null_safe_join_conditions(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Build null-safe equality conditions on `join_keys`, since a null segment is a valid group."""
    return [left[key].eqNullSafe(right[key]) for key in join_keys]


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join when a skewed `left` cannot be pre-aggregated.

    `right` is broadcast if it is small. Otherwise a frequent-items sketch finds at most
    1/HOT_KEY_FRACTION hot keys. Their rows are salted, and the few matching rows in `right` are
    replicated for each salt. Adaptive query execution alone can miss a hot key, because it detects
    skew by byte size and identical rows compress well.
    `keyed_like` is an optional DataFrame with the keys of `left` that is cheaper to sketch.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(join_keys), how)

    key_hash = xxhash64(*join_keys)
    hashed_keys = (left if keyed_like is None else keyed_like).select(
        key_hash.alias("digest")
    )
    is_hot_key = key_hash.isin(
        hashed_keys.freqItems(["digest"], HOT_KEY_FRACTION).first()[0]
    )
    return _salted_join(left, right, join_keys, how, is_hot_key)


def low_cardinality_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on low-cardinality keys: broadcast `right` if small, otherwise salt every key."""
    if fits_broadcast(right):
        return left.join(broadcast(right), list(join_keys))
    return _salted_join(left, right, join_keys, "inner", lit(True))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Push a key filter down to the scan of `df` ahead of a join, if `keys_df` has few keys."""
    key_values = [value for (value,) in keys_df.select(key).take(MAX_FILTER_KEYS + 1)]
    return (
        df.filter(col(key).isin(key_values))
        if len(key_values) <= MAX_FILTER_KEYS
        else df
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` appears in `keys_df`."""
    return skew_aware_join(
        prefilter_by_keys(df, keys_df, key), keys_df.select(key), [key], "left_semi"
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str,
    is_hot_key: Column,
) -> DataFrame:
    # Salting by partition ID spreads out identical rows and is stable across task retries.
    salted = left.withColumn(
        "salt", when(is_hot_key, spark_partition_id() % NUM_SALT_BUCKETS).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot_key, NUM_SALT_BUCKETS - 1).otherwise(0))
    replicated = right.withColumn("salt", explode(salt_values))
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's file-based size estimate for `df` is within the broadcast threshold."""
    size = _estimated_bytes(df._jdf.queryExecution().optimizedPlan())
    return size <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_source_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, capped at the largest known source size."""
    plan = df._jdf.queryExecution().optimizedPlan()
    unknown_size = 2**63 - 1
    leaves = plan.collectLeaves()
    source_sizes = (_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))
    return min(
        _estimated_bytes(plan),
        max((size for size in source_sizes if size < unknown_size), default=0),
    )


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
