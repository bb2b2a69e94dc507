"""Hilbert curve sharding, implemented with built-in Spark functions only.

Rows that are close in all clustering dimensions are close on the curve, so a contiguous range of
the curve covers a narrow range in each dimension. This enables min/max file skipping for filters on
any one dimension, whereas a lexicographic sort only helps with its leading column.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    getbit,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from ebbwatch.llm.columns import pack_columns, quoted
from ebbwatch.operators.ordering import partition_by_range

OUTPUT_COLUMNS = ("curve_index", "shard", "slot")
# Bucket boundaries are embedded in the query plan as literals, so their number must stay small.
_MAX_BITS = 10


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: str | None = None,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the zero-based row number within the shard).

    Each of the `dimensions` is split into 2^`bits` quantile buckets. Rows are sorted by Hilbert
    index over the resulting grid, then by `tie_breakers`, and split into contiguous shards whose
    total `weight` is within one row's weight of the mean. Without `weight`, row counts differ by
    at most one. A grid cell can span shards, however many rows it holds.

    Null dimension values go in the same bucket as the minimum, and null or negative weights count
    as 0. Text is not inspected, so it may be null, empty or of any length. Duplicate rows get
    consecutive slots. Empty input returns an empty result, and some shards stay empty if there are
    fewer rows than shards. Other columns are preserved unless they collide with an output column.
    """
    if num_shards < 1 or not 1 <= bits <= _MAX_BITS or bits * len(dimensions) > 63:
        raise ValueError(
            f"expected a shard, and 1 to {_MAX_BITS} bits a dimension, 63 in all"
        )
    coordinates = (_quantile_bucket(df, name, bits) for name in dimensions)
    axes = {
        f"axis_{i}": bucket
        for i, bucket in enumerate(coordinates)
        if bucket is not None
    }
    tie_cols = {f"tie_{i}": quoted(name) for i, name in enumerate(tie_breakers)}
    row_weight = greatest(quoted(weight).cast("long"), lit(0)) if weight else lit(1)
    # The input partition ID is the last sort key, so even identical rows can be spread over tasks.
    packed_df = pack_columns(
        df,
        OUTPUT_COLUMNS,
        weight=row_weight,
        split=spark_partition_id(),
        **axes,
        **tie_cols,
    )
    indexed_df = with_hilbert_index(packed_df, list(axes), bits)
    partitioned_df = partition_by_range(indexed_df, "curve_index", *tie_cols, "split")
    sharded_df = _with_parts(partitioned_df, num_shards).withColumnRenamed(
        "part", "shard"
    )

    # Each shard starts at its minimum position, so at most `num_shards` rows are broadcast.
    shard_offsets_df = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    joined_df = sharded_df.join(broadcast(shard_offsets_df), "shard")
    return joined_df.withColumn("slot", col("position") - col("first")).select(
        "row.*", *OUTPUT_COLUMNS
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with one contiguous curve range per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the coordinate columns in `axes`, each below 2^`bits`, with their `curve_index`.

    Uses Skilling's transform (AIP Conf. Proc. 707, 2004): starting at the most significant bit,
    invert or swap the lower bits of the axes, then interleave all bits and decode the Gray code.
    """
    if not axes:
        return df.withColumn("curve_index", lit(0).cast("long"))
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for name in axes:
            axis = col(name)
            is_set = getbit(axis, lit(level)) == 1
            swap_mask = when(is_set, 0).otherwise(
                first_axis.bitwiseXOR(axis).bitwiseAND(low_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                when(is_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {name: axis.bitwiseXOR(swap_mask), axes[0]: new_first_axis}
            )

    shifted_bits = (
        shiftleft(getbit(name, lit(level)).cast("long"), level * len(axes) + offset)
        for level in range(bits)
        for offset, name in enumerate(reversed(axes))
    )
    df = df.withColumn(
        "curve_index", reduce(lambda a, b: a.bitwiseOR(b), shifted_bits)
    ).drop(*axes)
    index = col("curve_index")
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("curve_index", index.bitwiseXOR(shiftright(index, shift)))
    return df


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column | None:
    """Return each value's exact quantile bucket out of 2^`bits`, or None if the bucket is constant."""
    value = quoted(dimension)
    counts_df = df.groupBy(value.alias("value")).agg(count("*").alias("weight"))
    counts_df = counts_df.filter(col("value").isNotNull())
    buckets_df = _with_parts(partition_by_range(counts_df, "value"), 1 << bits)
    bounds = sorted(
        buckets_df.groupBy("part").agg(F.min("value")).collect(),
        key=lambda row: row.part,
    )

    def build_binary_search(low: int, high: int) -> Column:
        if high - low == 1:
            return lit(bounds[low].part)
        mid = (low + high) // 2
        is_above = value >= lit(bounds[mid][1]).cast(counts_df.schema["value"].dataType)
        return when(is_above, build_binary_search(mid, high)).otherwise(
            build_binary_search(low, mid)
        )

    return build_binary_search(0, len(bounds)).cast("long") if len(bounds) > 1 else None


def _with_parts(partitioned_df: DataFrame, num_parts: int) -> DataFrame:
    """Add each row's global `position` and the equal-weight `part` containing its weight midpoint."""
    running_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per slice (shuffle partition).
    offsets_df = (
        partitioned_df.groupBy("slice")
        .agg(
            F.sum("weight").alias("sum"),
            count("*").alias("n"),
            F.max("slice_row").alias("end"),
        )
        .select(
            "slice",
            (F.sum("sum").over(running_window) - col("sum")).alias("weight_before"),
            (F.sum("n").over(running_window) - col("end")).alias("shift"),
            greatest(F.sum("sum").over(full_window), lit(1)).alias("total"),
        )
    )
    running_weight = F.sum("weight").over(
        Window.partitionBy("slice").orderBy("slice_row")
    )
    twice_midpoint = (2 * (col("weight_before") + running_weight) - col("weight")).cast(
        "decimal(20,0)"
    )
    part = call_function("div", twice_midpoint * num_parts, 2 * col("total"))
    return partitioned_df.join(broadcast(offsets_df), "slice").withColumns(
        {
            "part": least(part, lit(num_parts - 1)).cast("int"),
            "position": col("slice_row") + col("shift"),
        }
    )
