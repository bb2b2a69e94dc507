"""Exact row numbers, adjacent rows and quantiles for groups too large for one task.

A window function sorts each group in a single task. These operators split rows into range
partitions or bins instead, and exchange only one summary row per partition or bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ebbwatch.functions.numeric import ceil_div, coalesce_zero
from ebbwatch.sources.scratch import materialize

# Each bin's width is about 1/4096 of the magnitude of its values.
_BINS_PER_LOG_UNIT = 4096


def partition_by_range(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Range partition by `sort_cols`, adding a partition ID (`slice`) and row ID (`slice_row`).

    Both increase in sort order, and row IDs are consecutive within a partition. Range boundaries
    are sampled, so the result is materialized: all readers and task retries must see the same ones.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.withColumns(
            {"slice": spark_partition_id(), "slice_row": monotonically_increasing_id()}
        )
    )


def with_position(
    df: DataFrame, sort_cols: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `sort_cols` should end with a unique column so that ties can be split across partitions.
    """
    # Struct equality treats null fields as equal, so null group keys still join to their offsets.
    group_key = struct(*by) if by else lit(0)
    partitioned = partition_by_range(df, *by, *sort_cols).withColumn("group", group_key)
    group_window = Window.partitionBy("group").orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("group", "slice")
        .agg(F.count("*").alias("size"), F.min("slice_row").alias("first_row"))
        .select(
            "group",
            "slice",
            (
                coalesce_zero(F.sum("size").over(preceding_window))
                - col("first_row")
                + 1
            ).alias("offset"),
            F.sum("size").over(full_window).alias("group_size"),
        )
    )
    # A single group has one offset per partition. Otherwise broadcast depends on materialized size.
    offsets = materialize(offsets) if by else broadcast(offsets)
    position = (col("slice_row") + col("offset")).alias("position")
    return partitioned.join(offsets, ["group", "slice"]).select(
        *df.columns, position, "group_size"
    )


def quantile_boundaries(
    df: DataFrame, value_col: str, num_buckets: int, by: str
) -> DataFrame:
    """Return the values at ranks ceil(k * n / num_buckets), 0 < k < num_buckets, per group of n.

    Only aggregated counts are sorted. The first pass finds each boundary's logarithmic bin. The
    second counts rows per distinct value in those bins; for money or integers, that cardinality
    does not grow with n. `value_col` and `by` must not contain nulls.
    """
    magnitude = floor(log1p(F.abs(value_col)) * _BINS_PER_LOG_UNIT)
    binned = df.withColumn(
        "bin", when(col(value_col) < 0, -magnitude).otherwise(magnitude)
    )
    count = col("count")
    cumulative_count = col("reached")
    position = col("position")

    bin_window = Window.partitionBy(by).orderBy("bin")
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positions = (
        ceil_div(k * col("total"), lit(num_buckets)) for k in range(1, num_buckets)
    )
    boundary_bins = materialize(
        binned.groupBy(by, "bin")
        .count()
        .withColumns(
            {
                "reached": F.sum(count).over(bin_window),
                "total": F.sum(count).over(full_window),
            }
        )
        .withColumn("position", explode(array(*positions)))
        .filter(position.between(cumulative_count - count + 1, cumulative_count))
        .groupBy(by, "bin")
        .agg(
            collect_list(position - cumulative_count + count).alias("positions_in_bin")
        )
    )
    return (
        binned.join(boundary_bins, [by, "bin"])
        .groupBy(by, "bin", "positions_in_bin", value_col)
        .count()
        .withColumn(
            "reached",
            F.sum(count).over(Window.partitionBy(by, "bin").orderBy(value_col)),
        )
        .withColumn("position", explode("positions_in_bin"))
        .filter(position.between(cumulative_count - count + 1, cumulative_count))
        .select(by, value_col)
    )
