"""Market segment history (SCD Type 2), built from the customer table and its change feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from ebbwatch.functions.numeric import coalesce_zero
from ebbwatch.operators.changes import DELETE
from ebbwatch.operators.ordering import partition_by_range


def segment_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per customer and maximal continuous period of existence in one segment.

    valid_from is inclusive and null for an unbounded start; valid_to is exclusive and null while
    the period is open. A customer can have any number of changes, so the windows run over range
    partitions (slices) to avoid skew. State is carried between slices for customers that span a
    slice boundary.
    """
    states = partition_by_range(
        _customer_versions(customers, changes), "c_custkey", "changed_at"
    )
    slice_window = Window.partitionBy("c_custkey", "slice").orderBy("slice_row")
    customer_window = Window.partitionBy("c_custkey").orderBy("slice")
    boundary_keys = (
        states.groupBy("slice").agg(F.max("c_custkey").alias("c_custkey")).drop("slice")
    )

    def with_carryover(df: DataFrame, **carryover_exprs: Column) -> DataFrame:
        """Add values computed across slices for customers at a slice boundary.

        At most one customer ends each slice, so both broadcasts are bounded by the slice count.
        """
        boundary_rows = df.join(broadcast(boundary_keys), "c_custkey", "left_semi")
        carryover = boundary_rows.groupBy("c_custkey", "slice").agg(
            *(expr.alias(name) for name, expr in carryover_exprs.items())
        )
        return df.join(broadcast(carryover), ["c_custkey", "slice"], "left")

    state = col("state")
    transitions = (
        with_carryover(
            states, inherited=lag(max_by(state, "slice_row")).over(customer_window)
        )
        .withColumn("before", coalesce(lag(state).over(slice_window), "inherited"))
        .filter(~state.eqNullSafe(col("before")))
    )
    prior_slices_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    enriched = with_carryover(
        transitions,
        earlier_periods=F.sum(count_if(state.exists)).over(prior_slices_window),
        next_turn=lead(F.min("changed_at")).over(customer_window),
    )
    version = coalesce_zero("earlier_periods") + count_if(state.exists).over(
        slice_window
    )
    return (
        enriched.withColumns(
            {
                "version": version.cast("int"),
                "valid_to": coalesce(
                    lead("changed_at").over(slice_window), "next_turn"
                ),
            }
        )
        .filter(state.exists)
        .select(
            "c_custkey",
            "version",
            state.c_mktsegment.alias("c_mktsegment"),
            col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def _customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each customer's state per change timestamp. Snapshot rows have a null changed_at."""

    def build_state(exists: Column) -> Column:
        segment = when(exists, col("c_mktsegment"))
        return struct(exists.alias("exists"), segment.alias("c_mktsegment"))

    change_states = changes.groupBy("c_custkey", "changed_at").agg(
        max_by(build_state(col("op") != DELETE), "change_id").alias("state")
    )
    snapshot_states = customers.select(
        "c_custkey", build_state(lit(True)).alias("state")
    )
    return change_states.unionByName(snapshot_states, allowMissingColumns=True)


def segment_at_last_order(churned: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate revenue at risk by snapshot segment and segment as of the last order date.

    Changes are first deduplicated to the latest per customer and day to limit join fan-out.
    """
    daily_changes = (
        changes.filter(col("op") != DELETE)
        .groupBy(
            col("c_custkey").alias("edited_key"), to_date("changed_at").alias("day")
        )
        .agg(F.max(struct("changed_at", "change_id", "c_mktsegment")).alias("edit"))
    )
    join_cond = [
        col("c_custkey") == col("edited_key"),
        col("day") <= col("last_order_date"),
    ]
    change = col("edit")
    snapshot_segment = col("c_mktsegment")
    as_of_segment = when(change.isNull(), snapshot_segment).otherwise(
        change.c_mktsegment
    )
    return (
        churned.join(daily_changes, join_cond, "left")
        .groupBy("c_custkey", snapshot_segment, "total_revenue")
        .agg(F.max(change).alias("edit"))
        .groupBy(
            snapshot_segment.alias("segment_on_file"),
            as_of_segment.alias("segment_then"),
        )
        .agg(
            count("*").alias("churned_customers"),
            F.sum("total_revenue").alias("revenue_at_risk"),
        )
    )
