"""Per-customer history over a calendar, computed in a single pass over the orders.

A customer's totals change only when an order takes effect, so the history is a short list of
spans: half-open period intervals [`start`, `stop`). Aggregates across customers are derived from
the span boundaries, which avoids cross joining orders or customers with the calendar.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    datediff,
    explode,
    get,
    greatest,
    lead,
    least,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ebbwatch.functions.calendars import Calendar, days_since
from ebbwatch.functions.numeric import money_sum, coalesce_zero
from ebbwatch.functions.rules import churn_date, risk_tier
from ebbwatch.operators.activity import attributed_orders, join_customers
from ebbwatch.policy import STANDARD, ChurnPolicy


def cumulative_order_spans(
    orders: DataFrame,
    calendar: Calendar,
    counts_from: Column | None = None,
    bucket_size: int = 1,
) -> DataFrame:
    """Return one row per o_custkey and span of periods with constant cumulative totals.

    A dated order takes effect on its order date, or at `counts_from` if given. Orders are
    pre-aggregated by period, so the window has at most one row per period even for skewed keys.
    new_revenue is the span's incremental revenue. A `bucket_size` above 1 aggregates that many
    periods together; a span's totals are then valid only from its last order onward.
    """
    increments = (
        attributed_orders(orders, through=calendar.last)
        .withColumn(
            "moment", col("o_orderdate") if counts_from is None else counts_from
        )
        .withColumn("period", calendar.period_of(col("moment")))
        .groupBy(
            "o_custkey", ceil(col("period") / bucket_size).cast("int").alias("fold")
        )
        .agg(
            F.min("period").alias("start"),
            count("*").alias("new_orders"),
            money_sum("o_totalprice").alias("new_revenue"),
            F.max("o_orderdate").alias("latest"),
        )
        .filter(col("start") < len(calendar))
    )
    customer_window = Window.partitionBy("o_custkey").orderBy("start")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return increments.select(
        "o_custkey",
        "start",
        lead("start", 1, len(calendar)).over(customer_window).alias("stop"),
        F.min("start").over(running_window).alias("first_start"),
        "new_revenue",
        F.sum("new_orders").over(running_window).alias("total_orders"),
        F.sum("new_revenue").over(running_window).alias("total_revenue"),
        F.max("latest").over(running_window).alias("last_order_date"),
    )


def first_churned_period(calendar: Calendar, policy: ChurnPolicy) -> Column:
    """Return the first period of a span in which the customer is churned, or `stop` if none."""
    churn_period = calendar.period_of(churn_date("last_order_date", policy))
    return least(greatest(churn_period, col("start")), col("stop"))


def churn_spans(
    customers: DataFrame,
    orders: DataFrame,
    calendar: Calendar,
    policy: ChurnPolicy,
    counts_from: Column | None = None,
) -> DataFrame:
    """Return the spans in which known customers are churned, with customer columns and totals.

    A customer cannot churn between two orders closer together than the inactivity threshold, so
    orders effective on their order date are pre-aggregated in buckets of that length before the
    shuffle.
    """
    bucket_size = (
        calendar.periods_within(policy.silent_days + 1) if counts_from is None else 1
    )
    spans = cumulative_order_spans(orders, calendar, counts_from, bucket_size)
    churned = spans.withColumn("start", first_churned_period(calendar, policy))
    return join_customers(customers, churned.filter(col("start") < col("stop")))


def snapshots(
    customers: DataFrame,
    orders: DataFrame,
    calendar: Calendar,
    policy: ChurnPolicy = STANDARD,
    counts_from: Column | None = None,
) -> DataFrame:
    """Return a snapshot of churned customers and their tiers for each `period`, dated `as_of`."""
    periods = explode(sequence("start", col("stop") - 1))
    days_inactive = col("days_since_last_order")
    return (
        churn_spans(customers, orders, calendar, policy, counts_from)
        .select(
            periods.alias("period"),
            *customers.columns,
            "total_orders",
            "total_revenue",
            "last_order_date",
        )
        .select(calendar.date_of(col("period")).alias("as_of"), "*")
        .withColumn(
            "days_since_last_order", days_since("last_order_date", col("as_of"))
        )
        .withColumn(
            "churn_risk_tier", risk_tier(days_inactive, col("total_revenue"), policy)
        )
    )


def span_struct(start: Column, stop: Column, **fields: Column) -> Column:
    """Build a span struct, for exploding one row into multiple spans."""
    aliased_fields = (field.alias(name) for name, field in fields.items())
    return struct(start.alias("start"), stop.alias("stop"), *aliased_fields)


def span_totals(
    spans: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum each measure by group and `period` over the spans that cover the period.

    Each measure m also yields entered_m and left_m: its sums over the spans that start and stop in
    that period. Nulls count as 0. Each group has a row for every period from its first span to the
    end of the calendar.
    """
    boundaries = spans.filter(col("start") < col("stop")).select(
        *keys,
        *(measure.alias(name) for name, measure in measures.items()),
        posexplode(array("start", "stop")).alias("end", "period"),
    )
    flow_aggs = {
        f"{direction}_{name}": coalesce_zero(
            F.sum(when(col("end") == position, col(name)))
        )
        for name in measures
        for position, direction in enumerate(("entered", "left"))
    }
    deltas = (
        boundaries.filter(col("period") < len(calendar))
        .groupBy(*keys, col("period").alias("changed"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in flow_aggs.items()))
    )
    group_window = Window.partitionBy(*keys).orderBy("changed")
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = deltas.select(
        "*",
        lead("changed", 1, len(calendar)).over(group_window).alias("next_change"),
        *(
            F.sum(col(f"entered_{name}") - col(f"left_{name}"))
            .over(running_window)
            .alias(name)
            for name in measures
        ),
    )
    filled = totals.withColumn(
        "period", explode(sequence("changed", col("next_change") - 1))
    )
    is_change = col("period") == col("changed")
    return filled.select(
        *keys,
        "period",
        *measures,
        *(when(is_change, col(name)).otherwise(0).alias(name) for name in flow_aggs),
    )


def order_cadence(orders: DataFrame, as_of: date) -> DataFrame:
    """Return distinct order `dates`, their `gaps` and totals per o_custkey, through `as_of`.

    The arrays hold at most one entry per calendar day, regardless of a customer's order volume.
    """
    next_dates = F.slice("dates", 2, size("dates") - 1)
    gaps = transform(
        next_dates, lambda next_date, i: datediff(next_date, get("dates", i))
    )
    return (
        attributed_orders(orders, as_of)
        .groupBy("o_custkey")
        .agg(
            sort_array(collect_set("o_orderdate")).alias("dates"),
            money_sum("o_totalprice").alias("total_revenue"),
            F.max("o_orderdate").alias("last_order_date"),
        )
        .withColumn("gaps", gaps)
    )
