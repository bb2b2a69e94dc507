"""Point-in-time training and scoring datasets for predictive models.

Models are trained on a customer snapshot taken one horizon before the scoring date, so all training
labels are known by that date. To prevent leakage, later orders only affect the outcome columns of
the scoring rows, which are used for evaluation.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    greatest,
    inline,
    lit,
    log,
    log1p,
    struct,
)

from ebbwatch.functions.calendars import days_since
from ebbwatch.functions.numeric import coalesce_zero
from ebbwatch.operators.activity import join_customers, totals_by_view
from ebbwatch.sources.scratch import materialize

# Added to every observation period so that one or two orders do not imply an extreme order rate.
SMOOTHING_DAYS = 180


class Examples(NamedTuple):
    """Buyer snapshots one horizon before the scoring date (training) and on that date (scoring)."""

    training: DataFrame
    scoring: DataFrame


def build_buyer_examples(
    customers: DataFrame,
    orders: DataFrame,
    scored_on: date,
    horizon_days: int,
    population_filter: Column,
    revenue_views: Mapping[str, Column] | None = None,
) -> Examples:
    """Compute order history and `next_orders` for buyers matching `population_filter`.

    Orders are scanned once. `customers` must include `c_acctbal`, whose current value is used
    rather than a point-in-time one. Each entry in `revenue_views` adds a revenue column for the
    orders matching its filter, to report alongside predictions.
    """
    order_date = col("o_orderdate")
    horizon = timedelta(days=horizon_days)
    views, snapshots = dict(revenue_views or {}), []
    revenue_cols = [
        coalesce_zero(f"{view}_revenue").alias(f"{view}_revenue") for view in views
    ]
    for split, cutoff in (("training", scored_on - horizon), ("scoring", scored_on)):
        views[split] = order_date <= lit(cutoff)
        views[f"after_{split}"] = (order_date > lit(cutoff)) & (
            order_date <= lit(cutoff + horizon)
        )
        snapshots.append(
            struct(
                lit(split).alias("use"),
                days_since(f"{split}_last", cutoff).alias("days_since_last_order"),
                days_since(f"{split}_first", cutoff).alias("tenure_days"),
                col(f"{split}_orders").alias("total_orders"),
                col(f"{split}_revenue").alias("total_revenue"),
                col(f"after_{split}_orders").alias("next_orders"),
            )
        )
    examples_df = materialize(
        join_customers(customers, totals_by_view(orders, views))
        .select("c_custkey", "c_acctbal", *revenue_cols, inline(array(*snapshots)))
        .filter((col("total_orders") > 0) & population_filter)
    )
    return Examples(
        *(examples_df.filter(col("use") == split) for split in Examples._fields)
    )


def mean_order_value() -> Column:
    """Return a buyer's mean revenue per order to date, treating null or negative revenue as 0."""
    return greatest(col("total_revenue").cast("double"), lit(0.0)) / col("total_orders")


def buyer_features() -> dict[str, Column]:
    """Return buyer features, log- or asinh-scaled to limit the influence of very large accounts."""
    recency_days = col("days_since_last_order")
    order_count = col("total_orders")
    mean_order_interval = (
        col("tenure_days") - recency_days + SMOOTHING_DAYS
    ) / order_count
    return {
        "usual_gap": log(mean_order_interval),
        "gaps_overdue": log1p(recency_days / mean_order_interval),
        "orders": log(order_count),
        "order_value": log1p(mean_order_value()),
        "balance": asinh(coalesce_zero("c_acctbal") / 5000),
    }
