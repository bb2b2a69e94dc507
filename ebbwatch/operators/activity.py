"""Per-customer order totals and inactivity metrics.

Orders are aggregated per customer before joining to the customer table. Partial aggregation
reduces a hot customer key to one row per task, and the join key is then unique on both sides.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from ebbwatch.functions.calendars import days_since
from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.functions.numeric import money_sum, coalesce_zero
from ebbwatch.functions.rules import is_churned, is_lapsed, risk_state
from ebbwatch.policy import STANDARD, ChurnPolicy

ORDER_TOTALS_SCHEMA = (
    "o_custkey bigint, total_orders bigint, total_revenue decimal(38,2), "
    "first_order_date date, last_order_date date"
)


def attributed_orders(orders: DataFrame, through: date | None = None) -> DataFrame:
    """Return orders with a non-null customer key, dated on or before `through` if given."""
    orders = orders.filter(col("o_custkey").isNotNull())
    return (
        orders if through is None else orders.filter(col("o_orderdate") <= lit(through))
    )


def order_totals(orders: DataFrame, through: date | None = None) -> DataFrame:
    """Aggregate order count, revenue, and last and first order date per o_custkey.

    Accepts batch or streaming input. Rows are not deduplicated or filtered by status. If `through`
    is set, only rows dated on or before it are included.
    """
    return (
        attributed_orders(orders, through)
        .groupBy("o_custkey")
        .agg(
            count("*").alias("total_orders"),
            money_sum("o_totalprice").alias("total_revenue"),
            F.max("o_orderdate").alias("last_order_date"),
            F.min("o_orderdate").alias("first_order_date"),
        )
    )


def totals_by_view(orders: DataFrame, views: Mapping[str, Column]) -> DataFrame:
    """Aggregate orders per o_custkey for several named filter conditions in a single pass.

    A view named v produces v_orders, v_revenue, v_last and v_first. Catalyst prunes unused columns.
    """
    agg_exprs = []
    for name, condition in views.items():
        order_date = when(condition, col("o_orderdate"))
        agg_exprs += [
            count_if(condition).alias(f"{name}_orders"),
            money_sum(when(condition, col("o_totalprice"))).alias(f"{name}_revenue"),
            F.max(order_date).alias(f"{name}_last"),
            F.min(order_date).alias(f"{name}_first"),
        ]
    return attributed_orders(orders).groupBy("o_custkey").agg(*agg_exprs)


def risk_state_for_view(view: str, as_of: date, policy: ChurnPolicy) -> Column:
    """Return a customer's risk state at `as_of`, based on one view from `totals_by_view`."""
    return risk_state(days_since(f"{view}_last", as_of), col(f"{view}_revenue"), policy)


def join_customers(
    customers: DataFrame, totals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to metrics keyed by o_custkey."""
    return customers.join(totals, col("c_custkey") == col("o_custkey"), how).drop(
        "o_custkey"
    )


def activity_from_totals(
    customers: DataFrame, totals: DataFrame, as_of: date, keep_non_buyers: bool = False
) -> DataFrame:
    """Build `customer_activity` from precomputed `order_totals`, without scanning orders."""
    return join_customers(
        customers, totals, "left" if keep_non_buyers else "inner"
    ).withColumns(
        {
            "total_orders": coalesce_zero("total_orders"),
            "days_since_last_order": days_since("last_order_date", as_of),
        }
    )


def customer_activity(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date = STANDARD.as_of,
    through: date | None = None,
    keep_non_buyers: bool = False,
) -> DataFrame:
    """Enrich customers with their order totals and days since last order at `as_of`.

    Orders after `as_of` are included and make the day count negative, unless `through` excludes
    them. c_custkey must be unique in `customers`.
    """
    return activity_from_totals(
        customers, order_totals(orders, through), as_of, keep_non_buyers
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no matching orders. Undated orders count as matches."""
    return join_customers(customers, orders.select("o_custkey").distinct(), "left_anti")


def lapsed_customers(
    activity: DataFrame, policy: ChurnPolicy = STANDARD, nulls_first: bool = True
) -> DataFrame:
    """Return the top customers by revenue whose last order date is null or before the cutoff.

    `activity` must include non-buyers. Their revenue is null, so `nulls_first` controls whether
    they rank first.
    """
    lapsed = activity.filter(is_lapsed(col("last_order_date"), policy))
    return _top_by_revenue(lapsed, policy.top_n, nulls_first)


def silent_customers(
    activity: DataFrame, policy: ChurnPolicy = STANDARD, nulls_first: bool = True
) -> DataFrame:
    """Return the top past buyers by revenue whose inactivity exceeds the policy threshold."""
    churned = activity.filter(is_churned(col("days_since_last_order"), policy))
    return _top_by_revenue(churned, policy.top_n, nulls_first)


def _top_by_revenue(activity: DataFrame, top_n: int, nulls_first: bool) -> DataFrame:
    """Rank the top N rows by revenue.

    Each task computes a local top N, so only the final rows are numbered in a single partition.
    """
    descending = desc_nulls_first if nulls_first else desc_nulls_last
    sort_cols = [descending("total_revenue"), asc("c_custkey")]
    top_rows = activity.orderBy(*sort_cols).limit(top_n)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("seq"), "*"
    )


def inactivity_overlap(
    activity: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Aggregate customer count and revenue by segment and both inactivity flags.

    `activity` must include non-buyers: the cutoff date rule flags them, while the days-inactive
    rule does not.
    """
    is_silent = coalesce(is_churned(col("days_since_last_order"), policy), lit(False))
    return activity.groupBy(
        "c_mktsegment",
        (col("total_orders") > 0).alias("has_orders"),
        is_lapsed(col("last_order_date"), policy).alias("is_lapsed"),
        is_silent.alias("is_silent"),
    ).agg(count("*").alias("customers"), F.sum("total_revenue").alias("total_revenue"))


def orders_with_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join orders to customer attributes and add a customer_found flag."""
    keyed_customers = customers.withColumn("o_custkey", col("c_custkey"))
    customer_cols = [column for column in customers.columns if column != "c_custkey"]
    customer_found = col("c_custkey").isNotNull().alias("customer_found")
    joined = skew_aware_join(orders, keyed_customers, ["o_custkey"], "left")
    return joined.select(*orders.columns, customer_found, *customer_cols)
