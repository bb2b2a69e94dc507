"""Change data capture (CDC) feeds with at-least-once, out-of-order delivery."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from ebbwatch.functions.joins import filter_by_keys, skew_aware_join
from ebbwatch.functions.numeric import money_sum
from ebbwatch.operators.activity import attributed_orders
from ebbwatch.sources.schemas import CUSTOMER_CHANGES, ORDER_CHANGES, Schema

DELETE = "D"


@dataclass(frozen=True)
class ChangeFeed:
    """A change feed's schema, record key, sequence columns and value columns."""

    schema: Schema
    key: str
    sequence: tuple[str, ...]
    values: tuple[str, ...]


ORDER_FEED = ChangeFeed(
    ORDER_CHANGES,
    key="o_orderkey",
    sequence=("change_id",),
    values=("o_custkey", "o_totalprice", "o_orderdate"),
)
CUSTOMER_FEED = ChangeFeed(
    CUSTOMER_CHANGES,
    key="c_custkey",
    sequence=("changed_at", "change_id"),
    values=("c_name", "c_nationkey", "c_mktsegment"),
)


def latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change per key. Partial aggregation deduplicates before the shuffle."""
    latest = F.max(struct(*feed.sequence, "op", *feed.values))
    return (
        changes.groupBy(feed.key)
        .agg(latest.alias("change"))
        .select(feed.key, "change.*")
    )


def corrected_totals_for_customers(
    customer_orders: DataFrame, deduped_changes: DataFrame, customer_keys: DataFrame
) -> DataFrame:
    """Return corrected totals for `customer_keys`, given only those customers' original orders."""
    upserts = filter_by_keys(_surviving(deduped_changes), customer_keys, "o_custkey")
    return _corrected_totals(customer_orders, deduped_changes, upserts, customer_keys)


def corrected_totals_for_affected(
    orders: DataFrame, deduped_changes: DataFrame, customer_keys: DataFrame
) -> DataFrame:
    """Return corrected totals for `customer_keys` and all customers affected by the changes.

    A single join on the orders both identifies the affected customers and applies the changes.
    """
    return _corrected_totals(
        orders, deduped_changes, _surviving(deduped_changes), customer_keys
    )


def corrected_totals_for_all(
    orders: DataFrame, deduped_changes: DataFrame
) -> DataFrame:
    """Return corrected totals for all customers, without first scanning orders for their keys."""
    return _corrected_totals(orders, deduped_changes, _surviving(deduped_changes), None)


def _corrected_totals(
    orders: DataFrame,
    deduped_changes: DataFrame,
    upserts: DataFrame,
    customer_keys: DataFrame | None,
) -> DataFrame:
    """Compute `order_totals`, dropping orders superseded by `deduped_changes` and adding `upserts`.

    Totals are fully recomputed because a cancelled latest order cannot be subtracted from a stored
    maximum. `refreshed` flags customers that lost or gained an order. Customers with no remaining
    orders have `total_orders` of 0.
    """
    changed_keys = deduped_changes.select(ORDER_FEED.key, lit(True).alias("refreshed"))
    flagged_orders = skew_aware_join(
        attributed_orders(orders), changed_keys, [ORDER_FEED.key], "left"
    )
    true_lit = lit(True)
    combined = (
        flagged_orders.select(
            *ORDER_FEED.values, "refreshed", col("refreshed").isNull().alias("counts")
        )
        .unionByName(
            attributed_orders(upserts).withColumns(
                {"refreshed": true_lit, "counts": true_lit}
            )
        )
        .withColumn("is_named", lit(customer_keys is None))
    )
    if customer_keys is not None:
        combined = combined.unionByName(
            customer_keys.withColumn("is_named", true_lit), allowMissingColumns=True
        )
    price, order_date = (
        when(col("counts"), col(c)) for c in ("o_totalprice", "o_orderdate")
    )
    return (
        combined.groupBy("o_custkey")
        .agg(
            count_if("counts").alias("total_orders"),
            money_sum(price).alias("total_revenue"),
            F.max(order_date).alias("last_order_date"),
            F.min(order_date).alias("first_order_date"),
            (count("refreshed") > 0).alias("refreshed"),
            bool_or("is_named").alias("is_named"),
        )
        .filter(col("refreshed") | col("is_named"))
        .drop("is_named")
    )


def _surviving(deduped_changes: DataFrame) -> DataFrame:
    return deduped_changes.filter(col("op") != DELETE).select(*ORDER_FEED.values)
