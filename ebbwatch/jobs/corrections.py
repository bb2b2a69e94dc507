"""Apply incremental batches of order corrections and recompute the affected customer totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit

from ebbwatch.functions.joins import fits_broadcast, filter_by_keys
from ebbwatch.operators.changes import (
    ORDER_FEED,
    latest_changes,
    corrected_totals_for_customers,
    corrected_totals_for_affected,
)
from ebbwatch.sources.keyed_table import LOOKUP_BUCKETS, KeyedTable
from ebbwatch.sources.schemas import (
    ORDER_CHANGES,
    ORDER_CORE_COLUMNS,
    ORDERS,
    to_ddl,
    subset_schema,
)
from ebbwatch.sources.scratch import Scratch

LATEST_CHANGES_SCHEMA = subset_schema(
    ORDER_CHANGES, ORDER_FEED.key, *ORDER_FEED.sequence, "op", *ORDER_FEED.values
)


class OrderLookup:
    """Looks up orders by order key or customer key by filtering the source table directly."""

    def __init__(self, orders: DataFrame) -> None:
        self.orders = orders.select(*ORDER_CORE_COLUMNS)

    def owners_of(self, order_keys: DataFrame) -> DataFrame:
        return filter_by_keys(self.orders, order_keys, "o_orderkey").select("o_custkey")

    def orders_of(self, customer_keys: DataFrame) -> DataFrame:
        return filter_by_keys(self.orders, customer_keys, "o_custkey")


class StoredOrderLookup(OrderLookup):
    """Looks up orders in two narrow lookup tables, partitioned by order key and by customer key.

    Building the tables costs two shuffles, once. Small lookups then read a fraction of their files.
    """

    def __init__(self, orders: DataFrame, base_path: str) -> None:
        super().__init__(orders)

        def make_lookup_table(name: str, *columns: str) -> KeyedTable:
            path = f"{base_path}/{name}"
            key = columns[:1]
            schema = to_ddl(subset_schema(ORDERS, *columns))
            return KeyedTable(
                orders.sparkSession, path, key, schema, buckets=LOOKUP_BUCKETS
            )

        self.by_order = make_lookup_table("owners", "o_orderkey", "o_custkey")
        self.by_customer = make_lookup_table(
            "orders", "o_custkey", "o_orderkey", "o_totalprice", "o_orderdate"
        )

    def store(self) -> None:
        """Write any lookup tables that do not exist yet."""
        for table in (self.by_order, self.by_customer):
            if table.version is None:
                table.replace(self.orders.dropna(subset="o_custkey"))

    def owners_of(self, order_keys: DataFrame) -> DataFrame:
        return self.by_order.read(matching=order_keys).select("o_custkey")

    def orders_of(self, customer_keys: DataFrame) -> DataFrame:
        return self.by_customer.read(matching=customer_keys)


class CorrectionLog:
    """Stores the latest change for each corrected order, including deletes.

    The source orders are never rewritten. The log is used to discard redelivered or stale changes
    and to track which customer an earlier change assigned the order to.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            [ORDER_FEED.key],
            to_ddl(LATEST_CHANGES_SCHEMA),
            buckets=LOOKUP_BUCKETS,
        )

    def apply(
        self,
        changes: DataFrame,
        lookup: OrderLookup,
        version: int,
        scratch: Scratch,
        extra_customers: DataFrame | None = None,
    ) -> DataFrame:
        """Write `version` of the log and return the corrected totals for all affected customers.

        Totals for `extra_customers` are also recomputed. If few customers are affected, only their
        orders are looked up and joined to the log. Otherwise a single join covers all orders. The
        result is not materialized and is readable only until `scratch` is cleaned up.
        """
        new_changes = self.record(changes, version, scratch)
        affected_customers = new_changes.select(
            explode(array("o_custkey", "earlier_owner")).alias("o_custkey")
        )
        if extra_customers is not None:
            affected_customers = affected_customers.union(
                extra_customers.select("o_custkey")
            )
        affected_customers = affected_customers.dropna()
        if not fits_broadcast(new_changes):
            return corrected_totals_for_affected(
                lookup.orders, self.table.read_by_key(version), affected_customers
            )

        # With many extra customers, skip the lookup: the join over all orders finds the owners too.
        if extra_customers is not None:
            affected_customers = scratch.materialize(affected_customers.distinct())
        if extra_customers is None or fits_broadcast(affected_customers):
            owners = lookup.owners_of(new_changes.select(ORDER_FEED.key)).dropna()
            affected_customers = scratch.materialize(
                affected_customers.union(owners).distinct()
            )

        logged_changes = self.table.read(version)
        if not fits_broadcast(affected_customers):
            return corrected_totals_for_affected(
                lookup.orders, logged_changes, affected_customers
            )
        customer_orders = scratch.materialize(lookup.orders_of(affected_customers))
        if fits_broadcast(customer_orders) and not fits_broadcast(logged_changes):
            # Prune a large log to changes that touch these customers' orders or assign one to them.
            changes_by_order = self.table.read(
                version, matching=customer_orders.select(ORDER_FEED.key)
            )
            changes_by_customer = filter_by_keys(
                logged_changes, affected_customers, "o_custkey"
            )
            logged_changes = scratch.materialize(
                changes_by_order.unionByName(changes_by_customer).distinct()
            )
        return corrected_totals_for_customers(
            customer_orders, logged_changes, affected_customers
        )

    def record(self, changes: DataFrame, version: int, scratch: Scratch) -> DataFrame:
        """Upsert changes newer than the log and return them with the logged `earlier_owner`."""
        key = ORDER_FEED.key
        incoming_changes = scratch.materialize(latest_changes(changes, ORDER_FEED))
        if fits_broadcast(incoming_changes.select(key)):
            logged_changes = self.table.read(
                version - 1, matching=incoming_changes.select(key)
            )
        else:
            logged_changes = self.table.read_by_key(version - 1)
        previous_changes = logged_changes.select(
            key,
            col("change_id").alias("earlier_id"),
            col("o_custkey").alias("earlier_owner"),
        )
        is_newer = coalesce(col("change_id") > col("earlier_id"), lit(True))
        new_changes = scratch.materialize(
            incoming_changes.join(previous_changes, key, "left").filter(is_newer)
        )
        self.table.upsert(new_changes, version=version)
        return new_changes
