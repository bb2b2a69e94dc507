"""Incrementally update churned customers' risk tiers from a stream of order corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.jobs.corrections import (
    LATEST_CHANGES_SCHEMA,
    CorrectionLog,
    StoredOrderLookup,
)
from ebbwatch.operators.activity import activity_from_totals, order_totals
from ebbwatch.operators.risk import customer_risk_tiers
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.scratch import Scratch
from ebbwatch.streaming.customer_lookup import CustomerLookupJob

_TIERS_SCHEMA = (
    "c_custkey bigint, total_revenue decimal(38,2), days_since_last_order bigint, "
    "churn_risk_tier string"
)


class CorrectedTierStream(CustomerLookupJob):
    """Maintains `tiers` over static customers and orders, rescoring only affected customers.

    `log` holds the latest change per order, including deletes, so stale changes that arrive out of
    order are ignored. A small batch reads only the order partitions it needs.
    """

    name = "tiers"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        orders: DataFrame,
        policy: ChurnPolicy = STANDARD,
    ) -> None:
        super().__init__(spark, folder, customers)
        self.policy = policy
        self.lookup = StoredOrderLookup(orders, folder)
        self.log = CorrectionLog(spark, f"{folder}/winners")
        self.tiers = KeyedTable(spark, f"{folder}/tiers", ["c_custkey"], _TIERS_SCHEMA)

    def fixed_settings(self) -> str:
        return repr(self.policy)

    def seed(self) -> None:
        self.lookup.store()
        if self.tiers.version is None:
            totals = order_totals(self.lookup.orders)
            self.tiers.replace(self._score(self.customers, totals), version=0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*LATEST_CHANGES_SCHEMA)

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark) as scratch:
            totals = scratch.materialize(
                self.log.apply(batch, self.lookup, version, scratch)
            )
            affected_keys = totals.select(col("o_custkey").alias("c_custkey"))
            self.tiers.upsert(
                self._score(self.customers_for(affected_keys), totals),
                affected_keys,
                version,
            )

    def _score(self, customers: DataFrame, totals: DataFrame) -> DataFrame:
        activity = activity_from_totals(customers, totals, self.policy.as_of)
        return customer_risk_tiers(activity, self.policy)
