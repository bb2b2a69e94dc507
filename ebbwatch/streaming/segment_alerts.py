"""Incrementally update the segment summary and alert flags from an append-only order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ebbwatch.functions.calendars import days_since
from ebbwatch.functions.rules import is_churned
from ebbwatch.operators.activity import join_customers, order_totals
from ebbwatch.operators.alerts import with_alert_flags
from ebbwatch.operators.risk import (
    RECENCY_MEASURES,
    SEGMENT_COLUMNS,
    exposure_from_recency,
    recency_counts,
    sum_columns,
    with_segment_metrics,
)
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.keyed_table import LOOKUP_BUCKETS, KeyedTable
from ebbwatch.sources.scratch import Scratch
from ebbwatch.streaming.customer_lookup import CustomerLookupJob

_BUYERS_SCHEMA = "c_custkey bigint, c_mktsegment string, last_order_date date, total_revenue decimal(38,2)"
_RECENCY_SCHEMA = (
    "c_mktsegment string, last_order_date date, customers bigint, valued_customers bigint, "
    "revenue_at_risk decimal(38,2)"
)


class SegmentAlertStream(CustomerLookupJob):
    """Republishes `summary`, the segment summary with alert flags, after every batch.

    Churn is the absence of orders, so it cannot be tracked in streaming state. Instead, each batch
    applies its customers' changes to `recency`, a small aggregate of buyers by segment and last
    order date. That table is enough to score any as-of date or threshold. Each buyer is attributed
    to the segment it had in `customers` when its latest order arrived.
    """

    name = "alerts"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        policy: ChurnPolicy = STANDARD,
    ) -> None:
        super().__init__(spark, folder, customers.select("c_custkey", "c_mktsegment"))
        self.policy = policy
        self.buyers = KeyedTable(
            spark,
            f"{folder}/buyers",
            ["c_custkey"],
            _BUYERS_SCHEMA,
            buckets=LOOKUP_BUCKETS,
        )
        self.recency = KeyedTable(
            spark,
            f"{folder}/recency",
            ["c_mktsegment", "last_order_date"],
            _RECENCY_SCHEMA,
        )
        self.summary = KeyedTable(spark, f"{folder}/summary", ["c_mktsegment"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return order_totals(stream).select(
            "o_custkey", "last_order_date", "total_revenue"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark) as scratch:
            totals = scratch.materialize(batch)
            affected_keys = totals.select(col("o_custkey").alias("c_custkey"))
            buyers = scratch.materialize(
                join_customers(self.customers_for(affected_keys), totals)
            )
            self.buyers.upsert(buyers, version=version)

            old_counts = recency_counts(
                self.buyers.read(version - 1, matching=affected_keys)
            )
            new_counts = recency_counts(buyers)
            self.recency.replace(
                _apply_recency_delta(
                    self.recency.read(version - 1), old_counts, new_counts
                ),
                version,
            )
        self.publish()

    def catch_up(self, stream: DataFrame) -> None:
        """Process available data and publish with this job's policy, even if nothing is new."""
        previous_version = self.summary.version
        super().catch_up(stream)
        if self.summary.version == previous_version:
            self.publish()

    def publish(self) -> None:
        """Score the stored counts with this job's policy and overwrite the summary."""
        days_inactive = days_since("last_order_date", self.policy.as_of)
        churned = self.recency.read().filter(is_churned(days_inactive, self.policy))
        segments = with_segment_metrics(
            exposure_from_recency(churned, days_inactive, "c_mktsegment")
        )
        summary = with_alert_flags(
            segments.select("seq", *SEGMENT_COLUMNS), self.policy
        )
        self.summary.replace(summary)


def _apply_recency_delta(
    recency: DataFrame, old_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Return the `recency` aggregates with `old_counts` subtracted and `new_counts` added."""
    retractions = old_counts.withColumns(
        {name: -col(name) for name in RECENCY_MEASURES}
    )
    revenue_or_null = when(col("valued_customers") > 0, col("revenue_at_risk"))
    return (
        recency.unionByName(retractions)
        .unionByName(new_counts)
        .groupBy("c_mktsegment", "last_order_date")
        .agg(*sum_columns(*RECENCY_MEASURES))
        .filter(col("customers") > 0)
        .withColumn("revenue_at_risk", revenue_or_null)
    )
