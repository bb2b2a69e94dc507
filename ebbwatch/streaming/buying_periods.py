"""Sessionize each customer's orders into buying periods separated by churn and win-back events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    unix_date,
    when,
)

from ebbwatch.functions.numeric import money_sum
from ebbwatch.functions.rules import churn_date, is_churned
from ebbwatch.operators.activity import attributed_orders
from ebbwatch.operators.risk import sum_columns
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.keyed_table import LOOKUP_BUCKETS, KeyedTable
from ebbwatch.sources.scratch import Scratch
from ebbwatch.streaming.job import StreamJob

_PERIODS_SCHEMA = (
    "o_custkey bigint, period_start date, period_end date, total_orders bigint, "
    "total_revenue decimal(38,2), churn_date date, is_win_back boolean"
)


class BuyingPeriodStream(StreamJob):
    """Maintains the `periods` table from orders dated on or before the policy's as-of date.

    A late order can extend a period or merge two, retracting a churn event. Session windows cannot
    retract rows, so the stored periods serve as the state: each batch merges its orders with the
    affected customers' existing periods and replaces only those customers' rows.
    """

    name = "periods"

    def __init__(
        self, spark: SparkSession, folder: str, policy: ChurnPolicy = STANDARD
    ) -> None:
        super().__init__(spark, folder)
        self.policy = policy
        self.periods = KeyedTable(
            spark,
            f"{folder}/periods",
            ["o_custkey"],
            _PERIODS_SCHEMA,
            buckets=LOOKUP_BUCKETS,
        )

    def fixed_settings(self) -> str:
        return f"{self.policy.as_of} {self.policy.silent_days}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return attributed_orders(stream, through=self.policy.as_of).select(
            "o_custkey", "o_orderdate", "o_totalprice"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Gaps within a date bucket are too short for churn, so pre-aggregate it into one interval.
        date_bucket = floor(unix_date("o_orderdate") / (self.policy.silent_days + 1))
        intervals = batch.groupBy("o_custkey", date_bucket.alias("stretch")).agg(
            F.min("o_orderdate").alias("period_start"),
            F.max("o_orderdate").alias("period_end"),
            count("*").alias("total_orders"),
            money_sum("o_totalprice").alias("total_revenue"),
        )
        with Scratch(self.spark) as scratch:
            if version > 1:
                intervals = scratch.materialize(intervals.drop("stretch"))
                existing_periods = self.periods.read(
                    version - 1, matching=intervals.select("o_custkey")
                )
                intervals = intervals.unionByName(
                    existing_periods.select(*intervals.columns)
                )
            self.periods.upsert(merge_periods(intervals, self.policy), version=version)


def merge_periods(intervals: DataFrame, policy: ChurnPolicy) -> DataFrame:
    """Merge each customer's possibly overlapping intervals unless a churn event separates them."""
    customer_window = Window.partitionBy("o_custkey").orderBy(
        "period_start", "period_end"
    )
    previous_max_end = F.max("period_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    period_churn_date = churn_date("period_end", policy)
    return (
        intervals.withColumn(
            "ends_churn", is_churned(datediff("period_start", previous_max_end), policy)
        )
        .withColumn("win_backs", count_if("ends_churn").over(cumulative_window))
        .groupBy("o_custkey", "win_backs")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            *sum_columns("total_orders", "total_revenue"),
        )
        .withColumns(
            {
                "churn_date": when(
                    period_churn_date <= lit(policy.as_of), period_churn_date
                ),
                "is_win_back": col("win_backs") > 0,
            }
        )
        .drop("win_backs")
    )
