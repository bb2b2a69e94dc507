"""Aggregate orders and revenue by report week and segment from an at-least-once order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, current_timestamp, lit

from ebbwatch.functions.calendars import week_end
from ebbwatch.operators.activity import join_customers
from ebbwatch.operators.risk import sum_columns
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.schemas import ORDER_CORE_COLUMNS
from ebbwatch.sources.scratch import Scratch
from ebbwatch.streaming.customer_lookup import CustomerLookupJob

_WEEKS_SCHEMA = (
    "week_end date, c_mktsegment string, order_count bigint, revenue decimal(38,2)"
)


class WeeklyOrderStream(CustomerLookupJob):
    """Maintains `weeks`, assigning late orders by order date and ignoring redelivered ones.

    Deduplicates with an aggregation rather than dropDuplicates, because map-side partial
    aggregation collapses large numbers of duplicates before the shuffle.
    """

    name = "weeks"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder, customers.select("c_custkey", "c_mktsegment"))
        self.weeks = KeyedTable(
            spark, f"{folder}/weeks", ["week_end", "c_mktsegment"], _WEEKS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        return (
            stream.dropna(subset=["o_custkey", "o_orderdate"])
            .withColumn("batch_time", current_timestamp())
            .groupBy(*ORDER_CORE_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        customer_totals = (
            batch.filter("is_new")
            .groupBy("o_custkey", week_end("o_orderdate").alias("week_end"))
            .agg(
                count("*").alias("order_count"), F.sum("o_totalprice").alias("revenue")
            )
        )
        with Scratch(self.spark) as scratch:
            customer_totals = scratch.materialize(customer_totals)
            buyers = self.customers_for(
                customer_totals.select(col("o_custkey").alias("c_custkey"))
            )
            self._add(join_customers(buyers, customer_totals), version)

    def _add(self, increments: DataFrame, version: int) -> None:
        updated_totals = (
            increments.withColumn("is_added", lit(True))
            .unionByName(self.weeks.read(version - 1), allowMissingColumns=True)
            .groupBy(*self.weeks.keys)
            .agg(
                *sum_columns("order_count", "revenue"),
                bool_or("is_added").alias("is_changed"),
            )
            .filter("is_changed")
        )
        self.weeks.upsert(updated_totals, version=version)
