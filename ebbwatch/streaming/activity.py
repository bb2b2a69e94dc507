"""Incrementally update per-customer order totals from an append-only order stream."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.activity import ORDER_TOTALS_SCHEMA, order_totals
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.streaming.job import StreamJob


class ActivityStream(StreamJob):
    """Maintains the `totals` table, which holds `order_totals` for every customer.

    The streaming aggregation has one state row per customer and no watermark, because revenue is a
    lifetime sum. Each batch upserts only the customers it updated.
    """

    name = "activity"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", ["o_custkey"], ORDER_TOTALS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return order_totals(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.totals.upsert(batch, version=version)
