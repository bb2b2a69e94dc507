"""Base class for streaming jobs that look up each batch's customers in a static table."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.joins import prefilter_by_keys
from ebbwatch.sources.keyed_table import LOOKUP_BUCKETS, KeyedTable
from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.streaming.job import StreamJob


class CustomerLookupJob(StreamJob):
    """A streaming job that looks up customers by key.

    A catch-up run has few batches, so it filters the source table directly. A long-running query
    first writes a copy partitioned by key, so small batches benefit from partition pruning.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        self.customers = customers
        self._partitioned: KeyedTable | None = None

    def expect_many_batches(self) -> None:
        path = create_scratch_folder(self.spark, "customers")
        lookup_table = KeyedTable(
            self.spark, path, ["c_custkey"], buckets=LOOKUP_BUCKETS
        )
        lookup_table.replace(self.customers)
        self._partitioned = lookup_table

    def customers_for(self, keys: DataFrame) -> DataFrame:
        """Return the customers whose `c_custkey` is in `keys`. The result may include others."""
        if self._partitioned is None:
            return prefilter_by_keys(self.customers, keys, "c_custkey")
        return self._partitioned.read(matching=keys)
