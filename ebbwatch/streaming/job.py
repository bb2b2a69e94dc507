"""Base class for streaming jobs with an output folder, a checkpoint and idempotent batches."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.sources.files import Folder

# Orders can arrive arbitrarily late, so state never expires. Use RocksDB to keep it off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains keyed tables, stored with its checkpoint in a shared `folder`.

    Batch n writes version n + 1 of each table from version n. This makes batches idempotent: a
    batch replayed after a restart rewrites the same version and is not double-counted.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, with Spark-managed state."""
        return stream

    def fixed_settings(self) -> str:
        """Return the settings the stored tables depend on, which must not change between runs."""
        return ""

    def seed(self) -> None:
        """Write version 0 of any tables that need initial data, unless it already exists."""

    def expect_many_batches(self) -> None:
        """Run one-time setup that reduces the per-batch cost of a long-running query."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Write `version` of the job's tables from one prepared batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or else availableNow."""
        settings_hash = hashlib.sha256(self.fixed_settings().encode()).hexdigest()[:16]
        Folder(self.spark, self.folder).claim(f"{self.name}-{settings_hash}")
        self.seed()
        if every:
            self.expect_many_batches()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(lambda batch, batch_id: self.apply(batch, batch_id + 1))
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _temporary_conf_defaults(self.spark, _STATE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset session config keys.

    A query copies the session config at startup, so the defaults can be unset once it has started.
    """
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
