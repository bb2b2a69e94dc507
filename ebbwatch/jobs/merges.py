"""Merge change data capture (CDC) feeds into the order, customer and activity tables."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from ebbwatch.functions.joins import fits_broadcast
from ebbwatch.jobs.corrections import CorrectionLog, OrderLookup
from ebbwatch.operators.activity import ORDER_TOTALS_SCHEMA, order_totals
from ebbwatch.operators.changes import (
    DELETE,
    ChangeFeed,
    latest_changes,
    corrected_totals_for_all,
)
from ebbwatch.operators.segment_history import segment_history
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.schemas import subset_schema
from ebbwatch.sources.scratch import Scratch


class MergedTable:
    """A table that is updated incrementally by merging batches from a change feed.

    Each changed row stores the sequence of its last change, and deletes are kept as tombstones, so
    replayed or stale changes are ignored, even after a delete. A merge is atomic and writes only
    the changed keys. Reads need no shuffle because the table is compacted before the changed keys
    become too large to broadcast.
    """

    def __init__(self, spark: SparkSession, path: str, feed: ChangeFeed) -> None:
        self.feed = feed
        self.table = KeyedTable(spark, path, [feed.key], hot_keys=True)

    def start_from(self, rows: DataFrame) -> Self:
        """Write the initial snapshot, unless the table already exists."""
        if self.table.version is None:
            cdc_schema = subset_schema(self.feed.schema, *self.feed.sequence, "op")
            null_columns = {
                name: lit(None).cast(dtype) for name, dtype in cdc_schema.items()
            }
            self.table.replace(
                rows.withColumns({"origin": lit("unchanged"), **null_columns})
            )
        return self

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply the latest change for each key, preserving columns that are not in the feed.

        If `version` is given, that version is rewritten from the previous one.
        """
        key, sequence = self.feed.key, self.feed.sequence
        with Scratch(self.table.spark) as scratch:
            latest = scratch.materialize(latest_changes(changes, self.feed))
            stored = self.table.read(version and version - 1)
            preserved = [
                name
                for name in stored.columns
                if name not in (*latest.columns, "origin")
            ]
            # Keys with no changes yet may have duplicates; these are aggregated before any shuffle.
            existing = stored.groupBy(key).agg(
                struct(*(F.max(name).alias(name) for name in sequence)).alias(
                    "applied"
                ),
                bool_or(col("origin") != "inserted").alias("was_on_file"),
                (F.max(struct(*preserved)) if preserved else lit(None)).alias("kept"),
            )
            if fits_broadcast(latest.select(key)):
                # Catalyst only pushes a broadcast semi-join below the aggregate; others don't help.
                existing = existing.join(latest.select(key), key, "left_semi")
            is_newer = col("applied").isNull() | (struct(*sequence) > col("applied"))
            self.table.upsert(
                latest.join(existing, key, "left")
                .filter(is_newer)
                .withColumn(
                    "origin", when(col("was_on_file"), "updated").otherwise("inserted")
                )
                .withColumns({name: col("kept")[name] for name in preserved}),
                version=version,
            )

    def read(self) -> DataFrame:
        """Return the non-deleted rows. Their `origin` is 'unchanged', 'updated' or 'inserted'."""
        return self._surviving(self.table.read())

    def read_by_key(self) -> DataFrame:
        """Return the same rows as `read`, for use in a shuffle join on a non-skewed key."""
        return self._surviving(self.table.read_by_key())

    def _surviving(self, stored: DataFrame) -> DataFrame:
        return stored.filter(~col("op").eqNullSafe(DELETE)).drop(
            "op", *self.feed.sequence
        )


class ActivityTable:
    """Materialized `order_totals`, refreshed incrementally per customer as corrections arrive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{ORDER_TOTALS_SCHEMA}, refreshed boolean"
        self.table = KeyedTable(spark, path, ["o_custkey"], schema)
        self._log = CorrectionLog(spark, f"{path}/corrections")

    def start_from(self, orders: DataFrame) -> Self:
        """Write the initial totals from the uncorrected orders, unless the table already exists."""
        if self.table.version is None:
            self.table.replace(order_totals(orders).withColumn("refreshed", lit(False)))
        return self

    def rebuild(self, orders: DataFrame, changes: DataFrame, version: int) -> None:
        """Log the `changes` and write `version` with the corrected totals for all customers."""
        with Scratch(self.table.spark) as scratch:
            self._log.record(changes, version, scratch)
        totals = corrected_totals_for_all(orders, self._log.table.read(version))
        self.table.replace(totals.filter(col("total_orders") > 0), version)

    def refresh(
        self,
        orders: DataFrame,
        changes: DataFrame,
        new_orders: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Recompute totals for the customers a batch affects, and delete those with no orders left.

        `orders` holds all uncorrected orders, and `new_orders` the subset added since the last
        refresh. Earlier batches are logged, so `changes` may include or omit them. The totals are
        written last, so an interrupted refresh is rerun from the start.
        """
        version = (self.table.version or 0) + 1 if version is None else version
        with Scratch(self.table.spark) as scratch:
            totals = self._log.apply(
                changes, OrderLookup(orders), version, scratch, new_orders
            )
            self.table.upsert(totals, col("total_orders") == 0, version)

    def read(self) -> DataFrame:
        """Return the stored totals. `refreshed` flags the customers affected by corrections."""
        return self.table.read()


def store_segment_history(
    customers: DataFrame, changes: DataFrame, path: str
) -> DataFrame:
    """Rebuild the `segment_history` table from all changes to date and return it."""
    table = KeyedTable(customers.sparkSession, path, ["c_custkey"])
    table.replace(segment_history(customers, changes))
    return table.read()
