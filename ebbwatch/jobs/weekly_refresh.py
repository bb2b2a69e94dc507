"""Weekly incremental job: ingest new warehouse data, then report from the stored tables."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ebbwatch.functions.calendars import local_time
from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.functions.rules import risk_state
from ebbwatch.jobs.intake import split_order_lines
from ebbwatch.jobs.merges import ActivityTable, MergedTable
from ebbwatch.jobs.report_run import run_report
from ebbwatch.jobs.together import run_concurrently
from ebbwatch.operators.activity import activity_from_totals
from ebbwatch.operators.changes import CUSTOMER_FEED
from ebbwatch.operators.outbox import DEFAULT_SENDER
from ebbwatch.operators.risk import sum_columns
from ebbwatch.operators.summaries import Model
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.configured import Sources
from ebbwatch.sources.files import Folder
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.partitions import replace_partitions
from ebbwatch.sources.schemas import ORDER_CORE_COLUMNS
from ebbwatch.sources.scratch import Scratch

# The only customer columns needed for the risk state aggregates and the report.
_SCORED_COLUMNS = (
    "c_mktsegment",
    "total_orders",
    "total_revenue",
    "days_since_last_order",
)


@dataclass(frozen=True)
class Deliveries:
    """The current input tables, which may include rows already ingested by earlier runs."""

    customers: DataFrame
    orders: DataFrame
    branch_lines: DataFrame
    order_changes: DataFrame
    customer_changes: DataFrame

    @classmethod
    def from_sources(cls, spark: SparkSession, sources: Sources) -> "Deliveries":
        tables = sources.customers(spark, "c_nationkey"), sources.orders(
            spark, "o_loaded_at"
        )
        feeds = ("order_export", "order_changes", "customer_changes")
        return cls(*tables, *(sources.load(spark, name) for name in feeds))


class WeeklyRefresh:
    """Maintain the order, customer and activity tables and each run's results in one folder.

    Run n writes its new orders to the partition `orders/run=n` and derives version n of each table
    from version n - 1. It commits by writing its entry in `runs` last. An uncommitted run can be
    retried with the same or a later run time, which overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.customers = MergedTable(spark, f"{folder}/customers", CUSTOMER_FEED)
        self.activity = ActivityTable(spark, f"{folder}/activity")
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["file_name", "line_id"]
        )
        self.runs = KeyedTable(
            spark, f"{folder}/runs", ["run"], "run int, run_time timestamp_ntz"
        )
        self._files = KeyedTable(
            spark,
            f"{folder}/branch_files",
            ["file_name"],
            "file_name string, last_line bigint",
        )

    def run(
        self,
        inputs: Deliveries,
        run_time: datetime,
        policy: ChurnPolicy = STANDARD,
        sender: str = DEFAULT_SENDER,
        model: Model | None = None,
    ) -> bool:
        """Ingest everything loaded or changed by `run_time` and report as of that date.

        Only the first run reads the source customer table; later runs just apply its change feed.
        Skips the run and returns False if a run for the same or a later date has already finished.
        """
        Folder(self.spark, self.folder).claim("weekly-refresh")
        last_run, last_run_time = (
            self.runs.read().agg(F.max("run"), F.max("run_time")).first()
        )
        if last_run_time is not None and run_time.date() <= last_run_time.date():
            return False
        run = (last_run or 0) + 1
        cutoff = local_time(run_time)
        is_due = col("changed_at") <= cutoff

        def update_activity() -> None:
            loaded = inputs.orders.filter(col("o_loaded_at") <= cutoff)
            if last_run_time is not None:
                loaded = loaded.filter(col("o_loaded_at") > local_time(last_run_time))
            orders = self._add_orders(loaded, inputs.branch_lines, run)
            changes = inputs.order_changes.filter(is_due)
            if last_run_time is None:
                self.activity.rebuild(orders, changes, run)
            else:
                self.activity.refresh(
                    orders, changes, orders.filter(col("run") == run), run
                )

        def update_customers() -> None:
            self.customers.start_from(inputs.customers)
            self.customers.merge(inputs.customer_changes.filter(is_due), run)

        run_concurrently(self.spark, update_activity, update_customers)

        policy, archive_path = (
            replace(policy, as_of=run_time.date()),
            f"{self.folder}/report",
        )
        customers = self.customers.read_by_key()
        totals = self.activity.table.read_by_key()
        joined = activity_from_totals(
            customers, totals, policy.as_of, keep_non_buyers=True
        )
        with Scratch(self.spark) as scratch:
            activity = scratch.materialize(joined.select(*_SCORED_COLUMNS))
            states = _aggregate_by_risk_state(activity, policy).withColumn(
                "run", lit(run)
            )
            run_concurrently(
                self.spark,
                lambda: replace_partitions(states, self._states_path, "run", [run]),
                lambda: run_report(
                    activity, None, archive_path, run_time, policy, sender, model
                ),
            )
        self.runs.upsert(
            self.spark.range(1).select(lit(run), cutoff).toDF("run", "run_time")
        )
        return True

    def states(self) -> DataFrame:
        """Return customer, order and revenue totals by segment and risk state per finished run."""
        stored = self.spark.read.parquet(self._states_path)
        return stored.join(self.runs.read(), "run", "left_semi").drop("run")

    @property
    def _states_path(self) -> str:
        return f"{self.folder}/states"

    def _add_orders(self, loaded: DataFrame, lines: DataFrame, run: int) -> DataFrame:
        """Write the loaded orders and those parsed from new branch lines, and return all orders."""
        joined = skew_aware_join(
            lines, self._files.read(run - 1), ["file_name"], "left"
        )
        new_lines = joined.filter(
            coalesce(col("line_id") > col("last_line"), lit(True))
        )
        with Scratch(self.spark) as scratch:
            valid, invalid = split_order_lines(
                new_lines.select(*lines.columns), scratch
            )
            ingested = valid.select("file_name", "line_id").union(
                invalid.select("file_name", "line_id")
            )
            offsets = (
                ingested.union(self._files.read(run - 1))
                .groupBy("file_name")
                .agg(F.max("line_id"))
            )
            batch = loaded.select(*ORDER_CORE_COLUMNS).unionByName(
                valid.select(*ORDER_CORE_COLUMNS)
            )
            batch = batch.withColumn("run", lit(run))
            orders, *_ = run_concurrently(
                self.spark,
                lambda: replace_partitions(
                    batch, f"{self.folder}/orders", "run", [run]
                ),
                lambda: self.quarantine.upsert(invalid, version=run),
                lambda: self._files.replace(
                    offsets.toDF("file_name", "last_line"), run
                ),
            )
        return orders


def _aggregate_by_risk_state(activity: DataFrame, policy: ChurnPolicy) -> DataFrame:
    state = risk_state(col("days_since_last_order"), col("total_revenue"), policy)
    groups = activity.groupBy(
        lit(policy.as_of).alias("as_of"), "c_mktsegment", state.alias("risk_state")
    )
    return groups.agg(
        count("*").alias("customers"), *sum_columns("total_orders", "total_revenue")
    )
