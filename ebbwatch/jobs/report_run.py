"""Report jobs that turn customers and orders into tables, report files and outbox messages."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from ebbwatch.functions.calendars import local_time
from ebbwatch.jobs.together import run_concurrently
from ebbwatch.operators.activity import activity_from_totals
from ebbwatch.operators.alerts import explode_with_seq
from ebbwatch.operators.outbox import DEFAULT_SENDER, join_recipients, compose_messages
from ebbwatch.operators.reporting import report_facts, territory_title, with_report_text
from ebbwatch.operators.risk import customer_risk_tiers
from ebbwatch.operators.summaries import Model, with_summary
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.files import Folder
from ebbwatch.sources.partitions import replace_partitions
from ebbwatch.sources.report_files import read_reports, save_reports
from ebbwatch.sources.schemas import CUSTOMERS, subset_schema

BY_TERRITORY = ("c_nationkey",)


def run_stamp(run_time: datetime) -> str:
    """Format `run_time` as the minute-level partition value for a run's outputs."""
    return f"{run_time.date().isoformat()}_{run_time:%H-%M}"


@dataclass(frozen=True)
class ReportArchive:
    """An output folder partitioned by run_stamp. A rerun overwrites the partitions for its minute.

    Contains the summaries, segments, tiers, alerts and outbox tables, plus the text files under
    reports. `by` lists the customer columns that identify a report within a run.
    """

    spark: SparkSession
    folder: str
    by: Sequence[str] = ()

    def table(self, name: str) -> DataFrame:
        """Read the named table across all runs."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def saved_reports(self) -> DataFrame:
        """Read the report text files across all runs."""
        return read_reports(
            self.spark, f"{self.folder}/reports", subset_schema(CUSTOMERS, *self.by)
        )

    def store(self, name: str, rows: DataFrame, stamps: Sequence[str]) -> DataFrame:
        """Overwrite the given runs' partitions in the named table and return their stored rows."""
        table = replace_partitions(rows, f"{self.folder}/{name}", "run_stamp", stamps)
        return table.filter(col("run_stamp").isin(*stamps))

    def save_files(self, reports: DataFrame, stamps: Sequence[str]) -> None:
        """Overwrite the report text files for the given runs."""
        save_reports(reports, f"{self.folder}/reports", stamps, self.by)

    def publish(
        self,
        reports: DataFrame,
        stamps: Sequence[str],
        sender: str = DEFAULT_SENDER,
        recipients: DataFrame | None = None,
    ) -> DataFrame:
        """Write all outputs for the given runs and return the stored reports.

        The reports are written first and all other outputs are derived from that copy, so the
        orders are read once and files and messages contain the same text. Messages are written
        last so they never refer to a missing report. Without `recipients`, they go to the sender.
        """
        Folder(self.spark, self.folder).claim("-by-".join(["reports", *self.by]))
        reports = self.store("summaries", reports, stamps)
        keys = ["run_stamp", *self.by]
        run_concurrently(
            self.spark,
            lambda: self.store(
                "segments", reports.select(*keys, inline("segments")), stamps
            ),
            lambda: self.store(
                "tiers", explode_with_seq(reports, col("tiers"), keys), stamps
            ),
            lambda: self.store(
                "alerts", explode_with_seq(reports, col("alert_rows"), keys), stamps
            ),
            lambda: self.save_files(reports, stamps),
        )
        if recipients is None:
            addressed = reports.withColumn("recipient", lit(sender))
        else:
            addressed = join_recipients(reports, recipients, self.by)
        self.store("outbox", compose_messages(addressed, sender, self.by), stamps)
        return reports


def run_report(
    customers: DataFrame,
    totals: DataFrame | None,
    folder: str,
    run_time: datetime,
    policy: ChurnPolicy = STANDARD,
    sender: str = DEFAULT_SENDER,
    model: Model | None = None,
) -> ReportArchive:
    """Publish one report on all customers to the sender, or an all-clear if none churned.

    `totals` holds `order_totals`, either computed from the orders or materialized by a streaming
    job, in which case no orders are read. If it is None, `customers` must already include activity
    as of the policy date. Pass a `ModelService` to configure retries or concurrency.
    """
    if totals is not None:
        customers = activity_from_totals(customers, totals, policy.as_of)
    facts = report_facts(customer_risk_tiers(customers, policy), policy)
    report = with_report_text(with_summary(facts, model), local_time(run_time))
    archive = ReportArchive(customers.sparkSession, folder)
    archive.publish(report, [run_stamp(run_time)], sender)
    return archive


def build_territory_reports(
    activity: DataFrame,
    run_time: datetime,
    policy: ChurnPolicy = STANDARD,
    model: Model | None = None,
) -> DataFrame:
    """Build a report for each territory with churned customers, without writing it."""
    facts = report_facts(customer_risk_tiers(activity, policy), policy, BY_TERRITORY)
    return with_report_text(
        with_summary(facts, model), local_time(run_time), territory_title()
    )


def run_territory_reports(
    customers: DataFrame,
    totals: DataFrame,
    recipients: DataFrame,
    folder: str,
    run_time: datetime,
    policy: ChurnPolicy = STANDARD,
    sender: str = DEFAULT_SENDER,
    model: Model | None = None,
) -> ReportArchive:
    """Publish one report per territory, with a message to each of its `recipients`."""
    activity = activity_from_totals(customers, totals, policy.as_of)
    reports = build_territory_reports(activity, run_time, policy, model)
    archive = ReportArchive(customers.sparkSession, folder, BY_TERRITORY)
    archive.publish(reports, [run_stamp(run_time)], sender, recipients)
    return archive
