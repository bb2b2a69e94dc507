"""Process a queue table of report requests. A scheduler only needs to append rows to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, struct, to_date

from ebbwatch.functions.calendars import RunTimes
from ebbwatch.functions.text import format_minute_stamp
from ebbwatch.jobs.report_run import ReportArchive, run_stamp
from ebbwatch.operators.outbox import DEFAULT_SENDER
from ebbwatch.operators.reporting import report_facts, with_report_text
from ebbwatch.operators.summaries import Model, with_summary
from ebbwatch.operators.timeline import snapshots
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.keyed_table import KeyedTable

_FINISHED_RUNS_SCHEMA = (
    "file_name string, run_id bigint, as_of date, churned_customers bigint, "
    "revenue_at_risk decimal(38,2), high_customers bigint"
)


def run_requested_reports(
    requests: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    folder: str,
    policy: ChurnPolicy = STANDARD,
    sender: str = DEFAULT_SENDER,
    model: Model | None = None,
    runs_per_pass: int = 64,
) -> DataFrame:
    """Run all pending requests and return the table of finished runs.

    Each run reports as of its request date, using the orders loaded by the request time. Requests
    in the same minute are deduplicated to the latest. A run is recorded only after all its outputs
    are written, so a restart retries unfinished runs and skips finished ones. A backlog is
    processed oldest first, in batches of `runs_per_pass` runs per scan of the orders.
    """
    if runs_per_pass < 1:
        raise ValueError("runs_per_pass must be at least 1")
    spark = requests.sparkSession
    archive = ReportArchive(spark, folder)
    finished = KeyedTable(
        spark, f"{folder}/finished_runs", ["file_name"], _FINISHED_RUNS_SCHEMA
    )
    latest_requests = (
        requests.groupBy(format_minute_stamp(col("requested_at")))
        .agg(F.max(struct("requested_at", "run_id")).alias("request"))
        .select("request.*")
    )
    while True:
        pending_runs = latest_requests.join(finished.read(), "run_id", "left_anti")
        runs = pending_runs.orderBy("requested_at").take(runs_per_pass)
        if runs:
            reports = _build_reports(runs, customers, orders, policy, model)
            stamps = [run_stamp(run.requested_at) for run in runs]
            finished.upsert(archive.publish(reports, stamps, sender))
        if len(runs) < runs_per_pass:
            return finished.read()


def _build_reports(
    runs: Sequence[Row],
    customers: DataFrame,
    orders: DataFrame,
    policy: ChurnPolicy,
    model: Model | None,
) -> DataFrame:
    calendar = RunTimes(tuple(run.requested_at for run in runs))
    period = col("period")
    effective_at = greatest("o_loaded_at", col("o_orderdate").cast("timestamp_ntz"))
    churned = snapshots(customers, orders, calendar, policy, counts_from=effective_at)
    periods = orders.sparkSession.range(len(runs)).select(
        col("id").cast("int").alias("period")
    )
    facts = report_facts(churned, policy, by=["period"], expected=periods)
    return (
        with_report_text(with_summary(facts, model), calendar.time_of(period))
        .withColumns(
            {
                "run_id": get(lit([run.run_id for run in runs]), period).cast("bigint"),
                "as_of": to_date("generated_at"),
            }
        )
        .drop("period")
    )
