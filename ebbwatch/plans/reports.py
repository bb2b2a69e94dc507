"""Report outputs: text tables, prompts, summaries, report files and outbox messages."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, split_part

from ebbwatch.jobs.intake import take_in_replies
from ebbwatch.jobs.report_run import (
    BY_TERRITORY,
    ReportArchive,
    run_report,
    run_stamp,
    build_territory_reports,
)
from ebbwatch.jobs.requested_runs import run_requested_reports
from ebbwatch.operators import replies, reporting, summaries
from ebbwatch.operators.activity import order_totals
from ebbwatch.operators.outbox import join_recipients, compose_messages, delivery_gaps
from ebbwatch.plans.year_end import (
    RUN_TIME,
    read_buyer_activity,
    read_churned,
    read_tables,
)
from ebbwatch.policy import STANDARD
from ebbwatch.sources.configured import Sources
from ebbwatch.sources.scratch import create_scratch_folder, materialize
from ebbwatch.sources.warehouse import Warehouse


def risk_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report end to end and read back its totals, saved file and outbox message."""
    sources = Sources.in_folder(folder)
    customers = sources.customers(spark)
    totals = order_totals(sources.orders(spark))
    archive = run_report(
        customers, totals, create_scratch_folder(spark, "report-run"), RUN_TIME
    )
    summary_columns = ("churned_customers", "revenue_at_risk", "alerts", "summary")
    return (
        archive.saved_reports()
        .join(
            archive.table("summaries").select("run_stamp", *summary_columns),
            "run_stamp",
        )
        .join(
            archive.table("outbox").select("run_stamp", "subject", "body"), "run_stamp"
        )
        .select("file_name", "subject", *summary_columns, "report", "body")
    )


def scheduled_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run each requested report on orders loaded by its request time and return completed runs."""
    requests = Warehouse(spark, folder).table("run_requests")
    output_path = create_scratch_folder(spark, "requested-runs")
    return run_requested_reports(requests, *read_tables(spark, folder), output_path)


def display_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment and tier tables with currency and percentages formatted for display."""
    return reporting.display_tables(read_churned(spark, folder))


def text_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Render each territory's segment and tier tables as right-aligned fixed-width text."""
    return reporting.text_tables(_territory_facts(spark, folder), BY_TERRITORY)


def summary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build one LLM prompt per territory from its tables, alerts and totals."""
    return summaries.with_prompt(_territory_facts(spark, folder)).select(
        "c_nationkey", "churned_customers", "revenue_at_risk", "alerts", "prompt"
    )


def executive_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Generate and store an executive summary per territory from its metrics, without an LLM."""
    territory_summaries = summaries.with_computed_summary(
        _territory_facts(spark, folder)
    ).select(
        "c_nationkey",
        "churned_customers",
        "revenue_at_risk",
        "high_customers",
        "medium_customers",
        "low_customers",
        "top_segment",
        "summary",
    )
    return _archive_roundtrip("summaries", territory_summaries)


def model_written_summaries(
    spark: SparkSession, folder: str, model: summaries.Model
) -> DataFrame:
    """Store an LLM summary per territory, falling back to the computed one if `model` fails."""
    territory_summaries = summaries.with_model_summary(
        _territory_facts(spark, folder), model
    ).select(
        "c_nationkey",
        "churned_customers",
        "revenue_at_risk",
        "summary",
        *summaries.PROVENANCE_COLUMNS,
    )
    return _archive_roundtrip("summaries", territory_summaries)


def risk_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full text report for each territory: a banner and four sections."""
    reports = build_territory_reports(
        read_buyer_activity(spark, folder, *BY_TERRITORY), RUN_TIME
    )
    return reports.select("c_nationkey", "file_name", "findings", "report")


def report_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write one outbox message per territory report and recipient, with the report attached."""
    reports = build_territory_reports(
        read_buyer_activity(spark, folder, *BY_TERRITORY), RUN_TIME
    )
    recipients = Warehouse(spark, folder).table("report_recipients")
    reports_with_recipients = join_recipients(reports, recipients, BY_TERRITORY)
    return _archive_roundtrip(
        "outbox", compose_messages(reports_with_recipients, by=BY_TERRITORY)
    )


def report_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find territories with a report but no recipients, or recipients but no report."""
    recipients = Warehouse(spark, folder).table("report_recipients")
    return delivery_gaps(
        read_churned(spark, folder, *BY_TERRITORY), recipients, BY_TERRITORY
    )


def report_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back report files for a run, a same-minute rerun and the next week's run."""
    runs = (
        (RUN_TIME + timedelta(seconds=5), replace(STANDARD, silent_days=180)),
        (RUN_TIME + timedelta(seconds=40), STANDARD),
        (RUN_TIME + timedelta(weeks=1, seconds=10), STANDARD),
    )
    archive = ReportArchive(
        spark, create_scratch_folder(spark, "report-files"), BY_TERRITORY
    )
    activity = materialize(
        read_buyer_activity(spark, folder, *BY_TERRITORY).drop("c_name")
    )
    for run_time, policy in runs:
        archive.save_files(
            build_territory_reports(activity, run_time, policy), [run_stamp(run_time)]
        )

    findings_pattern = (
        rf"(?s)({reporting.SEGMENT_HEADING}\n.*?)\n\n{reporting.SUMMARY_HEADING}\n"
    )
    return archive.saved_reports().select(
        "run_stamp",
        "c_nationkey",
        split_part("report", lit("\n"), lit(3)).alias("generated_line"),
        regexp_extract("report", findings_pattern, 1).alias("findings"),
    )


def summary_reply_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw LLM responses and return each report's stored summary and length check status."""
    calls = Warehouse(spark, folder).table("summary_calls")
    return take_in_replies(calls, create_scratch_folder(spark, "reply-intake")).accepted


def summary_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the revenue and customer counts in LLM summaries against their input metrics."""
    return replies.fact_check(Warehouse(spark, folder).table("summary_calls"))


def _territory_facts(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.report_facts(
        read_churned(spark, folder, *BY_TERRITORY), by=BY_TERRITORY
    )


def _archive_roundtrip(name: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    stamp = run_stamp(RUN_TIME)
    archive = ReportArchive(spark, create_scratch_folder(spark, name), BY_TERRITORY)
    rows_with_run_stamp = rows.withColumn("run_stamp", lit(stamp))
    return archive.store(name, rows_with_run_stamp, [stamp]).drop("run_stamp")
