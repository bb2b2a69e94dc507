"""Build email messages for completed reports. A separate mailer sends them from the outbox."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    encode,
    format_string,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from ebbwatch.functions.joins import null_safe_join_conditions
from ebbwatch.functions.numeric import coalesce_zero
from ebbwatch.functions.text import join_lines, format_long_date, normalize_text
from ebbwatch.operators.risk import aggregate_exposure, sum_columns

DEFAULT_SENDER = "reports@head-office.example"

# Recipients and their mail filters depend on the subject and these fixed body lines.
SUBJECT = "Churn Risk Report - %s"
ALERT_LABEL = "ANOMALY STATUS:"
SUMMARY_LABEL = "EXECUTIVE SUMMARY:"
CLOSING = "Full report attached."


def join_recipients(
    reports: DataFrame, recipients: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per report and distinct `recipient`, using a null-safe join on `by`."""
    addresses = _clean_recipients(recipients, by)
    matched = reports.join(addresses, null_safe_join_conditions(reports, addresses, by))
    return matched.select(reports["*"], "recipient")


def delivery_gaps(
    churned: DataFrame, recipients: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return groups that get no message, labelled with the reason: no_recipient or no_report."""
    combined = aggregate_exposure(churned, *by).unionByName(
        _clean_recipients(recipients, by), allowMissingColumns=True
    )
    gap_reason = when(col("recipients") == 0, "no_recipient").when(
        col("churned_customers") == 0, "no_report"
    )
    return (
        combined.groupBy(*by)
        .agg(
            coalesce_zero(F.sum("customers")).alias("churned_customers"),
            *sum_columns("revenue_at_risk"),
            count("recipient").alias("recipients"),
        )
        .withColumn("gap", gap_reason)
        .filter(col("gap").isNotNull())
    )


def compose_messages(
    recipient_reports: DataFrame, sender: str = DEFAULT_SENDER, by: Sequence[str] = ()
) -> DataFrame:
    """Build a message for each report row and its `recipient`, with the report file attached.

    message_id is an idempotency key derived only from the run timestamp (to the minute), report
    key and recipient, so the mailer can deduplicate messages across reruns.
    """
    body = join_lines(
        "Hello,",
        "",
        ALERT_LABEL,
        col("alerts"),
        "",
        SUMMARY_LABEL,
        col("summary"),
        "",
        CLOSING,
    )
    return recipient_reports.select(
        sha2(to_json(struct("run_stamp", *by, "recipient")), 256).alias("message_id"),
        *by,
        "recipient",
        lit(sender).alias("sender"),
        format_string(SUBJECT, format_long_date(col("generated_at"))).alias("subject"),
        "alerts",
        body.alias("body"),
        col("file_name").alias("attachment_name"),
        encode(concat("report", lit("\n")), "UTF-8").alias("attachment"),
        "run_stamp",
    )


def _clean_recipients(recipients: DataFrame, by: Sequence[str]) -> DataFrame:
    """Normalize and deduplicate the manually maintained list, dropping addresses without an @."""
    if not by:
        raise ValueError("a recipient list needs the columns that identify a report")
    normalized = recipients.select(*by, normalize_text("recipient").alias("recipient"))
    return normalized.filter(col("recipient").contains("@")).distinct()
