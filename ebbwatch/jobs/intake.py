"""Ingestion jobs for raw inputs: order files, duplicate loads and model service replies."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ebbwatch.operators.quality import deduplicate_orders
from ebbwatch.operators.replies import latest_valid_summaries, validate_calls
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.order_files import FIELDS, parse_order_lines
from ebbwatch.sources.scratch import Scratch

_LINE_KEYS = ("file_name", "line_id")


class IngestionResult(NamedTuple):
    """The accepted and quarantined rows of an ingestion job."""

    accepted: DataFrame
    set_aside: DataFrame


def load_order_export(lines: DataFrame, folder: str) -> IngestionResult:
    """Upsert valid lines into `orders` as typed rows, and the rest into `quarantine` with a reason.

    Both tables are keyed by file and line, so reloading the same files is idempotent.
    """
    spark = lines.sparkSession
    orders = KeyedTable(spark, f"{folder}/orders", _LINE_KEYS)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", _LINE_KEYS)
    with Scratch(spark) as scratch:
        valid_rows, invalid_rows = split_order_lines(lines, scratch)
        orders.upsert(valid_rows)
        quarantine.upsert(invalid_rows)
    return IngestionResult(orders.read(), quarantine.read())


def split_order_lines(lines: DataFrame, scratch: Scratch) -> IngestionResult:
    """Parse the lines once and return typed valid rows and raw invalid lines with a `reason`."""
    status = col("status")
    is_invalid = ~status.isin("ok", "header")
    parsed = parse_order_lines(lines).withColumn(
        "raw_line", when(is_invalid, col("raw_line"))
    )
    parsed = scratch.materialize(parsed)
    return IngestionResult(
        parsed.filter(status == "ok").select(*_LINE_KEYS, *FIELDS),
        parsed.filter(is_invalid).select(
            *_LINE_KEYS, "raw_line", status.alias("reason")
        ),
    )


def take_in_replies(calls: DataFrame, folder: str) -> IngestionResult:
    """Upsert each report's summary into `summaries`, and raw invalid calls into `unusable`.

    `calls` must contain every attempt for the reports it covers, as their stored rows are replaced.
    """
    spark = calls.sparkSession
    summaries = KeyedTable(spark, f"{folder}/summaries", ["report_id"])
    unusable = KeyedTable(spark, f"{folder}/unusable", ["call_id"])
    is_unusable = col("fault").isNotNull()
    with Scratch(spark) as scratch:
        validated = validate_calls(calls).withColumn(
            "reply", when(is_unusable, col("reply"))
        )
        validated = scratch.materialize(validated)
        summaries.upsert(latest_valid_summaries(validated))
        unusable.upsert(validated.filter(is_unusable).select(*calls.columns, "fault"))
    return IngestionResult(summaries.read(), unusable.read())


def store_cleaned_orders(orders: DataFrame, path: str) -> DataFrame:
    """Deduplicate the orders by o_orderkey, overwrite the table at `path` and return it."""
    table = KeyedTable(orders.sparkSession, path, ["o_orderkey"])
    table.replace(deduplicate_orders(orders))
    return table.read()
