"""Streaming jobs that process all currently available input files and return their sink tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.sources.warehouse import Warehouse
from ebbwatch.streaming.activity import ActivityStream
from ebbwatch.streaming.buying_periods import BuyingPeriodStream
from ebbwatch.streaming.corrected_tiers import CorrectedTierStream
from ebbwatch.streaming.segment_alerts import SegmentAlertStream
from ebbwatch.streaming.weekly_orders import WeeklyOrderStream


def incremental_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update per-customer order totals from the order stream."""
    job = ActivityStream(spark, create_scratch_folder(spark, "activity-stream"))
    job.catch_up(Warehouse(spark, folder).stream("dw_orders"))
    return job.totals.read()


def stream_segment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Update the published segment summary and its alert flags from the order stream."""
    warehouse = Warehouse(spark, folder)
    job = SegmentAlertStream(
        spark, create_scratch_folder(spark, "alert-stream"), warehouse.customers()
    )
    job.catch_up(warehouse.stream("dw_orders"))
    return job.summary.read().drop("seq", "avg_customer_value")


def stream_weekly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by report week and segment, deduplicating redelivered orders."""
    warehouse = Warehouse(spark, folder)
    job = WeeklyOrderStream(
        spark, create_scratch_folder(spark, "weekly-stream"), warehouse.customers()
    )
    job.catch_up(warehouse.stream("dw_orders"))
    return job.weeks.read()


def stream_churn_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the order stream into customer buying periods with churn and win-back events."""
    job = BuyingPeriodStream(spark, create_scratch_folder(spark, "period-stream"))
    job.catch_up(Warehouse(spark, folder).stream("dw_orders"))
    return job.periods.read()


def stream_corrected_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored churned customers and their tiers from the order change stream."""
    warehouse = Warehouse(spark, folder)
    output_path = create_scratch_folder(spark, "tier-stream")
    job = CorrectedTierStream(
        spark, output_path, warehouse.customers(), warehouse.orders()
    )
    job.catch_up(warehouse.stream("order_changes"))
    return job.tiers.read()
