"""Input data maintenance: ingestion, data quality audits, reconciliation and CDC merges."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.jobs.intake import load_order_export, store_cleaned_orders
from ebbwatch.jobs.merges import ActivityTable, MergedTable, store_segment_history
from ebbwatch.jobs.weekly_refresh import Deliveries, WeeklyRefresh
from ebbwatch.operators import quality, segment_history
from ebbwatch.operators.activity import orders_with_customers
from ebbwatch.operators.changes import CUSTOMER_FEED, ORDER_FEED
from ebbwatch.plans.year_end import external_sources, read_churned, read_tables
from ebbwatch.sources.configured import Sources
from ebbwatch.sources.order_files import is_header
from ebbwatch.sources.schemas import ORDER_CORE_COLUMNS
from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.sources.warehouse import Warehouse

WEEKLY_RUNS = [datetime(1999, 2, 15, 8) + timedelta(weeks=week) for week in range(7)]
BRANCH_FILES_ARRIVE = datetime(1999, 3, 1)


def source_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Conform external orders and customers to the expected schemas and join them."""
    sources = external_sources(folder)
    orders = sources.orders(spark).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"
    )
    return orders_with_customers(sources.customers(spark), orders)


def order_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load branch order files and return each line as a parsed order, quarantined row or header."""
    lines = Warehouse(spark, folder).table("order_export")
    orders, quarantine = load_order_export(
        lines, create_scratch_folder(spark, "order-export")
    )
    headers = lines.filter(is_header()).select("line_id", lit("header").alias("status"))
    not_loaded = headers.union(quarantine.select("line_id", "reason"))
    loaded = orders.select("line_id", lit("ok").alias("status"), *ORDER_CORE_COLUMNS)
    return loaded.unionByName(not_loaded, allowMissingColumns=True)


def input_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input data quality issues that silently distort a churn report."""
    territories = Warehouse(spark, folder).table("territories")
    return quality.audit_inputs(*read_tables(spark, folder, "c_nationkey"), territories)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all order rows and revenue as at risk (by tier), active or excluded (by reason)."""
    return quality.reconcile_revenue(*read_tables(spark, folder))


def repeated_order_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Store deduplicated orders and report the impact of duplicates on customer revenue and tier."""
    customers, orders = read_tables(spark, folder)
    deduplicated_orders = store_cleaned_orders(
        orders, create_scratch_folder(spark, "cleaned-orders")
    )
    return quality.deduplication_impact(customers, orders, deduplicated_orders)


def late_order_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers misclassified in the year-end report because of late-arriving orders."""
    return quality.late_order_restatement(*read_tables(spark, folder))


def order_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge CDC corrections and cancellations into the stored order table and return it."""
    warehouse = Warehouse(spark, folder)
    table = MergedTable(
        spark, create_scratch_folder(spark, "merged-orders"), ORDER_FEED
    )
    table.start_from(warehouse.orders().select(*ORDER_CORE_COLUMNS))
    table.merge(warehouse.table("order_changes"))
    return table.read()


def customer_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored customer table and return it."""
    warehouse = Warehouse(spark, folder)
    table = MergedTable(
        spark, create_scratch_folder(spark, "merged-customers"), CUSTOMER_FEED
    )
    columns = (CUSTOMER_FEED.key, *CUSTOMER_FEED.values, "c_acctbal")
    table.start_from(warehouse.table("dw_customers").select(*columns))
    table.merge(warehouse.table("customer_changes"))
    return table.read()


def activity_correction_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activity table after refreshing only customers affected by order corrections."""
    warehouse = Warehouse(spark, folder)
    table = ActivityTable(spark, create_scratch_folder(spark, "activity"))
    table.start_from(warehouse.orders())
    table.refresh(warehouse.orders(), warehouse.table("order_changes"))
    return table.read()


def customer_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each customer's segment history, one row per contiguous period (SCD Type 2)."""
    warehouse = Warehouse(spark, folder)
    changes = warehouse.table("customer_changes")
    path = create_scratch_folder(spark, "segment-history")
    return store_segment_history(warehouse.customers(), changes, path)


def segment_at_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue at risk by the customer table's segment and the segment at last order."""
    changes = Warehouse(spark, folder).table("customer_changes")
    return segment_history.segment_at_last_order(read_churned(spark, folder), changes)


def weekly_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run seven incremental weekly refreshes and return customers by segment and risk state."""
    all_inputs = Deliveries.from_sources(spark, Sources.in_folder(folder))
    without_branch_files = replace(
        all_inputs, branch_lines=all_inputs.branch_lines.filter(lit(False))
    )
    job = WeeklyRefresh(spark, create_scratch_folder(spark, "weekly-refresh"))
    for run_time in WEEKLY_RUNS:
        job.run(
            all_inputs if run_time >= BRANCH_FILES_ARRIVE else without_branch_files,
            run_time,
        )
    return job.states()
