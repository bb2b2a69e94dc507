"""Customer-level plans for activity, churn and outreach."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.jobs.customer_lists import store_customer_lists
from ebbwatch.operators import activity, linkage, outreach
from ebbwatch.plans.year_end import (
    external_sources,
    read_buyer_activity,
    read_churned,
    read_customer_activity,
    read_tables,
)
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.configured import Sources
from ebbwatch.sources.scratch import create_scratch_folder
from ebbwatch.sources.warehouse import Warehouse


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-customer order count, lifetime revenue, first and last order and days inactive."""
    return read_customer_activity(spark, folder)


def never_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with no orders."""
    return activity.customers_without_orders(*read_tables(spark, folder))


def lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 by revenue with no order since the cutoff, for both null orderings."""
    return _union_null_orderings(
        activity.lapsed_customers, read_customer_activity(spark, folder)
    ).select(
        "nulls_first",
        "seq",
        "c_custkey",
        "c_name",
        "c_mktsegment",
        "last_order_date",
        "total_orders",
        "total_revenue",
    )


def silent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 buyers by revenue inactive for over 300 days, for both null orderings."""
    return _union_null_orderings(
        activity.silent_customers, read_buyer_activity(spark, folder)
    )


def customer_list_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return lapsed and silent lists for two runs differing in source, dates and size."""
    path = create_scratch_folder(spark, "customer-lists")
    top_20 = ChurnPolicy(
        as_of=date(2001, 8, 1), lapse_cutoff=date(2001, 2, 1), top_n=20
    )
    top_100 = ChurnPolicy(
        as_of=date(1999, 3, 31), lapse_cutoff=date(1998, 10, 1), top_n=100
    )
    store_customer_lists(
        spark, external_sources(folder), path, top_20, nulls_first=True
    )
    return store_customer_lists(
        spark, Sources.in_folder(folder), path, top_100, nulls_first=False
    )


def customer_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all churned customers with their risk tier: HIGH, MEDIUM or LOW."""
    return read_churned(spark, folder)


def inactivity_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between the cutoff-date and days-since-last-order inactivity rules."""
    return activity.inactivity_overlap(read_customer_activity(spark, folder))


def outreach_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Build a call list of the 20 highest-priority HIGH and MEDIUM customers per territory."""
    churned = read_churned(spark, folder, "c_nationkey", "c_phone")
    return outreach.call_lists(churned, by="c_nationkey").select(
        "c_nationkey",
        "seq",
        "c_custkey",
        "c_name",
        "c_phone",
        "c_mktsegment",
        "churn_risk_tier",
        "total_revenue",
        "days_since_last_order",
    )


def outreach_holdout_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a deterministic 10% outreach control group, stratified by segment and tier."""
    return outreach.holdout_sample(read_churned(spark, folder))


def weekly_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyers who churned, changed tier or reactivated in the last seven days."""
    week_ago = STANDARD.as_of - timedelta(weeks=1)
    return outreach.state_changes(*read_tables(spark, folder), since=week_ago)


def overdue_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return active customers well past their median order interval or due to churn in January."""
    return outreach.overdue_customers(*read_tables(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer 1 to 5 on recency, frequency and monetary value, relative to all buyers."""
    return outreach.rfm_scores(read_buyer_activity(spark, folder))


def linked_account_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return churned accounts, flagging those linked by phone or address to an active account."""
    links = linkage.account_links(
        Warehouse(spark, folder).customers("c_phone", "c_address")
    )
    return linkage.linked_account_risk(read_customer_activity(spark, folder), links)


def _union_null_orderings(
    top_n_fn: Callable[..., DataFrame], customers: DataFrame
) -> DataFrame:
    nulls_first_df, nulls_last_df = (
        top_n_fn(customers, nulls_first=nulls_first).select(
            lit(nulls_first).alias("nulls_first"), "*"
        )
        for nulls_first in (True, False)
    )
    return nulls_first_df.unionByName(nulls_last_df)
