"""Plans based on approximate aggregations and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.models import clusters, outlook
from ebbwatch.operators import estimates
from ebbwatch.plans.year_end import (
    PREVIOUS_YEAR_END,
    SIX_YEAR_WEEKS,
    read_buyer_activity,
    read_churned,
    read_tables,
)
from ebbwatch.policy import STANDARD
from ebbwatch.sources.warehouse import Warehouse

# The latest last-order date for which a customer is churned at year end.
CHURN_SCORING_DATE = date(1998, 3, 5)
WIN_BACK_SCORING_DATE = date(1998, 6, 30)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the active customer count per segment for each Monday over six years."""
    return estimates.active_customers(*read_tables(spark, folder), SIX_YEAR_WEEKS)


def approx_risk_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate revenue and inactivity percentiles per segment, for setting tier thresholds."""
    return estimates.risk_quantiles(read_buyer_activity(spark, folder))


def approx_heavy_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with over 0.3% of all orders, whose churn would have the largest impact."""
    return estimates.find_heavy_hitters(Warehouse(spark, folder).orders())


def churned_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster churned customers into five groups by days inactive, order count and value."""
    return clusters.cluster_churned_customers(read_churned(spark, folder))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active customer's predicted churn probability and actual outcome."""
    return outlook.churn_propensity(
        *read_tables(spark, folder, "c_acctbal"), CHURN_SCORING_DATE
    )


def win_back_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each churned customer's predicted win-back probability and actual outcome."""
    customers, orders = read_tables(spark, folder, "c_acctbal")
    horizon_days = (STANDARD.as_of - WIN_BACK_SCORING_DATE).days
    return outlook.win_back_propensity(
        customers, orders, WIN_BACK_SCORING_DATE, horizon_days
    )


def customer_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's annual revenue forecast as of the previous year end, with actuals."""
    return outlook.revenue_forecast(
        *read_tables(spark, folder, "c_acctbal"), PREVIOUS_YEAR_END
    )
