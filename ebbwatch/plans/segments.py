"""Revenue at risk by segment, tier and territory, and the related alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ebbwatch.functions.numeric import coalesce_zero
from ebbwatch.operators import alerts, policies, risk
from ebbwatch.plans.year_end import read_buyer_activity, read_churned
from ebbwatch.policy import STANDARD
from ebbwatch.sources.warehouse import Warehouse

# Alert the board only above 75% of revenue at risk or about seven years of average inactivity.
BOARD_POLICY = replace(STANDARD, share_alert_pct=75, silence_alert_days=2600)


def segment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate churned customers, revenue, averages and share of total risk per segment."""
    return risk.segment_risk(read_churned(spark, folder)).orderBy("seq")


def tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate churned customers and their revenue per segment and tier."""
    return risk.tier_breakdown(read_churned(spark, folder)).orderBy("seq")


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tier's share of churned customers and their revenue, overall and per segment."""
    return risk.tier_distribution(risk.tier_breakdown(read_churned(spark, folder)))


def risk_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers and revenue at risk per territory, with a grand total row."""
    territory_totals = risk.risk_totals(
        _territory_segments(spark, folder), by=["c_nationkey"]
    )
    grand_total = territory_totals.agg(
        lit(True).alias("is_total"),
        lit(None).cast("bigint").alias("c_nationkey"),
        coalesce_zero(F.sum("customers")).alias("customers"),
        *risk.sum_columns("revenue_at_risk"),
    )
    return grand_total.unionByName(territory_totals.withColumn("is_total", lit(False)))


def segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each territory's segments by revenue at risk and compute their cumulative share."""
    return risk.segment_ranking(_territory_segments(spark, folder), by=["c_nationkey"])


def territory_risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue at risk by region, territory and segment."""
    territories = Warehouse(spark, folder).table("territories")
    return risk.territory_rollup(
        read_churned(spark, folder, "c_nationkey"), territories
    )


def risk_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of revenue at risk by customer percentile, highest first."""
    return risk.risk_concentration(read_churned(spark, folder))


def segment_churn_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Test each segment's churn rate against the overall rate."""
    return risk.segment_churn_rates(read_buyer_activity(spark, folder))


def segment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordered segment alerts for high risk share or long inactivity, or an all-clear row."""
    return alerts.segment_alerts(risk.segment_risk(read_churned(spark, folder)))


def segment_alerts_all_clear(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate alerts at the higher board thresholds, which normally yield an all-clear row."""
    return alerts.segment_alerts(
        risk.segment_risk(read_churned(spark, folder)), BOARD_POLICY
    )


def territory_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each territory's alerts as rows, for routing to its manager."""
    return alerts.segment_alerts(_territory_segments(spark, folder), by=["c_nationkey"])


def policy_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts for each configured policy, or an all-clear row if it triggers none."""
    risk_policies = Warehouse(spark, folder).table("risk_policies")
    return policies.policy_alerts(
        read_buyer_activity(spark, folder), risk_policies
    ).drop("message")


def policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare risk tier totals across all configured policies."""
    risk_policies = Warehouse(spark, folder).table("risk_policies")
    return policies.policy_comparison(read_buyer_activity(spark, folder), risk_policies)


def _territory_segments(spark: SparkSession, folder: str) -> DataFrame:
    return risk.segment_risk(
        read_churned(spark, folder, "c_nationkey"), by=["c_nationkey"]
    )
