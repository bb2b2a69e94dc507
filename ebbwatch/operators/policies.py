"""Evaluate a table of churn policies in a single pass over the orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    year,
)

from ebbwatch.functions.calendars import days_since
from ebbwatch.functions.joins import low_cardinality_join
from ebbwatch.functions.numeric import coalesce_zero
from ebbwatch.functions.rules import TIERS, all_clear_alert, is_churned, risk_tier
from ebbwatch.operators.alerts import row_alerts
from ebbwatch.operators.risk import (
    exposure_from_recency,
    recency_counts,
    sum_columns,
    with_segment_metrics,
)

# Earlier years are clamped to this join key. The exact churn filter still applies after the join.
_MIN_JOIN_KEY_YEAR = 1970


def policy_comparison(activity: DataFrame, policies: DataFrame) -> DataFrame:
    """Return churned customer counts and revenue per policy and tier, including empty tiers."""
    customers = activity.select(
        "last_order_date", col("total_revenue").alias("revenue_at_risk")
    )
    tier = risk_tier(col("days"), col("revenue_at_risk"), col("policy"))
    scored = _join_churn_policies(policies, customers).select(
        "policy_name",
        tier.alias("churn_risk_tier"),
        "revenue_at_risk",
        lit(1).alias("customers"),
    )
    policy_tiers = policies.select(
        "policy_name", explode(lit(list(TIERS))).alias("churn_risk_tier")
    )
    return (
        scored.unionByName(policy_tiers, allowMissingColumns=True)
        .groupBy("policy_name", "churn_risk_tier")
        .agg(
            coalesce_zero(F.sum("customers")).alias("customers"),
            *sum_columns("revenue_at_risk")
        )
    )


def policy_alerts(activity: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the alerts each policy triggers, or one all-clear row if it triggers none.

    Customers are pre-aggregated by segment and last order date, so the work per policy does not
    grow with the number of customers.
    """
    churned = _join_churn_policies(policies, recency_counts(activity))
    exposures = exposure_from_recency(
        churned, col("days"), "policy_name", "policy", "c_mktsegment"
    )
    alerts = with_segment_metrics(exposures, by=["policy_name"]).select(
        "policy_name", explode(row_alerts(col("policy"))).alias("alert")
    )
    return (
        policies.join(alerts, "policy_name", "left")
        .select("policy_name", coalesce("alert", all_clear_alert()).alias("alert"))
        .select("policy_name", "alert.*")
    )


def _join_churn_policies(policies: DataFrame, buyers: DataFrame) -> DataFrame:
    """Join rows that have a last_order_date to the policies that classify them as churned.

    Bucketing by year turns this date range join into an equi-join. The policies are broadcast if
    they are small; otherwise the low-cardinality year key is salted.
    """
    cutoff = date_sub("as_of", col("silent_days"))
    years = sequence(lit(_MIN_JOIN_KEY_YEAR), _year_key(cutoff))
    policies_by_year = policies.select(
        "policy_name",
        struct(*policies.columns).alias("policy"),
        explode(years).alias("year"),
    )
    last_order = col("last_order_date")
    buyers_by_year = buyers.filter(last_order.isNotNull()).withColumn(
        "year", _year_key(last_order)
    )
    return (
        low_cardinality_join(buyers_by_year, policies_by_year, ["year"])
        .withColumn("days", days_since("last_order_date", col("policy.as_of")))
        .filter(is_churned(col("days"), col("policy")))
    )


def _year_key(date_col: Column) -> Column:
    return greatest(year(date_col), lit(_MIN_JOIN_KEY_YEAR))
