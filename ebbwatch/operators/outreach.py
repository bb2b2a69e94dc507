"""Customer outreach: call lists, early churn warnings, RFM scores and holdout sampling."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, row_number, xxhash64

from ebbwatch.functions.calendars import days_since
from ebbwatch.functions.numeric import MONEY, array_median, coalesce_zero
from ebbwatch.functions.rules import churn_date, is_churned
from ebbwatch.operators.activity import (
    attributed_orders,
    join_customers,
    totals_by_view,
    risk_state_for_view,
)
from ebbwatch.operators.ordering import quantile_boundaries, with_position
from ebbwatch.operators.timeline import order_cadence
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.scratch import materialize

GRADES = 5


def call_lists(churned: DataFrame, by: str, top_n: int = STANDARD.top_n) -> DataFrame:
    """Return the `top_n` customers per group, ranked HIGH before MEDIUM, then by revenue.

    For a small `top_n`, Spark applies the group limit within each task before the shuffle, so a
    large territory costs no more than a small one.
    """
    priority_window = Window.partitionBy(by).orderBy(
        col("churn_risk_tier") != "HIGH", desc("total_revenue"), "c_custkey"
    )
    return (
        churned.filter(col("churn_risk_tier") != "LOW")
        .withColumn("seq", row_number().over(priority_window))
        .filter(col("seq") <= top_n)
    )


def state_changes(
    customers: DataFrame, orders: DataFrame, since: date, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Return buyers who churned, changed tier or reactivated between `since` and the as-of date."""
    views = {"then": col("o_orderdate") <= lit(since), "now": lit(True)}
    totals = totals_by_view(attributed_orders(orders, through=policy.as_of), views)
    days_inactive = days_since("now_last", policy.as_of)
    states = totals.filter(col("then_last").isNotNull()).select(
        "o_custkey",
        risk_state_for_view("then", since, policy).alias("from_state"),
        risk_state_for_view("now", policy.as_of, policy).alias("to_state"),
        col("now_revenue").alias("total_revenue"),
        days_inactive.alias("days_since_last_order"),
    )
    return join_customers(
        customers, states.filter(col("from_state") != col("to_state"))
    )


def overdue_customers(
    customers: DataFrame,
    orders: DataFrame,
    policy: ChurnPolicy = STANDARD,
    warning_days: int = 31,
) -> DataFrame:
    """Return active customers who are overdue for an order or within `warning_days` of churning.

    A customer is overdue after more than twice their median gap between orders.
    """
    days = col("days_since_last_order")
    active = (
        order_cadence(orders, policy.as_of)
        .withColumn(
            "days_since_last_order", days_since("last_order_date", policy.as_of)
        )
        .filter(~is_churned(days, policy))
        .withColumn("median_gap", array_median(col("gaps")))
    )
    flagged = active.select(
        "o_custkey",
        days,
        "total_revenue",
        "median_gap",
        coalesce(days > 2 * col("median_gap"), lit(False)).alias("is_overdue"),
        churn_date("last_order_date", policy).alias("churn_date"),
    )
    at_risk = flagged.filter(
        col("is_overdue") | is_churned(days + warning_days, policy)
    )
    return join_customers(customers.select("c_custkey", "c_mktsegment"), at_risk)


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score reflects the share of buyers who rank strictly lower, increasing by one for each
    quintile boundary exceeded. The twelve boundaries are exact order statistics, so equal values
    always get equal scores.
    """
    buyers = materialize(
        activity.filter(col("days_since_last_order").isNotNull()).select(
            "c_custkey",
            "days_since_last_order",
            "total_orders",
            coalesce_zero("total_revenue").alias("total_revenue"),
        )
    )
    metrics = {
        "recency_score": -col("days_since_last_order"),
        "frequency_score": col("total_orders"),
        "value_score": col("total_revenue"),
    }
    metric_values = buyers.select(
        "c_custkey",
        *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
    ).unpivot("c_custkey", list(metrics), "score", "merit")
    scores = dict.fromkeys(metrics, lit(1))
    for boundary in quantile_boundaries(
        metric_values, "merit", GRADES, by="score"
    ).collect():
        scores[boundary.score] += (metrics[boundary.score] > boundary.merit).cast("int")
    return buyers.withColumns(scores)


def holdout_sample(churned: DataFrame, percent: int = 10, seed: int = 0) -> DataFrame:
    """Assign `percent` of each segment and tier, to within one customer, to a holdout group.

    Customers are sampled in order of a seeded hash of their key. Each stratum's sample size is
    stochastically rounded, so customers in small strata have the same selection probability as
    all others.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    strata = ["c_mktsegment", "churn_risk_tier"]
    sample_hash = xxhash64(lit(seed), "c_custkey")
    hashed = churned.select("c_custkey", *strata, sample_hash.alias("lot"))
    rounding_offset = pmod(xxhash64(lit(seed), *strata), lit(100))
    in_holdout = 100 * col("position") <= percent * col("group_size") + rounding_offset
    ranked = with_position(hashed, ["lot", "c_custkey"], by=strata)
    return ranked.select("c_custkey", *strata, in_holdout.alias("in_holdout"))
