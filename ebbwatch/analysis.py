"""Build the churn report tables in one call, for use from a notebook or another job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbwatch.operators import risk
from ebbwatch.operators.activity import customer_activity
from ebbwatch.operators.alerts import segment_alerts
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.scratch import materialize


@dataclass(frozen=True)
class Analysis:
    """Churned customers with their risk tiers, plus lazily evaluated summaries."""

    churned: DataFrame
    segments: DataFrame
    tiers: DataFrame
    alerts: DataFrame
    totals: DataFrame
    ranking: DataFrame
    distribution: DataFrame


def analyze(
    customers: DataFrame,
    orders: DataFrame,
    policy: ChurnPolicy = STANDARD,
    group_by: Sequence[str] = (),
) -> Analysis:
    """Score customers eagerly in one pass over the orders and summarize them by `group_by`.

    All summaries read the materialized scores, so they stay consistent even if the orders change.
    """
    activity = customer_activity(customers, orders, policy.as_of)
    churned = materialize(risk.customer_risk_tiers(activity, policy))
    segments = risk.segment_risk(churned, group_by)
    tiers = risk.tier_breakdown(churned, group_by)
    return Analysis(
        churned=churned,
        segments=segments,
        tiers=tiers,
        alerts=segment_alerts(segments, policy, group_by),
        totals=risk.risk_totals(segments, group_by),
        ranking=risk.segment_ranking(segments, group_by),
        distribution=risk.tier_distribution(tiers, group_by),
    )
