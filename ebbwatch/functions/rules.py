"""Churn, risk tier and alert rules as column expressions.

Each rule reads its thresholds as attributes of `policy`, which is either a ChurnPolicy or a struct
column with the same field names. This lets fixed and per-row thresholds share one definition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    date_add,
    format_string,
    lit,
    struct,
    when,
)

from ebbwatch.functions.numeric import PERCENT
from ebbwatch.functions.text import cell
from ebbwatch.policy import ChurnPolicy

Thresholds = ChurnPolicy | Column

TIERS = ("HIGH", "MEDIUM", "LOW")

# Alert message templates. Recipients and their email filters depend on the exact wording.
SHARE_MESSAGE = (
    "ALERT: %s segment exceeds risk threshold at %s%% of total revenue at risk."
)
SILENCE_MESSAGE = "ALERT: %s customers have been silent for %s days on average - exceeds %s day threshold."
ALL_CLEAR_MESSAGE = "No anomalies detected. All segments within normal parameters."


def is_churned(days_inactive: Column, policy: Thresholds) -> Column:
    """Check whether inactivity exceeds the churn threshold; null if there is no dated order."""
    return days_inactive > policy.silent_days


def is_lapsed(last_order_date: Column, policy: ChurnPolicy) -> Column:
    """Check whether the last order date is missing or before the lapse cutoff; never null."""
    return last_order_date.isNull() | (last_order_date < lit(policy.lapse_cutoff))


def churn_date(last_order_date: Column | str, policy: Thresholds) -> Column:
    """Return the first date on which a customer counts as churned, assuming no further orders."""
    return date_add(last_order_date, policy.silent_days + 1)


def risk_tier(days_inactive: Column, revenue: Column, policy: Thresholds) -> Column:
    """Return the risk tier of a churned customer.

    The rule is not monotonic: a mid-revenue customer is MEDIUM while inactivity is within the
    MEDIUM range and drops to LOW beyond it. Null revenue maps to LOW.
    """
    is_high = (days_inactive > policy.high_days) & (revenue > policy.high_revenue)
    in_medium_range = days_inactive.between(
        policy.medium_min_days, policy.medium_max_days
    )
    is_medium = in_medium_range & (revenue > policy.medium_revenue)
    return when(is_high, "HIGH").when(is_medium, "MEDIUM").otherwise("LOW")


def risk_state(days_inactive: Column, revenue: Column, policy: Thresholds) -> Column:
    """Return the risk tier if churned, NONE if there is no dated order, and ACTIVE otherwise."""
    return (
        when(days_inactive.isNull(), "NONE")
        .when(
            is_churned(days_inactive, policy), risk_tier(days_inactive, revenue, policy)
        )
        .otherwise("ACTIVE")
    )


def state_change_days(policy: ChurnPolicy) -> list[int]:
    """Return the sorted days of inactivity at which `risk_state` can change without a new order."""
    first_churn_day = policy.silent_days + 1
    boundaries = {
        first_churn_day,
        policy.high_days + 1,
        policy.medium_min_days,
        policy.medium_max_days + 1,
    }
    return sorted(days for days in boundaries if days >= first_churn_day)


def share_alert(share: Column, policy: Thresholds) -> Column:
    """Check whether the rounded share of revenue at risk exceeds its threshold; false for null."""
    return coalesce(share > policy.share_alert_pct, lit(False))


def silence_alert(mean_days: Column, policy: Thresholds) -> Column:
    """Check whether the rounded mean inactivity exceeds its threshold; false for null."""
    return coalesce(mean_days > policy.silence_alert_days, lit(False))


def triggered_alerts(
    segment: Column, share: Column, mean_days: Column, policy: Thresholds
) -> Column:
    """Return a segment's triggered alerts as an array of structs, `share` before `silence`."""
    share_threshold = lit(policy.share_alert_pct)
    days_threshold = lit(policy.silence_alert_days)
    share_message = format_string(SHARE_MESSAGE, cell(segment), cell(share))
    silence_message = format_string(
        SILENCE_MESSAGE, cell(segment), mean_days, days_threshold
    )
    candidates = array(
        when(
            share_alert(share, policy),
            _build_alert(segment, "share", share, share_threshold, share_message),
        ),
        when(
            silence_alert(mean_days, policy),
            _build_alert(
                segment, "silence", mean_days, days_threshold, silence_message
            ),
        ),
    )
    return array_compact(candidates)


def all_clear_alert() -> Column:
    """Return the placeholder alert used when no rule fires."""
    null_value = lit(None)
    return _build_alert(
        null_value, "none", null_value, null_value, lit(ALL_CLEAR_MESSAGE)
    )


def _build_alert(
    segment: Column, rule: str, observed: Column, threshold: Column, message: Column
) -> Column:
    return struct(
        segment.cast("string").alias("c_mktsegment"),
        lit(rule).alias("rule"),
        observed.cast(PERCENT).alias("observed"),
        threshold.cast(PERCENT).alias("threshold"),
        message.alias("message"),
    )
