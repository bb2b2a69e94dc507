"""Churn propensity, win-back propensity and per-buyer revenue forecasts.

Each result includes the prediction and the actual outcome, derived from orders after the scoring
date. The outcome is complete only once the full horizon has elapsed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from ebbwatch.functions.rules import is_churned
from ebbwatch.models.examples import (
    SMOOTHING_DAYS,
    build_buyer_examples,
    buyer_features,
    mean_order_value,
)
from ebbwatch.models.linear import fit_poisson_regression, fit_logistic_regression
from ebbwatch.policy import STANDARD, ChurnPolicy


def churn_propensity(
    customers: DataFrame,
    orders: DataFrame,
    scored_on: date,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Predict each active customer's probability of placing no orders for a full churn window."""
    is_active = ~is_churned(col("days_since_last_order"), policy)
    examples = build_buyer_examples(
        customers, orders, scored_on, policy.silent_days + 1, is_active
    )
    did_churn = col("next_orders") == 0
    return examples.scoring.select(
        "c_custkey",
        "days_since_last_order",
        fit_logistic_regression(examples.training, buyer_features(), did_churn).alias(
            "churn_score"
        ),
        did_churn.alias("did_churn"),
    )


def win_back_propensity(
    customers: DataFrame,
    orders: DataFrame,
    scored_on: date,
    horizon_days: int,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Predict each churned customer's probability of ordering again within the horizon."""
    has_churned = is_churned(col("days_since_last_order"), policy)
    examples = build_buyer_examples(
        customers, orders, scored_on, horizon_days, has_churned
    )
    did_return = col("next_orders") > 0
    return examples.scoring.select(
        "c_custkey",
        "days_since_last_order",
        "total_revenue",
        fit_logistic_regression(examples.training, buyer_features(), did_return).alias(
            "return_score"
        ),
        did_return.alias("did_return"),
    )


def revenue_forecast(
    customers: DataFrame, orders: DataFrame, scored_on: date, horizon_days: int = 365
) -> DataFrame:
    """Forecast each buyer's revenue over the horizon as expected orders times mean order value.

    The buyer's historical order rate sets the baseline, which keeps forecasts for very large
    accounts in proportion. The model learns a multiplicative adjustment to that baseline.
    """
    day_offset = datediff("o_orderdate", lit(scored_on))
    revenue_views = {
        "prior": day_offset.between(1 - horizon_days, 0),
        "actual": day_offset.between(1, horizon_days),
    }
    examples = build_buyer_examples(
        customers, orders, scored_on, horizon_days, lit(True), revenue_views
    )
    baseline_orders = (
        col("total_orders") * horizon_days / (col("tenure_days") + SMOOTHING_DAYS)
    )
    expected_orders = fit_poisson_regression(
        examples.training, buyer_features(), col("next_orders"), baseline_orders
    )
    return examples.scoring.select(
        "c_custkey",
        "prior_revenue",
        (expected_orders * mean_order_value()).alias("forecast_revenue"),
        "actual_revenue",
    )
