"""Compare approximate aggregates with exact results, and backtest models against later orders."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ebbwatch.models import outlook
from ebbwatch.models.clusters import cluster_churned_customers
from ebbwatch.plans import estimates, estimates_sql
from ebbwatch.plans.year_end import PREVIOUS_YEAR_END, read_churned, read_tables
from tests.support import (
    assert_matches_sql,
    customer,
    days_ago,
    make_table_df,
    order,
    rows,
    run_sql,
    write_warehouse,
)

PARAMETRIZE_WAREHOUSES = pytest.mark.parametrize(
    "folder",
    ["sample_folder", "large_sample_folder", "odd_folder", "empty_folder"],
    indirect=True,
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


@PARAMETRIZE_WAREHOUSES
def test_approx_active_customers_are_within_five_percent(spark, folder):
    approx = rows(estimates.approx_active_customers(spark, folder))
    _, exact = run_sql(estimates_sql.EXACT_ACTIVE_CUSTOMERS, folder)
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(approx, exact)
    )


@PARAMETRIZE_WAREHOUSES
def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    approx = rows(estimates.approx_risk_quantiles(spark, folder))
    exact = {
        row[:2]: row[2] for row in run_sql(estimates_sql.SORTED_MEASURES, folder)[1]
    }
    percentiles = (10, 25, 50, 75, 90, 99)
    assert [row[:3] for row in approx] == [
        (*group, pct) for group in exact for pct in percentiles
    ]
    for segment, measure, pct, customer_count, estimate in approx:
        values = exact[segment, measure]
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert customer_count == len(values)
        assert any(
            abs(rank - pct * customer_count / 100) <= 0.001 * customer_count + 1
            for rank in ranks
        )


def test_quantiles_preserve_decimal_precision_for_large_revenue(spark, tmp_path):
    prices = ["9999999999999.99", "9876543210987654.32"]
    orders = [order(n, n, 10, price) for n, price in enumerate(prices)]
    customers = [customer(0, "A"), customer(1, None)]
    folder = write_warehouse(tmp_path, dw_customers=customers, dw_orders=orders)
    quantiles = estimates.approx_risk_quantiles(spark, folder).where(
        "measure = 'revenue'"
    )
    assert {str(estimate) for (estimate,) in rows(quantiles, "estimate")} == set(prices)


@PARAMETRIZE_WAREHOUSES
def test_churn_scores_outperform_recency_baseline(spark, folder):
    scored = estimates.churn_propensity(spark, folder)
    assert_matches_sql(
        scored, estimates_sql.CHURN_OUTCOMES, folder, more=["churn_score"]
    )
    pdf = scored.toPandas()
    assert pdf.churn_score.between(0, 1).all()
    if len(pdf) >= 1000:
        baseline_auc = area_under_curve(pdf.days_since_last_order, pdf.did_churn)
        assert area_under_curve(pdf.churn_score, pdf.did_churn) > baseline_auc


@PARAMETRIZE_WAREHOUSES
def test_win_back_scores_outperform_recency_baseline(spark, folder):
    scored = estimates.win_back_propensity(spark, folder)
    assert_matches_sql(
        scored, estimates_sql.WIN_BACK_OUTCOMES, folder, more=["return_score"]
    )
    pdf = scored.toPandas()
    assert pdf.return_score.between(0, 1).all()
    if len(pdf) >= 250:
        baseline_auc = area_under_curve(-pdf.days_since_last_order, pdf.did_return)
        assert area_under_curve(pdf.return_score, pdf.did_return) > baseline_auc


def test_models_outperform_baselines_on_holdout_periods(spark, large_sample_folder):
    """Features were selected on 1998 outcomes; these holdout periods all end before 1998."""
    tables = read_tables(spark, large_sample_folder, "c_acctbal")
    churn_pdf = outlook.churn_propensity(*tables, date(1997, 3, 5)).toPandas()
    baseline_auc = area_under_curve(
        churn_pdf.days_since_last_order, churn_pdf.did_churn
    )
    assert area_under_curve(churn_pdf.churn_score, churn_pdf.did_churn) > baseline_auc
    win_back_pdf = outlook.win_back_propensity(
        *tables, date(1997, 6, 30), 184
    ).toPandas()
    baseline_auc = area_under_curve(
        -win_back_pdf.days_since_last_order, win_back_pdf.did_return
    )
    assert (
        area_under_curve(win_back_pdf.return_score, win_back_pdf.did_return)
        > baseline_auc
    )
    forecast = outlook.revenue_forecast(*tables, date(1996, 12, 31))
    _, prior, predicted, actual = np.array(rows(forecast), float).T
    assert np.abs(predicted - actual).mean() < np.abs(prior - actual).mean()


@PARAMETRIZE_WAREHOUSES
def test_revenue_forecast_outperforms_prior_year_baseline(spark, folder):
    result = estimates.customer_revenue_forecast(spark, folder)
    assert_matches_sql(
        result, estimates_sql.YEARLY_REVENUE, folder, more=["forecast_revenue"]
    )
    _, prior, forecast, actual = np.array(rows(result), float).reshape(-1, 4).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if len(forecast) >= 1000:
        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)
        assert np.abs(forecast - actual).mean() < np.abs(prior - actual).mean()


@pytest.mark.parametrize(
    ("predict", "column"),
    [
        (outlook.churn_propensity, "churn_score"),
        (
            lambda *inputs: outlook.win_back_propensity(*inputs, horizon_days=184),
            "return_score",
        ),
        (outlook.revenue_forecast, "forecast_revenue"),
    ],
    ids=["churn", "win_back", "revenue"],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, sample_folder, predict, column
):
    customers, orders = read_tables(spark, sample_folder, "c_acctbal")
    past_orders = orders.where(col("o_orderdate") <= PREVIOUS_YEAR_END).repartition(5)
    with_future, without_future = (
        predict(customers, df, PREVIOUS_YEAR_END) for df in (orders, past_orders)
    )
    assert rows(with_future, "c_custkey", column) == rows(
        without_future, "c_custkey", column
    )


@pytest.mark.parametrize(
    "histories", [[[10]], [[400, 10]] * 3, [[400, 10], [500]], [[900]]]
)
def test_models_handle_minimal_order_history(spark, histories):
    customers = make_table_df(
        spark, "dw_customers", [customer(key) for key in range(len(histories))]
    )
    orders = [
        order(0, key, days) for key, history in enumerate(histories) for days in history
    ]
    inputs = customers, make_table_df(spark, "dw_orders", orders), days_ago(0)
    scores = rows(outlook.churn_propensity(*inputs), "churn_score")
    assert all(0 <= score <= 1 for (score,) in scores)
    forecasts = rows(outlook.revenue_forecast(*inputs), "forecast_revenue")
    assert len(forecasts) == len(histories) and all(
        0 <= amount < np.inf for (amount,) in forecasts
    )


@PARAMETRIZE_WAREHOUSES
def test_clusters_are_compact_and_numbered_by_descending_revenue(spark, folder):
    clustered = estimates.churned_customer_clusters(spark, folder)
    actual = rows(clustered)
    assert [row[:4] for row in actual] == rows(
        read_churned(spark, folder), *clustered.columns[:4]
    )
    assert len({row[1:] for row in actual}) == len({row[1:4] for row in actual})
    if len(actual) >= 200:
        features = np.log(
            [
                (days, n, 1 + max(float(revenue or 0), 0))
                for _, days, n, revenue, _ in actual
            ]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = np.array([row[4] for row in actual])
        assert set(labels) == set(range(5))
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == labels).mean() >= 0.95
        assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()
        assert centroids[:, 2].argmax() == 0 and centroids[:, 2].argmin() == 4


def test_identical_customers_form_one_cluster(spark):
    identical_customers = spark.range(4).selectExpr(
        "id AS c_custkey",
        "400 AS days_since_last_order",
        "1 AS total_orders",
        "-5.0 AS total_revenue",
    )
    assert (
        rows(cluster_churned_customers(identical_customers), "cluster_id") == [(0,)] * 4
    )
