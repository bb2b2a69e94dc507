"""Compare each plan with its reference SQL, if any, on sample, edge-case and empty warehouses."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ebbwatch.plans.catalog import catalog
from tests.support import assert_matches_sql

PLANS = catalog()
SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name, folder):
        assert_matches_sql(PLANS[name](spark.newSession(), folder), SQL[name], folder)

    selected = [
        (test.callspec.params["name"], test.callspec.params["warehouse"])
        for test in request.session.items
        if test.function is test_plan_matches_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, warehouse): pool.submit(
            compare, name, request.getfixturevalue(warehouse)
        )
        for name, warehouse in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", ["sample_folder", "odd_folder", "empty_folder"])
@pytest.mark.parametrize("name", SQL)
def test_plan_matches_sql(comparisons, name, warehouse):
    comparisons[name, warehouse].result()


def test_only_free_text_and_estimate_plans_lack_reference_sql():
    assert PLANS.keys() - SQL.keys() == {
        "risk_report_run",
        "summary_prompts",
        "executive_summaries",
        "risk_reports",
        "report_outbox",
        "outreach_holdout_sample",
        "approx_active_customers",
        "approx_risk_quantiles",
        "churned_customer_clusters",
        "churn_propensity",
        "win_back_propensity",
        "customer_revenue_forecast",
    }
