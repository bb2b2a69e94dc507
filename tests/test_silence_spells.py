"""Tests for inactivity periods on skewed data: many low-volume customers and one hot key."""

import pytest

from ebbwatch.operators.lifecycle import inactivity_periods
from ebbwatch.plans.history_sql import SILENCE_SPELLS
from ebbwatch.plans.year_end import read_tables
from tests.support import assert_matches_sql, customer, order, write_warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")

BUYERS, BUSY = 6000, -1
# Days before the as-of date: duplicates on each side of an inactivity period, then gaps of 300
# and 301 days.
DAYS = (1400, 1400, 1000, 1000, 1000, 700, 399)
PRICES = (None, "0", "-5.25", "9999999999999999.99", None)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    regular_orders = [
        order(
            customer_key,
            customer_key,
            days + customer_key % 2,
            PRICES[(customer_key + customer_key // 5 * n) % 5],
        )
        for customer_key in range(BUYERS)
        for n, days in enumerate(DAYS)
    ]
    hot_key_orders = [order(1, BUSY, DAYS[n % 7], PRICES[n % 5]) for n in range(20_000)]
    ignored_orders = [
        order(2, None, 500),
        order(3, 1, None),
        order(4, 2, -1),
        order(5, BUYERS, 500),
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("silences"),
        dw_customers=[
            customer(key, None if key % 3 else "A") for key in range(BUSY, BUYERS)
        ],
        dw_orders=regular_orders + hot_key_orders + ignored_orders,
    )


def count_shuffled_rows(plan):
    """Count the rows written by all shuffles in an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    rows_written = (
        plan.longMetric("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    children = plan.children()
    return rows_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


def test_sums_are_exact_with_duplicate_dates_nulls_and_extreme_prices(spark, folder):
    periods_df = inactivity_periods(*read_tables(spark, folder))
    assert_matches_sql(periods_df, SILENCE_SPELLS, folder)
    assert [dtype for _, dtype in periods_df.dtypes[-3:]] == [
        "bigint",
        *["decimal(38,2)"] * 2,
    ]


def test_most_orders_are_shuffled_once_and_hot_key_is_preaggregated(spark, tmp_path):
    days = range(400, 700, 10)
    regular_orders = [
        order(customer_key, customer_key, day)
        for customer_key in range(BUYERS)
        for day in days
    ]
    hot_key_orders = [order(1, BUSY, day) for day in days] * (BUYERS // 2)
    customers = map(customer, range(BUSY, BUYERS))
    folder = write_warehouse(
        tmp_path, dw_customers=customers, dw_orders=regular_orders + hot_key_orders
    )
    periods_df = inactivity_periods(*read_tables(spark, folder))
    assert len(periods_df.collect()) == BUYERS + 1
    shuffled_rows = count_shuffled_rows(periods_df._jdf.queryExecution().executedPlan())
    assert BUYERS < shuffled_rows < 1.25 * len(regular_orders)
