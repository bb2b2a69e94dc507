"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from ebbwatch.jobs.corrections import OrderLookup
from ebbwatch.operators.changes import (
    ORDER_FEED,
    latest_changes,
    corrected_totals_for_customers,
    corrected_totals_for_affected,
)
from ebbwatch.plans import customers, estimates, history, reports, segments, upkeep
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def executed(capsys, configure):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan."""
    # Keep empty branches in the final plan, since their scans were still executed.
    empty_relation_rule = (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
    configure(
        {
            "spark.sql.adaptive.optimizer.excludedRules": empty_relation_rule,
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def order_scans(plan):
    return [
        line for line in plan.splitlines() if "FileScan" in line and "dw_orders" in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        customers.lapsed_customers,
        customers.overdue_customers,
        segments.risk_totals,
        segments.tier_distribution,
        segments.policy_alerts,
        segments.policy_comparison,
        history.alert_episodes,
        history.tier_transitions,
        history.cohort_retention,
        history.tier_forecast,
        reports.display_tables,
        reports.risk_reports,
        upkeep.late_order_restatement,
        estimates.approx_risk_quantiles,
    ],
)
def test_orders_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, odd_folder, executed, query
):
    plan = executed(query(spark, odd_folder))
    (scan,) = order_scans(plan)
    assert "partial_" in plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "o_comment" not in scan
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|BroadcastExchange", plan)


def test_segment_risk_prunes_unused_columns(spark, odd_folder, executed):
    plan = executed(segments.segment_risk(spark, odd_folder))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "c_custkey:bigint,c_mktsegment:string",
        "o_custkey:bigint,o_totalprice:decimal(18,2),o_orderdate:date",
    ]


@pytest.mark.parametrize(
    "query", [history.weekly_risk_bridge, history.net_revenue_retention]
)
def test_end_date_filter_is_pushed_down_to_scan(spark, odd_folder, executed, query):
    (scan,) = order_scans(executed(query(spark, odd_folder)))
    assert "LessThanOrEqual(o_orderdate,1998-12-" in scan


def test_top_n_limits_are_applied_before_shuffle(spark, odd_folder, executed):
    assert "TakeOrderedAndProject" in executed(
        customers.silent_customers(spark, odd_folder)
    )
    outreach_plan = executed(customers.outreach_lists(spark, odd_folder))
    assert re.search("WindowGroupLimit.*Partial", outreach_plan)


@pytest.fixture
def corrections(spark, sample_folder):
    """Return the orders, the latest change per order and one affected customer."""
    warehouse = Warehouse(spark, sample_folder)
    latest_df = materialize(
        latest_changes(warehouse.table("order_changes"), ORDER_FEED)
    )
    return (
        warehouse.orders(),
        latest_df,
        materialize(latest_df.select("o_custkey").dropna().limit(1)),
    )


def operators_before_shuffle(scan, plan):
    """Return the plan text between a scan and its first downstream shuffle."""
    return plan[: plan.index(scan)].rpartition("Exchange hashpartitioning")[2]


def test_small_change_feed_avoids_shuffling_orders(configure, executed, corrections):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    orders_df, latest_df, affected_df = corrections
    plan = executed(
        corrected_totals_for_customers(
            OrderLookup(orders_df).orders_of(affected_df), latest_df, affected_df
        )
    )
    (scan,) = order_scans(plan)
    assert re.search(
        "(?s)partial_.*BroadcastHashJoin.*LeftOuter.*LeftSemi",
        operators_before_shuffle(scan, plan),
    )


def test_large_change_log_joins_only_orders_of_affected_customers(
    configure, executed, corrections
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    orders_df, latest_df, affected_df = corrections
    plan = executed(
        corrected_totals_for_customers(
            OrderLookup(orders_df).orders_of(affected_df), latest_df, affected_df
        )
    )
    (scan,) = order_scans(plan)
    assert (
        operators_before_shuffle(scan, plan).startswith("(o_orderkey")
        and "EqualTo(o_custkey" in scan
    )


def test_large_change_feed_shuffles_orders_once(executed, corrections):
    plan = executed(corrected_totals_for_affected(*corrections))
    (scan,) = order_scans(plan)
    _, agg_shuffle, join_shuffle = plan[: plan.index(scan)].split(
        "Exchange hashpartitioning"
    )
    assert "partial_" in agg_shuffle and join_shuffle.startswith("(o_orderkey")


def test_approx_active_customers_shuffles_orders_once_before_hll_aggregation(
    spark, odd_folder, executed
):
    plan = executed(estimates.approx_active_customers(spark, odd_folder))
    (scan,) = order_scans(plan)
    _, *later_shuffles, first_shuffle = plan[: plan.index(scan)].split(
        "Exchange hashpartitioning"
    )
    assert re.match(r"\(c_custkey\S+ salt", first_shuffle) and all(
        "partial_hll" in s for s in later_shuffles
    )


def test_shuffles_by_year_are_salted(spark, odd_folder, executed):
    plan = executed(segments.policy_comparison(spark, odd_folder))
    year_shuffles = re.findall(r"hashpartitioning\(year.*", plan)
    assert year_shuffles and all("salt" in shuffle for shuffle in year_shuffles)
