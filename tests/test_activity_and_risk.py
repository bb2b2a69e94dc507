"""Boundary tests for the activity and risk rules, with hand-calculated expected results."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from ebbwatch import STANDARD, analyze
from ebbwatch.operators import risk
from ebbwatch.operators.activity import (
    customer_activity,
    lapsed_customers,
    customers_without_orders,
    silent_customers,
)
from ebbwatch.operators.alerts import segment_alerts
from ebbwatch.plans.year_end import read_churned
from tests.support import money, rows


@pytest.fixture
def everyone(boundary):
    return customer_activity(*boundary, keep_non_buyers=True)


def ranked_customer_keys(ranked_df):
    return [key for _, key in rows(ranked_df, "seq", "c_custkey")]


def test_customers_without_orders_are_included_only_on_request(boundary, everyone):
    columns = ("total_orders", "total_revenue", "days_since_last_order")
    assert rows(everyone.filter("c_custkey = 7"), *columns) == [(0, None, None)]
    assert customer_activity(*boundary).filter("c_custkey IN (7, 99)").isEmpty()
    assert rows(customers_without_orders(*boundary), "c_custkey") == [(7,)]


def test_orders_after_as_of_date_are_included_unless_cutoff_is_set(boundary, everyone):
    with_cutoff = customer_activity(*boundary, through=STANDARD.as_of)
    columns = ("days_since_last_order", "total_revenue")
    assert rows(everyone.filter("c_custkey = 13"), *columns) == [(-32, 20)]
    assert rows(with_cutoff.filter("c_custkey = 13"), *columns) == [(700, 10)]


def test_lapsed_customers_respects_null_revenue_ordering(everyone):
    assert ranked_customer_keys(lapsed_customers(everyone)) == [
        7,
        10,
        4,
        6,
        5,
        12,
        9,
        11,
    ]
    assert ranked_customer_keys(lapsed_customers(everyone, nulls_first=False)) == [
        4,
        6,
        5,
        12,
        9,
        11,
        7,
        10,
    ]


def test_silent_customers_breaks_ties_by_key_and_limits_to_top_n(everyone):
    assert ranked_customer_keys(silent_customers(everyone)) == [
        10,
        4,
        6,
        5,
        3,
        2,
        12,
        8,
        9,
    ]
    assert ranked_customer_keys(
        silent_customers(everyone, replace(STANDARD, top_n=2))
    ) == [10, 4]


def test_risk_tier_boundaries(everyone):
    tiers = dict(
        rows(risk.customer_risk_tiers(everyone), "c_custkey", "churn_risk_tier")
    )
    low_risk = dict.fromkeys([2, 5, 8, 9, 10, 12], "LOW")
    assert tiers == {3: "MEDIUM", 4: "MEDIUM", 6: "HIGH", **low_risk}


def test_segment_risk_rounds_half_away_from_zero(everyone):
    assert rows(risk.segment_risk(risk.customer_risk_tiers(everyone))) == [
        (1, "MACHINERY", 1, None, None, 600, None),
        (
            2,
            "BUILDING",
            3,
            money("5000000.01"),
            money("1666666.67"),
            401,
            money("71.42"),
        ),
        (
            3,
            "AUTOMOBILE",
            2,
            money("2000000.01"),
            money("1000000.01"),
            301,
            money("28.57"),
        ),
        (4, None, 1, 500, 500, 511, money("0.01")),
        (5, "FURNITURE", 2, 200, 100, 365, 0),
    ]


def test_alerts_preserve_segment_order(everyone):
    alerts = segment_alerts(risk.segment_risk(risk.customer_risk_tiers(everyone)))
    assert [message for _, message in rows(alerts, "seq", "message")] == [
        "ALERT: MACHINERY customers have been silent for 600 days on average"
        " - exceeds 510 day threshold.",
        "ALERT: BUILDING segment exceeds risk threshold at 71.42% of total revenue at risk.",
        "ALERT: AUTOMOBILE segment exceeds risk threshold at 28.57% of total revenue at risk.",
        "ALERT: NULL customers have been silent for 511 days on average"
        " - exceeds 510 day threshold.",
    ]


@pytest.mark.parametrize(
    ("share", "days", "rules"),
    [
        ("20.50", 510, ["none"]),
        ("20.51", 510, ["share"]),
        ("20.50", 511, ["silence"]),
        ("20.51", 511, ["share", "silence"]),
        (None, None, ["none"]),
    ],
)
def test_alerts_fire_only_above_their_thresholds(spark, share, days, rules):
    segment = spark.range(1).select(
        lit(1).alias("seq"),
        lit("MARINE").alias("c_mktsegment"),
        lit(share).cast("decimal(18,2)").alias("pct_of_total_risk"),
        lit(days).cast("bigint").alias("avg_days_silent"),
    )
    assert rows(segment_alerts(segment), "seq", "rule") == list(
        enumerate(rules, start=1)
    )


@pytest.mark.parametrize(
    "report",
    [
        risk.segment_risk,
        lambda churned, by: risk.tier_distribution(
            risk.tier_breakdown(churned, by), by
        ),
    ],
    ids=["segments", "tiers"],
)
def test_grouped_report_matches_single_group_report(spark, odd_folder, report):
    churned = read_churned(spark, odd_folder, "c_nationkey")
    no_territory = col("c_nationkey").isNull()
    grouped_report = report(churned.repartition(5), ["c_nationkey"]).filter(
        no_territory
    )
    assert rows(grouped_report.drop("c_nationkey")) == rows(
        report(churned.filter(no_territory), [])
    )


def test_risk_share_is_null_when_total_revenue_is_zero(spark):
    churned = spark.createDataFrame(
        [("A", Decimal(5), 400), ("B", Decimal(-5), 400)],
        "c_mktsegment string, total_revenue decimal(38,2), days_since_last_order bigint",
    )
    segments = risk.segment_risk(churned)
    assert rows(segments, "c_mktsegment", "pct_of_total_risk") == [
        ("A", None),
        ("B", None),
    ]
    assert rows(segment_alerts(segments), "rule") == [("none",)]


def test_analysis_tables_are_consistent(boundary):
    analysis = analyze(
        *boundary, replace(STANDARD, silent_days=400, share_alert_pct=100)
    )
    assert rows(analysis.churned, "c_custkey") == [(5,), (6,), (10,), (12,)]
    assert rows(analysis.totals) == [(4, money("3000500.01"))]
    assert rows(
        analysis.tiers.agg(*risk.sum_columns(*analysis.totals.columns))
    ) == rows(analysis.totals)
    assert rows(analysis.ranking, "risk_rank", "cumulative_pct")[-1] == (3, 100)
    overall = analysis.distribution.filter("is_total")
    assert rows(overall, "churn_risk_tier", "pct_of_customers") == [
        ("HIGH", 25),
        ("LOW", 75),
    ]
    assert rows(analysis.alerts, "rule") == [("silence",), ("silence",)]
