"""Tests against independent reference values for TPC-H and the sample tables in its layout."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from ebbwatch import ChurnPolicy, analyze
from ebbwatch.functions.calendars import Mondays
from ebbwatch.operators import reporting, risk
from ebbwatch.operators.alerts import segment_alerts
from ebbwatch.operators.timeline import snapshots
from ebbwatch.sources.configured import Source, Sources
from tests.support import rows

# TPC-H at scale factor 1 as of 1998-12-31. Per segment: average days since the last order, then
# (customer count, revenue) for the HIGH, LOW and MEDIUM tiers.
EXPECTED_BREAKDOWN = {
    "AUTOMOBILE": (
        501,
        (2453, "5633634471.53"),
        (2674, "2723991120.85"),
        (3048, "7024280716.83"),
    ),
    "BUILDING": (
        494,
        (2514, "5793276805.92"),
        (2513, "2538106091.10"),
        (3120, "7252895725.21"),
    ),
    "FURNITURE": (
        498,
        (2479, "5711417156.42"),
        (2593, "2626115727.89"),
        (3166, "7378601547.35"),
    ),
    "HOUSEHOLD": (
        499,
        (2496, "5804300183.25"),
        (2645, "2710110531.38"),
        (3169, "7242890386.77"),
    ),
    "MACHINERY": (
        504,
        (2537, "5865042219.24"),
        (2574, "2591064624.75"),
        (3072, "7111822724.71"),
    ),
}


@pytest.fixture(scope="module")
def churned(spark):
    """Return one row per churned customer, with all of a tier's revenue on its first row."""
    tiers = [
        (segment, tier, days, customer_count, Decimal(revenue))
        for segment, (days, *tier_metrics) in EXPECTED_BREAKDOWN.items()
        for tier, (customer_count, revenue) in zip(
            ("HIGH", "LOW", "MEDIUM"), tier_metrics
        )
    ]
    schema = (
        "c_mktsegment string, churn_risk_tier string, days_since_last_order bigint, "
        "customers int, revenue decimal(38,2)"
    )
    return (
        spark.createDataFrame(tiers, schema)
        .withColumn("number", explode(sequence(lit(1), "customers")))
        .withColumn(
            "total_revenue", when(col("number") == 1, col("revenue")).otherwise(0)
        )
    )


def test_totals_ranking_and_alerts_match_reference(churned):
    segments_df = risk.segment_risk(churned)
    assert rows(risk.risk_totals(segments_df)) == [(41_053, Decimal("78007550033.20"))]
    ranking = rows(risk.segment_ranking(segments_df), "risk_rank", "cumulative_pct")
    assert [str(pct) for _, pct in ranking] == [
        "20.20",
        "40.35",
        "60.32",
        "80.28",
        "100.00",
    ]
    assert rows(segment_alerts(segments_df), "message") == [
        ("No anomalies detected. All segments within normal parameters.",)
    ]


def test_overall_tier_distribution_matches_reference(churned):
    overall_df = risk.tier_distribution(risk.tier_breakdown(churned)).filter("is_total")
    assert [tuple(map(str, row[2:])) for row in rows(overall_df)] == [
        ("HIGH", "12479", "28807670836.36", "30.40", "36.93"),
        ("LOW", "12999", "13189388095.97", "31.66", "16.91"),
        ("MEDIUM", "15575", "36010491100.87", "37.94", "46.16"),
    ]


def test_text_tables_match_reference(churned):
    text_tables = dict(rows(reporting.text_tables(reporting.report_facts(churned))))

    def align_columns(line, widths):
        return " ".join(
            cell.rjust(width) for cell, width in zip(line.split(), widths, strict=True)
        )

    assert text_tables["segment"].splitlines() == [
        align_columns(line, (12, 18, 18, 18, 16, 17))
        for line in (
            "C_MKTSEGMENT CHURNED_CUSTOMERS REVENUE_AT_RISK AVG_CUSTOMER_VALUE AVG_DAYS_SILENT "
            "PCT_OF_TOTAL_RISK",
            "HOUSEHOLD 8310 $15,757,301,101.40 $1,896,185.45 499 20.20%",
            "FURNITURE 8238 $15,716,134,431.66 $1,907,760.92 498 20.15%",
            "BUILDING 8147 $15,584,278,622.23 $1,912,885.56 494 19.98%",
            "MACHINERY 8183 $15,567,929,568.70 $1,902,472.15 504 19.96%",
            "AUTOMOBILE 8175 $15,381,906,309.21 $1,881,578.75 501 19.72%",
        )
    ]
    assert text_tables["tier"].splitlines()[:4] == [
        align_columns(line, (12, 15, 10, 17))
        for line in (
            "C_MKTSEGMENT CHURN_RISK_TIER CUSTOMERS REVENUE_AT_RISK",
            "AUTOMOBILE HIGH 2453 $5,633,634,471.53",
            "AUTOMOBILE LOW 2674 $2,723,991,120.85",
            "AUTOMOBILE MEDIUM 3048 $7,024,280,716.83",
        )
    ]


def test_tpch_layout_sample_matches_reference_to_the_cent(spark, sample_folder):
    files = {"dw_customers": "customer.parquet", "dw_orders": "orders.parquet"}
    sources = Sources(
        {name: Source(f"{sample_folder}/{file}") for name, file in files.items()}
    )
    tables = sources.customers(spark), sources.orders(spark)
    segments_df = analyze(*tables, ChurnPolicy(as_of="2001-12-31")).segments
    assert [" ".join(map(str, row)) for row in rows(segments_df)] == [
        "1 MACHINERY 167 400561525.79 2398572.01 522 21.16",
        "2 BUILDING 168 384317584.85 2287604.67 538 20.30",
        "3 AUTOMOBILE 166 376697818.03 2269263.96 534 19.90",
        "4 HOUSEHOLD 151 367183284.03 2431677.38 549 19.40",
        "5 FURNITURE 159 364275015.90 2291037.84 544 19.24",
    ]
    july_df = snapshots(*tables, Mondays(date(2001, 7, 1), date(2001, 7, 31)))
    assert [count for _, count in rows(july_df.groupBy("as_of").count())] == [
        444,
        445,
        433,
        432,
        427,
    ]
