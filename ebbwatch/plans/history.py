"""Historical churn plans: weekly trends, inactivity periods, cohorts, survival and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs.snapshots import backfill_weekly_snapshots, store_churn_snapshots
from ebbwatch.operators import lifecycle, weekly
from ebbwatch.plans.year_end import (
    PREVIOUS_YEAR_END,
    REPORT_YEAR_WEEKS,
    SIX_YEAR_WEEKS,
    read_tables,
)
from ebbwatch.policy import STANDARD
from ebbwatch.sources.scratch import create_scratch_folder

QUARTER_ENDS = (
    PREVIOUS_YEAR_END,
    date(1998, 3, 31),
    date(1998, 6, 30),
    date(1998, 9, 30),
    STANDARD.as_of,
)


def weekly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a snapshot of churned customers and their tiers for each Monday of the year."""
    customers, orders = read_tables(spark, folder)
    path = create_scratch_folder(spark, "weekly-snapshots")
    return backfill_weekly_snapshots(
        customers.drop("c_name"), orders, path, REPORT_YEAR_WEEKS
    )


def result_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the last two quarter-end snapshots as first published, then restate only year end."""
    customers, orders = read_tables(spark, folder)
    customers = customers.drop("c_name")
    path = create_scratch_folder(spark, "report-dates")
    store_churn_snapshots(customers, orders, path, QUARTER_ENDS[-2:], as_loaded=True)
    return store_churn_snapshots(customers, orders, path, [STANDARD.as_of]).select(
        "as_of", "c_custkey", "c_mktsegment", "total_revenue", "days_since_last_order"
    )


def weekly_segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment summary for each Monday over six years, with week-over-week change."""
    return weekly.segment_trend(*read_tables(spark, folder), SIX_YEAR_WEEKS).drop(
        "avg_customer_value"
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group six years of weekly alerts into episodes to distinguish new from ongoing alerts."""
    trend = weekly.segment_trend(*read_tables(spark, folder), SIX_YEAR_WEEKS)
    return weekly.alert_episodes(trend, SIX_YEAR_WEEKS)


def segment_trend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag weeks in which a segment's churn is unusually high against its 13-week baseline."""
    return weekly.trend_anomalies(*read_tables(spark, folder), REPORT_YEAR_WEEKS)


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer counts and revenue for each week-over-week risk state transition."""
    return weekly.tier_transitions(*read_tables(spark, folder), REPORT_YEAR_WEEKS)


def weekly_risk_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each segment's weekly risk change into newly churned and reactivated customers."""
    return weekly.risk_bridge(*read_tables(spark, folder), REPORT_YEAR_WEEKS)


def silence_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return inactivity periods over 300 days, with whether and when the customer reactivated."""
    return lifecycle.inactivity_periods(*read_tables(spark, folder))


def silence_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare currently flagged customers and reactivation rates for 30- to 720-day thresholds."""
    return lifecycle.threshold_sweep(*read_tables(spark, folder), range(30, 721, 30))


def tier_win_back_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return win-back rate, timing and revenue by segment and tier for those churned a year ago."""
    return lifecycle.win_back_rates(*read_tables(spark, folder), PREVIOUS_YEAR_END)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count buying and churned customers in later quarters for each first-order-quarter cohort."""
    return lifecycle.cohort_retention(*read_tables(spark, folder))


def net_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Split each segment's annual revenue change into churn, contraction, expansion and gains."""
    years = SIX_YEAR_WEEKS.start.year, SIX_YEAR_WEEKS.end.year
    return lifecycle.net_revenue_retention(*read_tables(spark, folder), *years)


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of buyers who have never churned, by segment and days since first order."""
    return lifecycle.survival_curves(*read_tables(spark, folder))


def tier_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast customers by segment and state eight quarters ahead from last year's transitions."""
    return lifecycle.tier_forecast(
        *read_tables(spark, folder), QUARTER_ENDS, quarters_ahead=8
    )
