"""DuckDB SQL batch queries that reproduce the final sink tables of `plans.streams`."""

from ebbwatch.plans.upkeep_sql import ORDER_CHANGE_MERGE
from ebbwatch.plans.year_end_sql import ANCHOR, activity, orders_through, segments

INCREMENTAL_ACTIVITY = """
SELECT o_custkey, count(*) AS total_orders, sum(o_totalprice) AS total_revenue,
    min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date
FROM dw_orders WHERE o_custkey IS NOT NULL GROUP BY ALL"""

STREAM_SEGMENT_ALERTS = f"""
SELECT c_mktsegment, churned_customers, revenue_at_risk, avg_days_silent, pct_of_total_risk,
    coalesce(pct_of_total_risk > 20.5, false) AS share_alert, avg_days_silent > 510 AS silence_alert
FROM {segments()}"""

STREAM_WEEKLY_ORDERS = """
SELECT CAST(date_trunc('week', o_orderdate + 6) AS DATE) AS week_end, c_mktsegment,
    count(*) AS order_count, sum(o_totalprice) AS revenue
FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM dw_orders)
JOIN dw_customers ON c_custkey = o_custkey WHERE o_orderdate IS NOT NULL GROUP BY ALL"""

STREAM_CHURN_EVENTS = f"""
WITH marked AS (
    SELECT *, coalesce(o_orderdate - lag(o_orderdate) OVER life > 300, true) AS opens
    FROM {orders_through()} WHERE o_custkey IS NOT NULL
    WINDOW life AS (PARTITION BY o_custkey ORDER BY o_orderdate)),
started AS (
    SELECT *, max(o_orderdate) FILTER (opens) OVER life AS period_start,
        min(o_orderdate) OVER life AS first_day
    FROM marked WINDOW life AS (PARTITION BY o_custkey ORDER BY o_orderdate))
SELECT o_custkey, period_start, max(o_orderdate) AS period_end, count(*) AS total_orders,
    sum(o_totalprice) AS total_revenue,
    if(period_end + 301 <= {ANCHOR}, period_end + 301, NULL) AS churn_date,
    period_start > first_day AS is_win_back
FROM started GROUP BY o_custkey, period_start, first_day"""

STREAM_CORRECTED_TIERS = f"""
SELECT c_custkey, revenue AS total_revenue, days AS days_since_last_order, state AS churn_risk_tier
FROM {activity(f"({ORDER_CHANGE_MERGE})")} WHERE days > 300"""
