"""DuckDB SQL fragments shared by the other `*_sql` modules.

These queries join before aggregating and recompute every date from scratch, so they validate the
optimizations in the Spark implementation independently.
"""

ANCHOR = "DATE '1998-12-31'"


def ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL for exact division in 128-bit integer cents, rounded half away from zero."""
    num, denom = (
        f"CAST(({term}) * 100 AS HUGEINT)" for term in (numerator, denominator)
    )
    unscaled = f"(2 * abs({num}) * {10**scale} + abs({denom})) // (2 * abs(nullif({denom}, 0)))"
    signed = f"sign({num}) * sign({denom}) * ({unscaled})"
    if scale == 0:
        return f"CAST({signed} AS BIGINT)"
    return f"(CAST({signed} AS DECIMAL(36, 0)) * {10**-scale})"


def percent(part: str, total: str) -> str:
    return f"CAST({ratio(f'({part}) * 100', total)} AS DECIMAL(18, 2))"


def state(days_inactive: str = "days", revenue: str = "revenue") -> str:
    """Build the CASE expression for the risk state under the standard policy."""
    return f"""CASE WHEN {days_inactive} IS NULL THEN 'NONE'
        WHEN {days_inactive} <= 300 THEN 'ACTIVE'
        WHEN {days_inactive} > 400 AND {revenue} > 1500000 THEN 'HIGH'
        WHEN {days_inactive} <= 400 AND {revenue} > 1000000 THEN 'MEDIUM'
        ELSE 'LOW' END"""


def activity(orders: str = "dw_orders", as_of: str = ANCHOR) -> str:
    """Build SQL for each customer's `orders` totals, with inactivity and risk state at `as_of`."""
    return f"""(
        SELECT *, {state()} AS state FROM (
            SELECT c_custkey, c_name, c_mktsegment, c_nationkey, c_phone,
                count(o_custkey) AS orders, sum(o_totalprice) AS revenue,
                max(o_orderdate) AS last_day, min(o_orderdate) AS first_day,
                {as_of} - max(o_orderdate) AS days
            FROM dw_customers LEFT JOIN {orders} ON o_custkey = c_custkey
            GROUP BY ALL))"""


def orders_through(end_date: str = ANCHOR) -> str:
    return f"(SELECT * FROM dw_orders WHERE o_orderdate <= {end_date})"


def mondays(start_date: str) -> str:
    """Build SQL for an as_of column of Mondays from `start_date` to the end of 1998."""
    return f"""(
        SELECT CAST(unnest(generate_series(DATE '{start_date}', {ANCHOR}, INTERVAL 7 DAY)) AS DATE)
        AS as_of)"""


def history(dates: str) -> str:
    """Build SQL for each buyer's totals, inactivity and risk state at each as_of in `dates`."""
    return f"""(
        SELECT *, {state()} AS state FROM (
            SELECT as_of, c_custkey, c_mktsegment, count(*) AS orders,
                sum(o_totalprice) AS revenue, max(o_orderdate) AS last_day,
                as_of - max(o_orderdate) AS days
            FROM dw_customers
            JOIN dw_orders ON o_custkey = c_custkey
            JOIN {dates} ON o_orderdate <= as_of
            GROUP BY as_of, c_custkey, c_mktsegment))"""


CHURNED = f"(SELECT * FROM {activity()} WHERE days > 300)"


def segments(report_expr: str = "0", churned: str = CHURNED) -> str:
    """Build SQL for the segment summary for each value of `report_expr`."""
    return f"""(
        SELECT report,
            CAST(row_number() OVER (
                PARTITION BY report ORDER BY total DESC NULLS FIRST, c_mktsegment NULLS LAST
            ) AS INT) AS seq,
            c_mktsegment, heads AS churned_customers, total AS revenue_at_risk,
            {ratio("total", "valued")} AS avg_customer_value,
            {ratio("silence", "heads", 0)} AS avg_days_silent,
            {percent("total", "sum(total) OVER (PARTITION BY report)")} AS pct_of_total_risk
        FROM (
            SELECT {report_expr} AS report, c_mktsegment, count(*) AS heads, count(revenue) AS valued,
                sum(revenue) AS total, sum(days) AS silence
            FROM {churned} GROUP BY ALL))"""


def tiers(report_expr: str = "0") -> str:
    """Build SQL for the risk tier breakdown for each value of `report_expr`."""
    return f"""(
        SELECT CAST(row_number() OVER (
                PARTITION BY report ORDER BY c_mktsegment NULLS LAST, churn_risk_tier
            ) AS INT) AS seq, *
        FROM (
            SELECT {report_expr} AS report, c_mktsegment, state AS churn_risk_tier,
                count(*) AS customers, sum(revenue) AS revenue_at_risk
            FROM {CHURNED} GROUP BY ALL))"""


def alerts(report_expr: str = "0", share: str = "20.5", silence: str = "510") -> str:
    """Build SQL for the ordered alerts, or a no-anomalies row, for each value of `report_expr`."""
    reports = (
        "SELECT 0 AS report"
        if report_expr == "0"
        else "SELECT DISTINCT report FROM summary"
    )
    return f"""(
        WITH summary AS {segments(report_expr)},
        fired AS (
            SELECT report, seq, c_mktsegment, 'share' AS rule, pct_of_total_risk AS observed,
                {share} AS threshold,
                'ALERT: ' || coalesce(c_mktsegment, 'NULL') || ' segment exceeds risk threshold at '
                || pct_of_total_risk || '% of total revenue at risk.' AS message
            FROM summary WHERE pct_of_total_risk > {share}
            UNION ALL
            SELECT report, seq, c_mktsegment, 'silence', avg_days_silent, {silence},
                'ALERT: ' || coalesce(c_mktsegment, 'NULL') || ' customers have been silent for '
                || avg_days_silent || ' days on average - exceeds {silence} day threshold.'
            FROM summary WHERE avg_days_silent > {silence})
        SELECT report,
            CAST(row_number() OVER (PARTITION BY report ORDER BY seq, rule) AS INT) AS seq,
            c_mktsegment, rule, CAST(observed AS DECIMAL(18, 2)) AS observed,
            CAST(threshold AS DECIMAL(18, 2)) AS threshold, message
        FROM fired
        UNION ALL
        SELECT report, 1, NULL, 'none', NULL, NULL,
            'No anomalies detected. All segments within normal parameters.'
        FROM ({reports} EXCEPT SELECT report FROM fired))"""
