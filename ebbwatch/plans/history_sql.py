"""DuckDB SQL equivalents of the queries in `plans.history`."""

from ebbwatch.plans.year_end_sql import (
    ANCHOR,
    activity,
    history,
    mondays,
    orders_through,
    segments,
)


def _churned_since(first_monday: str) -> str:
    return f"(SELECT * FROM {history(mondays(first_monday))} WHERE days > 300)"


_ORDER_DAYS = f"""(
    SELECT c_custkey, c_mktsegment, o_orderdate AS day, sum(o_totalprice) AS revenue,
        lead(o_orderdate) OVER (PARTITION BY c_custkey ORDER BY o_orderdate) AS next_day
    FROM dw_customers JOIN {orders_through()} ON o_custkey = c_custkey
    GROUP BY c_custkey, c_mktsegment, o_orderdate)"""

WEEKLY_SNAPSHOTS = f"""
SELECT as_of, c_custkey, c_mktsegment, orders AS total_orders, revenue AS total_revenue,
    last_day AS last_order_date, days AS days_since_last_order, state AS churn_risk_tier
FROM {_churned_since("1998-01-05")}"""

_ORDERS_KNOWN_AT_Q3_END = """(
    SELECT * FROM dw_orders
    WHERE o_orderdate <= DATE '1998-09-30' AND o_loaded_at < TIMESTAMP '1998-10-01')"""

RESULT_SINK_ROUNDTRIP = f"""
SELECT DATE '1998-09-30' AS as_of, c_custkey, c_mktsegment, revenue AS total_revenue,
    days AS days_since_last_order
FROM {activity(_ORDERS_KNOWN_AT_Q3_END, "DATE '1998-09-30'")} WHERE days > 300
UNION ALL
SELECT {ANCHOR}, c_custkey, c_mktsegment, revenue, days
FROM {activity(orders_through())} WHERE days > 300"""

WEEKLY_SEGMENT_TREND = f"""
WITH summary AS {segments("as_of", _churned_since("1992-12-28"))}
SELECT now.report AS as_of, now.c_mktsegment, now.churned_customers, now.revenue_at_risk,
    now.avg_days_silent, now.pct_of_total_risk,
    now.churned_customers - coalesce(was.churned_customers, 0) AS customer_change
FROM summary now LEFT JOIN summary was
    ON was.report = now.report - 7 AND was.c_mktsegment IS NOT DISTINCT FROM now.c_mktsegment
WHERE now.report >= DATE '1993-01-04'"""

ALERT_EPISODES = f"""
WITH trend AS ({WEEKLY_SEGMENT_TREND}),
fired AS (
    SELECT as_of, c_mktsegment, 'share' AS rule, pct_of_total_risk AS observed
    FROM trend WHERE pct_of_total_risk > 20.5
    UNION ALL
    SELECT as_of, c_mktsegment, 'silence', avg_days_silent FROM trend WHERE avg_days_silent > 510),
marked AS (
    SELECT *, lag(as_of) OVER weekly IS DISTINCT FROM as_of - 7 AS is_new
    FROM fired WINDOW weekly AS (PARTITION BY c_mktsegment, rule ORDER BY as_of)),
started AS (
    SELECT *, max(as_of) FILTER (is_new) OVER weekly AS first_week
    FROM marked WINDOW weekly AS (PARTITION BY c_mktsegment, rule ORDER BY as_of))
SELECT c_mktsegment, rule, first_week, max(as_of) AS last_week, CAST(count(*) AS INT) AS weeks,
    CAST(max(observed) AS DECIMAL(18, 2)) AS peak, max(as_of) = DATE '1998-12-28' AS is_open
FROM started GROUP BY ALL"""

SEGMENT_TREND_ANOMALIES = f"""
WITH newly AS (
    SELECT as_of, c_mktsegment, count(*) AS n
    FROM {_churned_since("1997-10-06")} WHERE days <= 307 GROUP BY ALL
    UNION ALL
    SELECT unnest((SELECT list(as_of) FROM {mondays("1997-10-06")})), c_mktsegment, 0
    FROM (SELECT DISTINCT c_mktsegment FROM dw_customers)),
counts AS (SELECT as_of, c_mktsegment, max(n) AS newly_churned FROM newly GROUP BY ALL),
compared AS (
    SELECT *, avg(newly_churned) OVER baseline AS baseline_mean,
        stddev_samp(newly_churned) OVER baseline AS baseline_stddev,
        (newly_churned - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
    FROM counts WINDOW baseline AS (
        PARTITION BY c_mktsegment ORDER BY as_of ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(round(z_score, 9) > 3, false) AS is_anomaly
FROM compared WHERE year(as_of) = 1998"""

TIER_TRANSITIONS = f"""
WITH states AS {history(mondays("1997-12-29"))},
grid AS (
    SELECT c_custkey, unnest((SELECT list(as_of) FROM {mondays("1998-01-05")})) AS as_of
    FROM dw_customers)
SELECT grid.as_of, coalesce(was.state, 'NONE') AS from_state,
    coalesce(now.state, 'NONE') AS to_state,
    count(*) AS customers, sum(now.revenue) AS total_revenue
FROM grid
LEFT JOIN states now ON now.c_custkey = grid.c_custkey AND now.as_of = grid.as_of
LEFT JOIN states was ON was.c_custkey = grid.c_custkey AND was.as_of = grid.as_of - 7
GROUP BY ALL"""

WEEKLY_RISK_BRIDGE = f"""
WITH churned AS {_churned_since("1997-12-29")},
pairs AS (
    SELECT coalesce(now.as_of, was.as_of + 7) AS as_of,
        coalesce(now.c_mktsegment, was.c_mktsegment) AS c_mktsegment,
        was.as_of IS NOT NULL AS opens, now.as_of IS NOT NULL AS closes,
        was.revenue AS old, now.revenue AS new
    FROM churned now FULL JOIN churned was
        ON was.c_custkey = now.c_custkey AND was.as_of = now.as_of - 7)
SELECT as_of, c_mktsegment,
    count(*) FILTER (opens) AS opening_customers, count(*) FILTER (NOT opens) AS entered_customers,
    count(*) FILTER (NOT closes) AS returned_customers,
    count(*) FILTER (closes) AS closing_customers,
    coalesce(sum(old), 0) AS opening_revenue,
    coalesce(sum(new) FILTER (NOT opens), 0) AS entered_revenue,
    coalesce(sum(old) FILTER (NOT closes), 0) AS returned_revenue,
    coalesce(sum(new), 0) AS closing_revenue
FROM pairs WHERE year(as_of) = 1998 GROUP BY ALL"""

SILENCE_SPELLS = f"""
SELECT c_custkey, c_mktsegment, day AS last_order_date, next_day AS return_date,
    coalesce(next_day, {ANCHOR}) - day AS silent_days, sum(revenue) OVER days AS revenue_before,
    lead(revenue) OVER days AS return_revenue
FROM {_ORDER_DAYS} WINDOW days AS (PARTITION BY c_custkey ORDER BY day) QUALIFY silent_days > 300"""

SILENCE_THRESHOLD_SWEEP = f"""
WITH buyers AS {activity(orders_through())},
order_days AS {_ORDER_DAYS},
counts AS (
    SELECT CAST(t AS INT) AS threshold_days,
        (SELECT count(*) FROM buyers WHERE days > t) AS churned_customers,
        (SELECT sum(revenue) FROM buyers WHERE days > t) AS revenue_at_risk,
        (SELECT count(*) FROM order_days WHERE next_day - day > t) AS ended_silences
    FROM generate_series(30, 720, 30) AS candidates(t))
SELECT *, ended_silences / nullif(ended_silences + churned_customers, 0) AS return_rate
FROM counts"""

TIER_WIN_BACK_RATES = f"""
WITH since AS (
    SELECT o_custkey, min(o_orderdate) - DATE '1997-12-31' AS wait, sum(o_totalprice) AS spent
    FROM dw_orders WHERE year(o_orderdate) = 1998 GROUP BY ALL)
SELECT c_mktsegment, state AS churn_risk_tier, count(*) AS customers,
    count(wait) AS returned_customers, count(wait) / count(*) AS return_rate,
    sum(spent) AS recovered_revenue, median(wait) AS median_days_to_return
FROM {history("(SELECT DATE '1997-12-31' AS as_of)")} LEFT JOIN since ON o_custkey = c_custkey
WHERE days > 300 GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH known AS (SELECT * FROM {orders_through()} JOIN dw_customers ON o_custkey = c_custkey),
members AS (
    SELECT c_custkey, CAST(date_trunc('quarter', min(o_orderdate)) AS DATE) AS cohort
    FROM known GROUP BY ALL),
offsets AS (
    SELECT *, unnest(generate_series(0, date_diff('quarter', cohort, {ANCHOR}))) AS later
    FROM members),
quarters AS (
    SELECT *, CAST(cohort + to_months(3 * later) AS DATE) AS opens,
        CAST(cohort + to_months(3 * later + 3) AS DATE) - 1 AS closes
    FROM offsets),
member_quarters AS (
    SELECT cohort, later, c_custkey, max(o_orderdate) >= opens AS bought,
        sum(o_totalprice) FILTER (o_orderdate >= opens) AS spent,
        closes - max(o_orderdate) > 300 AS churned
    FROM quarters JOIN known USING (c_custkey) WHERE o_orderdate <= closes
    GROUP BY cohort, later, c_custkey, opens, closes)
SELECT cohort, CAST(later AS INT) AS quarter_offset, count(*) AS cohort_size,
    count(*) FILTER (bought) AS buying_customers, coalesce(sum(spent), 0) AS revenue,
    count(*) FILTER (churned) AS churned_customers,
    count(*) FILTER (NOT churned) / count(*) AS retention_rate
FROM member_quarters GROUP BY ALL"""

NET_REVENUE_RETENTION = """
WITH spend AS (
    SELECT order_year, c_custkey, c_mktsegment,
        greatest(sum(o_totalprice) FILTER (year(o_orderdate) < order_year), 0) AS was,
        greatest(sum(o_totalprice) FILTER (year(o_orderdate) = order_year), 0) AS now
    FROM dw_customers JOIN dw_orders ON o_custkey = c_custkey
    JOIN generate_series(1993, 1998) AS years(order_year)
        ON year(o_orderdate) BETWEEN order_year - 1 AND order_year
    GROUP BY ALL)
SELECT CAST(order_year AS INT) AS order_year, c_mktsegment, sum(was) AS prior_revenue,
    sum(if(now = 0, was, 0)) AS lost,
    sum(if(now > 0, greatest(was - now, 0), 0)) AS contraction,
    sum(if(was > 0, greatest(now - was, 0), 0)) AS expansion,
    sum(if(was = 0, now, 0)) AS gained, sum(now) AS current_revenue,
    CAST(sum(if(was > 0, now, 0)) AS DOUBLE) / nullif(sum(was), 0) AS net_retention
FROM spend WHERE was > 0 OR now > 0 GROUP BY ALL"""

CUSTOMER_SURVIVAL = f"""
WITH lives AS (
    SELECT c_custkey, c_mktsegment, min(day) AS born,
        min(day + 301) FILTER (day + 301 < coalesce(next_day, {ANCHOR} + 1)) AS churns
    FROM {_ORDER_DAYS} GROUP BY ALL),
durations AS (
    SELECT c_mktsegment, coalesce(churns, {ANCHOR}) - born AS duration, churns FROM lives),
steps AS (
    SELECT c_mktsegment, duration AS tenure_days,
        (SELECT count(*) FROM durations peer WHERE peer.duration >= durations.duration
            AND peer.c_mktsegment IS NOT DISTINCT FROM durations.c_mktsegment) AS at_risk,
        count(*) AS churned
    FROM durations WHERE churns IS NOT NULL GROUP BY c_mktsegment, duration)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY c_mktsegment ORDER BY tenure_days)
    AS survival
FROM steps"""

_QUARTER_ENDS = """(
    SELECT CAST(unnest(['1997-12-31', '1998-03-31', '1998-06-30', '1998-09-30', '1998-12-31'])
    AS DATE) AS as_of)"""

TIER_FORECAST = f"""
WITH RECURSIVE states AS (
    SELECT *, lead(state) OVER (PARTITION BY c_custkey ORDER BY as_of) AS next_state
    FROM {history(_QUARTER_ENDS)}),
every_state AS (
    SELECT c_mktsegment, unnest(['ACTIVE', 'HIGH', 'MEDIUM', 'LOW']) AS state
    FROM (SELECT DISTINCT c_mktsegment FROM states)),
seen AS (
    SELECT c_mktsegment, state, next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY c_mktsegment, state) AS chance
    FROM states WHERE next_state IS NOT NULL GROUP BY c_mktsegment, state, next_state),
chances AS (
    SELECT * FROM seen
    UNION ALL
    SELECT *, state, 1 FROM (SELECT * FROM every_state EXCEPT SELECT c_mktsegment, state FROM seen)
    UNION ALL
    SELECT *, state, 0 FROM every_state),
now AS (
    SELECT c_mktsegment, state, 1 AS heads FROM states WHERE as_of = {ANCHOR}
    UNION ALL
    SELECT *, 0 FROM every_state),
projected(c_mktsegment, quarters_ahead, risk_state, expected_customers) AS (
    SELECT c_mktsegment, 0, state, CAST(sum(heads) AS DOUBLE) FROM now GROUP BY ALL
    UNION ALL
    SELECT p.c_mktsegment, quarters_ahead + 1, next_state, sum(expected_customers * chance)
    FROM projected p JOIN chances c
        ON c.c_mktsegment IS NOT DISTINCT FROM p.c_mktsegment AND state = risk_state
    WHERE quarters_ahead < 8 GROUP BY ALL)
SELECT * FROM projected WHERE quarters_ahead > 0"""
