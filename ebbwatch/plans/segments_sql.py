"""DuckDB SQL equivalents of the queries in `plans.segments`."""

from ebbwatch.plans.year_end_sql import (
    CHURNED,
    activity,
    alerts,
    percent,
    segments,
    tiers,
)

SEGMENT_RISK = f"SELECT * EXCLUDE (report) FROM {segments()}"

TIER_BREAKDOWN = f"SELECT * EXCLUDE (report) FROM {tiers()}"

TIER_DISTRIBUTION = f"""
SELECT *, {percent("customers", "sum(customers) OVER peers")} AS pct_of_customers,
    {percent("revenue_at_risk", "sum(revenue_at_risk) OVER peers")} AS pct_of_revenue
FROM (
    SELECT false AS is_total, c_mktsegment, state AS churn_risk_tier, count(*) AS customers,
        sum(revenue) AS revenue_at_risk
    FROM {CHURNED} GROUP BY ALL
    UNION ALL
    SELECT true, NULL, state, count(*), sum(revenue) FROM {CHURNED} GROUP BY state)
WINDOW peers AS (PARTITION BY is_total, c_mktsegment)"""

RISK_TOTALS = f"""
SELECT false AS is_total, c_nationkey, count(*) AS customers, sum(revenue) AS revenue_at_risk
FROM {CHURNED} GROUP BY c_nationkey
UNION ALL
SELECT true, NULL, count(*), sum(revenue) FROM {CHURNED}"""

SEGMENT_RANKING = f"""
SELECT report AS c_nationkey, c_mktsegment, revenue_at_risk, seq AS risk_rank,
    {percent("sum(revenue_at_risk) OVER leaders", "sum(revenue_at_risk) OVER everyone")}
        AS cumulative_pct
FROM {segments("c_nationkey")}
WINDOW leaders AS (PARTITION BY report ORDER BY seq), everyone AS (PARTITION BY report)"""

TERRITORY_RISK_ROLLUP = f"""
WITH placed AS (
    SELECT coalesce(r_name, 'UNKNOWN') AS r_name, coalesce(n_name, 'UNKNOWN') AS n_name,
        c_mktsegment, revenue
    FROM {CHURNED} LEFT JOIN territories ON n_nationkey = c_nationkey),
levels AS (
    SELECT 'segment' AS rollup_level, r_name, n_name, c_mktsegment, count(*) AS churned_customers,
        sum(revenue) AS revenue_at_risk,
        sum(sum(revenue)) OVER (PARTITION BY r_name, n_name) AS parent
    FROM placed GROUP BY r_name, n_name, c_mktsegment
    UNION ALL
    SELECT 'territory', r_name, n_name, NULL, count(*), sum(revenue),
        sum(sum(revenue)) OVER (PARTITION BY r_name)
    FROM placed GROUP BY r_name, n_name
    UNION ALL
    SELECT 'region', r_name, NULL, NULL, count(*), sum(revenue), (SELECT sum(revenue) FROM placed)
    FROM placed GROUP BY r_name
    UNION ALL
    SELECT 'total', NULL, NULL, NULL, count(*), sum(revenue), NULL FROM placed HAVING count(*) > 0)
SELECT * EXCLUDE (parent), {percent("revenue_at_risk", "parent")} AS pct_of_parent FROM levels"""

RISK_CONCENTRATION = f"""
WITH ranked AS (
    SELECT revenue, row_number() OVER (ORDER BY revenue DESC, c_custkey) AS r, count(*) OVER () AS n
    FROM {CHURNED} WHERE revenue IS NOT NULL),
curve AS (
    SELECT CAST(ceil(100 * r / n) AS INT) AS top_percent, count(*) AS customers,
        sum(revenue) AS revenue_at_risk, min(revenue) AS min_revenue
    FROM ranked GROUP BY ALL)
SELECT *, {percent("sum(revenue_at_risk) OVER so_far", "sum(revenue_at_risk) OVER ()")}
    AS cumulative_pct
FROM curve WINDOW so_far AS (ORDER BY top_percent)"""

SEGMENT_CHURN_RATES = f"""
WITH buyers AS (
    SELECT c_mktsegment, days > 300 AS churned FROM {activity()} WHERE days IS NOT NULL),
counts AS (
    SELECT c_mktsegment, count(*) AS buyers, count(*) FILTER (churned) AS churned_customers,
        (SELECT count(*) FILTER (churned) / count(*) FROM buyers) AS p
    FROM buyers GROUP BY c_mktsegment),
tested AS (
    SELECT * EXCLUDE (p), churned_customers / buyers AS churn_rate, buyers * p AS expected_churned,
        (churned_customers - buyers * p) / nullif(sqrt(buyers * p * (1 - p)), 0) AS z_score
    FROM counts)
SELECT *, sum(z_score * z_score) OVER () AS chi_square FROM tested"""

SEGMENT_ALERTS = f"SELECT * EXCLUDE (report) FROM {alerts()}"

SEGMENT_ALERTS_ALL_CLEAR = (
    f"SELECT * EXCLUDE (report) FROM {alerts(share='75', silence='2600')}"
)

TERRITORY_ALERTS = (
    f"SELECT * RENAME (report AS c_nationkey) FROM {alerts('c_nationkey')}"
)

_CHURNED_BY_POLICY = f"""(
    SELECT p.*, c_mktsegment, revenue, as_of - last_day AS days
    FROM risk_policies p JOIN {activity()} ON as_of - last_day > silent_days)"""

POLICY_ALERTS = f"""
WITH summary AS (
    SELECT * FROM {segments("policy_name", _CHURNED_BY_POLICY)}
    JOIN risk_policies ON policy_name = report),
fired AS (
    SELECT policy_name, c_mktsegment, 'share' AS rule, pct_of_total_risk AS observed,
        share_alert_pct AS threshold
    FROM summary WHERE pct_of_total_risk > share_alert_pct
    UNION ALL
    SELECT policy_name, c_mktsegment, 'silence', avg_days_silent, silence_alert_days
    FROM summary WHERE avg_days_silent > silence_alert_days)
SELECT policy_name, c_mktsegment, coalesce(rule, 'none') AS rule,
    CAST(observed AS DECIMAL(18, 2)) AS observed, CAST(threshold AS DECIMAL(18, 2)) AS threshold
FROM risk_policies LEFT JOIN fired USING (policy_name)"""

POLICY_COMPARISON = f"""
WITH scored AS (
    SELECT policy_name, revenue, days,
        CASE WHEN days > high_days AND revenue > high_revenue THEN 'HIGH'
            WHEN days >= medium_min_days AND days <= medium_max_days AND revenue > medium_revenue
                THEN 'MEDIUM'
            ELSE 'LOW' END AS churn_risk_tier
    FROM {_CHURNED_BY_POLICY})
SELECT policy_name, churn_risk_tier, count(days) AS customers, sum(revenue) AS revenue_at_risk
FROM (SELECT policy_name, unnest(['HIGH', 'MEDIUM', 'LOW']) AS churn_risk_tier FROM risk_policies)
LEFT JOIN scored USING (policy_name, churn_risk_tier) GROUP BY ALL"""
