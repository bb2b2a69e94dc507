"""DuckDB SQL queries that compute the ground truth for evaluating `plans.estimates`."""

from ebbwatch.plans.year_end_sql import activity, history, mondays

EXACT_ACTIVE_CUSTOMERS = f"""
SELECT as_of, c_mktsegment, count(*) AS order_rows, count(DISTINCT c_custkey) AS active_customers
FROM dw_customers JOIN dw_orders ON o_custkey = c_custkey
JOIN {mondays("1993-01-04")} ON o_orderdate BETWEEN as_of - 300 AND as_of GROUP BY ALL"""

SORTED_MEASURES = f"""
SELECT c_mktsegment, measure, list(value ORDER BY value) AS sorted_values
FROM (
    SELECT c_mktsegment, unnest(['revenue', 'days']) AS measure, unnest([revenue, days]) AS value
    FROM {activity()})
WHERE value IS NOT NULL GROUP BY ALL"""

APPROX_HEAVY_BUYERS = """
SELECT o_custkey, count(*) AS estimated_orders,
    (SELECT count(o_custkey) FROM dw_orders) AS total_rows
FROM dw_orders WHERE o_custkey IS NOT NULL
GROUP BY o_custkey HAVING estimated_orders > 0.003 * total_rows"""

CHURN_OUTCOMES = f"""
SELECT c_custkey, days AS days_since_last_order,
    NOT EXISTS (SELECT 1 FROM dw_orders WHERE o_custkey = c_custkey
        AND o_orderdate > as_of AND year(o_orderdate) = 1998) AS did_churn
FROM {history("(SELECT DATE '1998-03-05' AS as_of)")} WHERE days <= 300"""

WIN_BACK_OUTCOMES = f"""
SELECT c_custkey, days AS days_since_last_order, revenue AS total_revenue,
    EXISTS (SELECT 1 FROM dw_orders WHERE o_custkey = c_custkey
        AND o_orderdate > as_of AND year(o_orderdate) = 1998) AS did_return
FROM {history("(SELECT DATE '1998-06-30' AS as_of)")} WHERE days > 300"""

YEARLY_REVENUE = """
SELECT c_custkey, coalesce(sum(o_totalprice) FILTER (year(o_orderdate) = 1997), 0) AS prior_revenue,
    coalesce(sum(o_totalprice) FILTER (year(o_orderdate) = 1998), 0) AS actual_revenue
FROM dw_customers JOIN dw_orders ON o_custkey = c_custkey
GROUP BY c_custkey HAVING year(min(o_orderdate)) <= 1997"""
