"""DuckDB SQL reference queries for `plans.customers`."""

from ebbwatch.plans.year_end_sql import ANCHOR, CHURNED, activity, orders_through

_ACTIVITY_COLUMNS = """c_custkey, c_name, c_mktsegment, orders AS total_orders,
    revenue AS total_revenue, last_day AS last_order_date, first_day AS first_order_date,
    days AS days_since_last_order"""


def _union_null_orderings_sql(columns: str, condition: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {nulls == "FIRST"} AS nulls_first,
            CAST(row_number() OVER (ORDER BY revenue DESC NULLS {nulls}, c_custkey) AS INT) AS seq,
            {columns}
        FROM {activity()} WHERE {condition} QUALIFY seq <= 20"""
        for nulls in ("FIRST", "LAST")
    )


def _customer_lists_sql(
    tables: str, as_of: str, cutoff: str, top_n: int, nulls: str
) -> str:
    activity_sql = f"""
        SELECT c_custkey, c_name, c_mktsegment, count(o_custkey) AS orders,
            sum(TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2))) AS revenue,
            CAST(max(o_orderdate) AS DATE) AS last_day, CAST(min(o_orderdate) AS DATE) AS first_day,
            DATE '{as_of}' - last_day AS days
        FROM {tables} ON o_custkey = c_custkey GROUP BY c_custkey, c_name, c_mktsegment"""
    conditions = {
        "lapsed": f"coalesce(last_day < DATE '{cutoff}', true)",
        "silent": "days > 300",
    }
    return " UNION ALL ".join(
        f"""SELECT DATE '{as_of}' AS as_of, '{name}' AS list_name,
            CAST(row_number() OVER (ORDER BY revenue DESC NULLS {nulls}, c_custkey) AS INT) AS seq,
            {_ACTIVITY_COLUMNS}
        FROM ({activity_sql}) WHERE {condition} QUALIFY seq <= {top_n}"""
        for name, condition in conditions.items()
    )


CUSTOMER_ACTIVITY = f"SELECT {_ACTIVITY_COLUMNS} FROM {activity()}"

NEVER_ORDERED = """
SELECT c_custkey, c_name, c_mktsegment FROM dw_customers
WHERE NOT EXISTS (SELECT 1 FROM dw_orders WHERE o_custkey = c_custkey)"""

LAPSED_CUSTOMERS = _union_null_orderings_sql(
    """c_custkey, c_name, c_mktsegment, last_day AS last_order_date, orders AS total_orders,
    revenue AS total_revenue""",
    "coalesce(year(last_day) < 1998, true)",
)

SILENT_CUSTOMERS = _union_null_orderings_sql(_ACTIVITY_COLUMNS, "days > 300")

CUSTOMER_LIST_RUN = f"""
{_customer_lists_sql("customer LEFT JOIN orders", "2001-08-01", "2001-02-01", 20, "FIRST")}
UNION ALL
{_customer_lists_sql("dw_customers LEFT JOIN dw_orders", "1999-03-31", "1998-10-01", 100, "LAST")}"""

CUSTOMER_RISK_TIERS = (
    f"SELECT {_ACTIVITY_COLUMNS}, state AS churn_risk_tier FROM {CHURNED}"
)

INACTIVITY_OVERLAP = f"""
SELECT c_mktsegment, orders > 0 AS has_orders, coalesce(year(last_day) < 1998, true) AS is_lapsed,
    coalesce(days > 300, false) AS is_silent, count(*) AS customers, sum(revenue) AS total_revenue
FROM {activity()} GROUP BY ALL"""

OUTREACH_LISTS = f"""
SELECT c_nationkey,
    CAST(row_number() OVER (PARTITION BY c_nationkey ORDER BY state, revenue DESC, c_custkey)
        AS INT) AS seq,
    c_custkey, c_name, c_phone, c_mktsegment, state AS churn_risk_tier, revenue AS total_revenue,
    days AS days_since_last_order
FROM {CHURNED} WHERE state <> 'LOW' QUALIFY seq <= 20"""

WEEKLY_TIER_CHANGES = f"""
SELECT c_custkey, now.c_name, now.c_mktsegment, was.state AS from_state, now.state AS to_state,
    now.revenue AS total_revenue, now.days AS days_since_last_order
FROM {activity(orders_through(f"{ANCHOR} - 7"), f"({ANCHOR} - 7)")} was
JOIN {activity(orders_through())} now USING (c_custkey)
WHERE was.state NOT IN ('NONE', now.state)"""

OVERDUE_CUSTOMERS = f"""
WITH gaps AS (
    SELECT o_custkey,
        o_orderdate - lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS gap
    FROM (SELECT DISTINCT o_custkey, o_orderdate FROM {orders_through()})),
usual AS (SELECT o_custkey, median(gap) AS median_gap FROM gaps GROUP BY ALL)
SELECT c_custkey, c_mktsegment, days AS days_since_last_order, revenue AS total_revenue, median_gap,
    coalesce(days > 2 * median_gap, false) AS is_overdue, last_day + 301 AS churn_date
FROM {activity(orders_through())} JOIN usual ON o_custkey = c_custkey
WHERE days <= 300 AND (is_overdue OR churn_date <= DATE '1999-01-31')"""

RFM_SCORES = f"""
SELECT c_custkey, days AS days_since_last_order, orders AS total_orders,
    coalesce(revenue, 0) AS total_revenue,
    CAST(1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // count(*) OVER () AS INT)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY coalesce(revenue, 0)) - 1) // count(*) OVER () AS INT)
        AS value_score
FROM {activity()} WHERE days IS NOT NULL"""

LINKED_ACCOUNT_RISK = f"""
WITH RECURSIVE contacts AS (
    SELECT c_custkey, 'phone' AS kind, regexp_replace(c_phone, '[^0-9]', '', 'g') AS contact
    FROM dw_customers
    UNION ALL
    SELECT c_custkey, 'address',
        translate(trim(c_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM dw_customers),
links AS (
    SELECT DISTINCT a.c_custkey AS here, b.c_custkey AS there
    FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''),
reach(account, member) AS (
    SELECT c_custkey, c_custkey FROM {CHURNED}
    UNION
    SELECT account, there FROM reach JOIN links ON here = member)
SELECT account AS c_custkey, min(member) AS group_id, count(*) AS group_size,
    max(last_day) AS group_last_order_date, {ANCHOR} - max(last_day) <= 300 AS still_buying
FROM reach JOIN {activity()} ON c_custkey = member GROUP BY account"""
