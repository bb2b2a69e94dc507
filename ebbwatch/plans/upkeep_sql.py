"""DuckDB SQL reference queries for the results of `plans.upkeep`."""

from ebbwatch.plans.year_end_sql import ANCHOR, CHURNED, activity, orders_through, state

SOURCE_CONTRACT = """
SELECT o_orderkey, o_custkey, CAST(o_orderdate AS DATE) AS o_orderdate,
    TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)) AS o_totalprice,
    c_custkey IS NOT NULL AS customer_found, c_name, c_mktsegment
FROM orders LEFT JOIN customer ON c_custkey = o_custkey"""

ORDER_EXPORT_LOAD = r"""
WITH split AS (
    SELECT line_id, [trim(field, ' ') FOR field IN string_split(raw_line, '|')] AS f
    FROM order_export),
judged AS (
    SELECT *, CASE
        WHEN lower(f[1]) = 'o_orderkey' AND strlen(f[1]) = 10 THEN 'header'
        WHEN len(f) IS DISTINCT FROM 9 THEN 'bad_shape'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_key'
        WHEN NOT regexp_full_match(f[2], '[0-9]{0,18}') THEN 'bad_key'
        WHEN NOT regexp_full_match(f[4], '(-?[0-9]{1,16}(\.[0-9][0-9]?)?)?') THEN 'bad_price'
        WHEN f[5] = '' THEN 'ok'
        WHEN NOT regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date'
        WHEN f[5] < '0001' OR TRY_CAST(f[5] AS DATE) IS NULL THEN 'bad_date'
        ELSE 'ok' END AS status
    FROM split)
SELECT line_id, status,
    if(status = 'ok', TRY_CAST(f[1] AS BIGINT), NULL) AS o_orderkey,
    if(status = 'ok', TRY_CAST(f[2] AS BIGINT), NULL) AS o_custkey,
    if(status = 'ok', TRY_CAST(f[4] AS DECIMAL(18, 2)), NULL) AS o_totalprice,
    if(status = 'ok', TRY_CAST(f[5] AS DATE), NULL) AS o_orderdate
FROM judged"""

_QUALITY_CHECKS = (
    ("dw_customers", "null_segment", "c_mktsegment IS NULL"),
    (
        "dw_customers",
        "untidy_segment",
        "c_mktsegment = '' OR c_mktsegment <> trim(c_mktsegment, ' ') "
        "OR c_mktsegment GLOB '*[a-z]*'",
    ),
    ("dw_customers", "null_nation", "c_nationkey IS NULL"),
    (
        "dw_customers",
        "unknown_nation",
        "c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM territories)",
    ),
    ("dw_orders", "null_customer", "o_custkey IS NULL"),
    ("dw_orders", "null_date", "o_orderdate IS NULL"),
    ("dw_orders", "null_price", "o_totalprice IS NULL"),
    (
        "dw_orders",
        "unknown_customer",
        "o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM dw_customers)",
    ),
    ("dw_orders", "negative_price", "o_totalprice < 0"),
    ("dw_orders", "after_anchor", f"o_orderdate > {ANCHOR}"),
    ("dw_orders", "late_load", "CAST(o_loaded_at AS DATE) - o_orderdate > 7"),
)

INPUT_QUALITY_AUDIT = """
SELECT 'dw_orders' AS table_name, 'repeated_key' AS check_name,
    count(*) - count(DISTINCT o_orderkey) AS failed_rows, count(*) AS total_rows
FROM dw_orders""" + "".join(
    f" UNION ALL SELECT '{table}', '{check}', count(*) FILTER ({predicate}), count(*) FROM {table}"
    for table, check, predicate in _QUALITY_CHECKS
)

REVENUE_RECONCILIATION = f"""
SELECT CASE WHEN o_custkey IS NULL THEN 'NO_CUSTOMER' WHEN state IS NULL THEN 'UNKNOWN_CUSTOMER'
        WHEN state = 'NONE' THEN 'UNDATED' ELSE state END AS bucket,
    count(*) AS order_rows, count(DISTINCT o_custkey) AS customers, sum(o_totalprice) AS amount
FROM dw_orders LEFT JOIN {activity()} ON c_custkey = o_custkey GROUP BY ALL"""

_CLEANED_ORDERS = """(
    SELECT * FROM dw_orders QUALIFY row_number() OVER (
        PARTITION BY o_orderkey ORDER BY o_loaded_at DESC, o_totalprice DESC NULLS LAST,
            o_orderdate DESC NULLS LAST, o_custkey DESC NULLS LAST) = 1)"""

REPEATED_ORDER_IMPACT = f"""
SELECT c_custkey, was.orders - now.orders AS rows_removed, was.revenue AS revenue_before,
    now.revenue AS revenue_after, was.state AS state_before, now.state AS state_after
FROM {activity()} was JOIN {activity(_CLEANED_ORDERS)} now USING (c_custkey)
WHERE rows_removed > 0"""

_REPORTED_ORDERS = f"(SELECT * FROM {orders_through()} WHERE year(o_loaded_at) < 1999)"

LATE_ORDER_RESTATEMENT = f"""
SELECT c_custkey, now.c_mktsegment, was.state AS reported_state, now.state AS restated_state,
    was.revenue AS reported_revenue, now.revenue AS restated_revenue,
    now.orders - was.orders AS late_orders
FROM {activity(_REPORTED_ORDERS)} was JOIN {activity(orders_through())} now USING (c_custkey)
WHERE was.state <> now.state"""

ORDER_CHANGE_MERGE = """
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, 'unchanged' AS origin
FROM dw_orders WHERE o_orderkey NOT IN (SELECT o_orderkey FROM order_changes)
UNION ALL
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate,
    if(o_orderkey IN (SELECT o_orderkey FROM dw_orders), 'updated', 'inserted')
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY change_id DESC) = 1 AND op <> 'D'"""

CUSTOMER_CHANGE_MERGE = """
SELECT c_custkey, c_name, c_nationkey, c_mktsegment, c_acctbal, 'unchanged' AS origin
FROM dw_customers WHERE c_custkey NOT IN (SELECT c_custkey FROM customer_changes)
UNION ALL
SELECT edit.c_custkey, edit.c_name, edit.c_nationkey, edit.c_mktsegment, c_acctbal,
    if(filed.c_custkey IS NULL, 'inserted', 'updated')
FROM customer_changes edit LEFT JOIN dw_customers filed ON filed.c_custkey = edit.c_custkey
QUALIFY op <> 'D' AND row_number() OVER (
    PARTITION BY edit.c_custkey ORDER BY changed_at DESC, change_id DESC) = 1"""

ACTIVITY_CORRECTION_REFRESH = f"""
WITH owners AS (SELECT o_custkey FROM dw_orders SEMI JOIN order_changes USING (o_orderkey))
SELECT o_custkey, count(*) AS total_orders, sum(o_totalprice) AS total_revenue,
    min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date,
    bool_or(origin <> 'unchanged') OR coalesce(o_custkey IN (SELECT * FROM owners), false)
        AS refreshed
FROM ({ORDER_CHANGE_MERGE}) WHERE o_custkey IS NOT NULL GROUP BY o_custkey"""

CUSTOMER_SEGMENT_HISTORY = """
WITH events AS (
    SELECT c_custkey, changed_at, op <> 'D' AS alive, if(op <> 'D', c_mktsegment, NULL) AS segment
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY c_custkey, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT c_custkey, NULL, true, c_mktsegment FROM dw_customers),
turns AS (
    SELECT * FROM events WINDOW life AS (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST)
    QUALIFY alive IS DISTINCT FROM lag(alive) OVER life
        OR segment IS DISTINCT FROM lag(segment) OVER life)
SELECT c_custkey, CAST(count(*) FILTER (alive) OVER life AS INT) AS version,
    segment AS c_mktsegment, changed_at AS valid_from, lead(changed_at) OVER life AS valid_to
FROM turns WINDOW life AS (PARTITION BY c_custkey ORDER BY changed_at NULLS FIRST) QUALIFY alive"""

SEGMENT_AT_LAST_ORDER = f"""
WITH placed AS (
    SELECT filed.c_mktsegment AS segment_on_file,
        if(change_id IS NULL, filed.c_mktsegment, edit.c_mktsegment) AS segment_then, revenue
    FROM {CHURNED} filed LEFT JOIN customer_changes edit
        ON edit.c_custkey = filed.c_custkey AND op <> 'D' AND changed_at < last_day + 1
    QUALIFY row_number() OVER (
        PARTITION BY filed.c_custkey ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT segment_on_file, segment_then, count(*) AS churned_customers, sum(revenue) AS revenue_at_risk
FROM placed GROUP BY ALL"""

WEEKLY_REFRESH_RUN = f"""
WITH runs AS (
    SELECT unnest(generate_series(
        TIMESTAMP '1999-02-15 08:00', TIMESTAMP '1999-03-29 08:00', INTERVAL 7 DAY)) AS run),
received AS (
    SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, o_loaded_at FROM dw_orders
    UNION ALL
    SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, TIMESTAMP '1999-03-01'
    FROM ({ORDER_EXPORT_LOAD}) WHERE status = 'ok'),
corrections AS (
    SELECT * FROM runs JOIN order_changes ON changed_at <= run
    QUALIFY row_number() OVER (PARTITION BY run, o_orderkey ORDER BY change_id DESC) = 1),
edits AS (
    SELECT * FROM runs JOIN customer_changes ON changed_at <= run
    QUALIFY row_number() OVER (
        PARTITION BY run, c_custkey ORDER BY changed_at DESC, change_id DESC) = 1),
placed AS (
    SELECT run, o_custkey AS c_custkey, o_totalprice, o_orderdate, 1 AS one
    FROM (FROM runs JOIN received ON o_loaded_at <= run)
    ANTI JOIN corrections USING (run, o_orderkey)
    UNION ALL
    SELECT run, o_custkey, o_totalprice, o_orderdate, 1 FROM corrections WHERE op <> 'D'),
accounts AS (
    SELECT run, c_custkey, c_mktsegment
    FROM (FROM runs, dw_customers) ANTI JOIN edits USING (run, c_custkey)
    UNION ALL
    SELECT run, c_custkey, c_mktsegment FROM edits WHERE op <> 'D'),
totals AS (
    SELECT CAST(run AS DATE) AS as_of, c_mktsegment, count(one) AS orders,
        sum(o_totalprice) AS revenue, CAST(run AS DATE) - max(o_orderdate) AS days
    FROM accounts LEFT JOIN placed USING (run, c_custkey) GROUP BY run, c_custkey, c_mktsegment)
SELECT as_of, c_mktsegment, {state()} AS risk_state, count(*) AS customers,
    CAST(sum(orders) AS BIGINT) AS total_orders, sum(revenue) AS total_revenue
FROM totals GROUP BY ALL"""
