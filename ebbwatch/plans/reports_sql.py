"""DuckDB SQL equivalents of the queries in `plans.reports`, excluding free-form text."""

from collections.abc import Mapping

from ebbwatch.plans.year_end_sql import CHURNED, alerts, segments, tiers


def _format_currency(amount: str) -> str:
    dollars = f"format('{{:,}}', CAST(trunc(abs({amount})) AS HUGEINT))"
    cents = f"right(CAST({amount} AS VARCHAR), 3)"
    return f"coalesce('$' || if({amount} < 0, '-', '') || {dollars} || {cents}, 'NULL')"


def _format_text_table(relation: str, cells: Mapping[str, str]) -> str:
    """Build SQL that renders `relation` as one fixed-width text table per report.

    `cells` maps each header to its SQL expression. Count headers include a leading space.
    """
    select_exprs = ", ".join(
        f"coalesce(CAST({cell} AS VARCHAR), 'NULL') AS c{n}, "
        f"greatest({len(header)}, max(length(c{n})) OVER (PARTITION BY report))::INT AS w{n}"
        for n, (header, cell) in enumerate(cells.items())
    )
    header_exprs = ", ".join(
        f"lpad('{header}', max(w{n}), ' ')" for n, header in enumerate(cells)
    )
    row_exprs = ", ".join(f"lpad(c{n}, w{n}, ' ')" for n in range(len(cells)))
    return f"""(
        SELECT report, concat_ws(' ', {header_exprs}) || chr(10)
            || string_agg(concat_ws(' ', {row_exprs}), chr(10) ORDER BY seq) AS text
        FROM (SELECT report, seq, {select_exprs} FROM {relation}) GROUP BY report)"""


_SHARE = "coalesce(pct_of_total_risk || '%', 'NULL')"
_SEGMENT_CELLS = {
    "C_MKTSEGMENT": "c_mktsegment",
    " CHURNED_CUSTOMERS": "churned_customers",
    "REVENUE_AT_RISK": _format_currency("revenue_at_risk"),
    "AVG_CUSTOMER_VALUE": _format_currency("avg_customer_value"),
    " AVG_DAYS_SILENT": "avg_days_silent",
    "PCT_OF_TOTAL_RISK": _SHARE,
}
_TIER_CELLS = {
    "C_MKTSEGMENT": "c_mktsegment",
    "CHURN_RISK_TIER": "churn_risk_tier",
    " CUSTOMERS": "customers",
    "REVENUE_AT_RISK": _format_currency("revenue_at_risk"),
}

DISPLAY_TABLES = f"""
SELECT 'segment' AS section, c_mktsegment, NULL AS churn_risk_tier, churned_customers AS customers,
    {_format_currency("revenue_at_risk")} AS revenue_at_risk,
    {_format_currency("avg_customer_value")} AS avg_customer_value, {_SHARE} AS pct_of_total_risk
FROM {segments()}
UNION ALL
SELECT 'tier', c_mktsegment, churn_risk_tier, customers, {_format_currency("revenue_at_risk")}, NULL, NULL
FROM {tiers()}"""

TEXT_TABLES = f"""
SELECT report AS c_nationkey, 'segment' AS section, text
FROM {_format_text_table(segments("c_nationkey"), _SEGMENT_CELLS)}
UNION ALL
SELECT report, 'tier', text FROM {_format_text_table(tiers("c_nationkey"), _TIER_CELLS)}"""

TERRITORY_ALERT_LINES = f"""
SELECT report AS c_nationkey, string_agg(message, chr(10) ORDER BY seq) AS alerts
FROM {alerts("c_nationkey")} GROUP BY report"""

TERRITORY_FINDINGS = f"""
SELECT c_nationkey,
    string_agg(concat_ws(chr(10), heading, repeat('-', 60), text), repeat(chr(10), 2)
        ORDER BY place) AS findings
FROM (
    SELECT c_nationkey, if(section = 'segment', 1, 2) AS place,
        if(section = 'segment', 'SEGMENT CHURN SUMMARY', 'RISK TIER BREAKDOWN') AS heading, text
    FROM ({TEXT_TABLES})
    UNION ALL
    SELECT c_nationkey, 3, 'ANOMALY DETECTION', alerts FROM ({TERRITORY_ALERT_LINES}))
GROUP BY c_nationkey"""

TERRITORY_FIGURES = f"""
SELECT c_nationkey, count(*) AS churned_customers, sum(revenue) AS revenue_at_risk,
    count(*) FILTER (state = 'HIGH') AS high_customers,
    count(*) FILTER (state = 'MEDIUM') AS medium_customers,
    count(*) FILTER (state = 'LOW') AS low_customers,
    first(c_mktsegment ORDER BY exposure DESC NULLS LAST, c_mktsegment NULLS LAST) AS top_segment
FROM (
    SELECT *, sum(revenue) OVER (PARTITION BY c_nationkey, c_mktsegment) AS exposure FROM {CHURNED})
GROUP BY c_nationkey"""

_ADDRESSES = """(
    SELECT DISTINCT c_nationkey AS listed_for,
        translate(trim(recipient, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS recipient
    FROM report_recipients WHERE contains(recipient, '@'))"""

OUTBOX_ENVELOPES = f"""
SELECT c_nationkey, recipient, 'reports@head-office.example' AS sender,
    'Churn Risk Report - January 04, 1999' AS subject, alerts,
    'churn_report_1999-01-04_08-00.txt' AS attachment_name
FROM ({TERRITORY_ALERT_LINES}) JOIN {_ADDRESSES} ON listed_for IS NOT DISTINCT FROM c_nationkey"""

REPORT_DELIVERY_GAPS = f"""
SELECT c_nationkey, count(*) AS churned_customers, sum(revenue) AS revenue_at_risk, 0 AS recipients,
    'no_recipient' AS gap
FROM {CHURNED} ANTI JOIN {_ADDRESSES} ON listed_for IS NOT DISTINCT FROM c_nationkey
GROUP BY c_nationkey
UNION ALL
SELECT listed_for, 0, NULL, count(*), 'no_report'
FROM {_ADDRESSES} ANTI JOIN {CHURNED} ON listed_for IS NOT DISTINCT FROM c_nationkey
GROUP BY listed_for"""

REPORT_SINK_ROUNDTRIP = f"""
SELECT unnest(['1999-01-04_08-00', '1999-01-11_08-00']) AS run_stamp, c_nationkey,
    unnest(['Generated: January 04, 1999 at 08:00', 'Generated: January 11, 1999 at 08:00'])
        AS generated_line,
    findings
FROM ({TERRITORY_FINDINGS})"""

SCHEDULED_REPORT_RUNS = """
WITH runs AS (
    SELECT strftime(requested_at, 'churn_report_%Y-%m-%d_%H-%M.txt') AS file_name, run_id,
        CAST(requested_at AS DATE) AS as_of, requested_at
    FROM run_requests
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY requested_at DESC, run_id DESC) = 1),
churned AS (
    SELECT run_id, sum(o_totalprice) AS revenue, as_of - max(o_orderdate) AS days
    FROM dw_customers JOIN dw_orders ON o_custkey = c_custkey
    JOIN runs ON o_loaded_at <= requested_at AND o_orderdate <= as_of
    GROUP BY run_id, as_of, c_custkey HAVING days > 300)
SELECT file_name, run_id, as_of, count(days) AS churned_customers, sum(revenue) AS revenue_at_risk,
    count(*) FILTER (days > 400 AND revenue > 1500000) AS high_customers
FROM runs LEFT JOIN churned USING (run_id) GROUP BY ALL"""

_FIRST_CHOICES = """(
    SELECT *, body ->> '$.choices[0].finish_reason' AS finish_reason,
        CASE WHEN json_type(body, '$.choices[0].message.content') = 'VARCHAR'
            THEN nullif(body ->> '$.choices[0].message.content', '') END AS content
    FROM (SELECT *, CASE WHEN json_valid(reply) THEN reply END AS body FROM summary_calls))"""

SUMMARY_REPLY_INTAKE = rf"""
WITH chosen AS (
    SELECT report_id, call_id, content AS summary, finish_reason,
        CAST(len(regexp_extract_all(content, '[^ \t\r\n]+')) AS INT) AS words
    FROM {_FIRST_CHOICES} WHERE http_status = 200 AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY called_at DESC, call_id DESC) = 1)
SELECT report_id, attempts, call_id, summary, words,
    CASE WHEN call_id IS NULL THEN 'missing' WHEN finish_reason = 'length' THEN 'truncated'
        WHEN words BETWEEN 250 AND 300 THEN 'ok' ELSE 'off_length' END AS status
FROM (SELECT report_id, count(*) AS attempts FROM summary_calls GROUP BY ALL)
LEFT JOIN chosen USING (report_id)"""


def _fact_check_sql(metric: str) -> str:
    return f"""CAST({metric} AS DOUBLE) AS claimed_{metric}, actual_{metric},
    CASE WHEN {metric} IS NULL OR actual_{metric} IS NULL THEN 'unchecked'
        WHEN abs({metric} - actual_{metric}) * 20 <= abs(actual_{metric}) THEN 'ok'
        WHEN {metric} > actual_{metric} THEN 'overstated' ELSE 'understated' END AS {metric}_verdict"""


_NUMBER_PATTERN = r"([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"

SUMMARY_FACT_CHECK = rf"""
WITH claims AS (
    SELECT call_id,
        TRY_CAST(replace(regexp_extract(content, '\${_NUMBER_PATTERN}', 1), ',', '') AS DECIMAL(26, 6))
        * CASE lower(regexp_extract(content, '(?i)\${_NUMBER_PATTERN}( thousand| million| billion)?', 2))
            WHEN ' thousand' THEN 1000 WHEN ' million' THEN 1000000
            WHEN ' billion' THEN 1000000000 ELSE 1 END AS revenue,
        TRY_CAST(replace(regexp_extract(content, '{_NUMBER_PATTERN} customers', 1), ',', '')
            AS DECIMAL(26, 6)) AS customers,
        list_sum([f.amount FOR f IN figures]) AS actual_revenue,
        CAST(list_sum([f.accounts FOR f IN figures]) AS BIGINT) AS actual_customers
    FROM {_FIRST_CHOICES} WHERE content IS NOT NULL)
SELECT call_id, {_fact_check_sql("revenue")}, {_fact_check_sql("customers")} FROM claims"""
