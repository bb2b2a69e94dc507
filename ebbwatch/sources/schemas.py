"""Declared schemas of the input tables, as column names mapped to Spark SQL types."""

from collections.abc import Container, Iterable, Mapping

Schema = Mapping[str, str]

PRICE = "decimal(18,2)"

CUSTOMERS = {
    "c_custkey": "bigint",
    "c_name": "string",
    "c_address": "string",
    "c_nationkey": "bigint",
    "c_phone": "string",
    "c_acctbal": PRICE,
    "c_mktsegment": "string",
    "c_comment": "string",
}
ORDERS = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": PRICE,
    "o_orderdate": "date",
    "o_orderpriority": "string",
    "o_clerk": "string",
    "o_shippriority": "int",
    "o_comment": "string",
    "o_loaded_at": "timestamp_ntz",
}
ORDER_CHANGES = {
    "change_id": "bigint",
    "op": "string",
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_totalprice": PRICE,
    "o_orderdate": "date",
    "changed_at": "timestamp_ntz",
}
CUSTOMER_CHANGES = {
    "change_id": "bigint",
    "op": "string",
    "c_custkey": "bigint",
    "c_name": "string",
    "c_nationkey": "bigint",
    "c_mktsegment": "string",
    "changed_at": "timestamp_ntz",
}
ORDER_EXPORT = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
SUMMARY_CALLS = {
    "call_id": "bigint",
    "report_id": "bigint",
    "called_at": "timestamp_ntz",
    "figures": f"array<struct<segment:string,accounts:bigint,amount:{PRICE}>>",
    "http_status": "int",
    "reply": "string",
}
TERRITORIES = {"n_nationkey": "bigint", "n_name": "string", "r_name": "string"}
REPORT_RECIPIENTS = {"c_nationkey": "bigint", "recipient": "string"}
RUN_REQUESTS = {
    "run_id": "bigint",
    "run_kind": "string",
    "requested_at": "timestamp_ntz",
}
RISK_POLICIES = {
    "policy_name": "string",
    "as_of": "date",
    "silent_days": "int",
    "high_days": "int",
    "high_revenue": PRICE,
    "medium_min_days": "int",
    "medium_max_days": "int",
    "medium_revenue": PRICE,
    "share_alert_pct": "decimal(18,2)",
    "silence_alert_days": "int",
}

TABLES: Mapping[str, Schema] = {
    "dw_customers": CUSTOMERS,
    "dw_orders": ORDERS,
    "order_changes": ORDER_CHANGES,
    "customer_changes": CUSTOMER_CHANGES,
    "order_export": ORDER_EXPORT,
    "summary_calls": SUMMARY_CALLS,
    "territories": TERRITORIES,
    "report_recipients": REPORT_RECIPIENTS,
    "run_requests": RUN_REQUESTS,
    "risk_policies": RISK_POLICIES,
}

# Minimum set of source columns needed for the churn report.
CUSTOMER_CORE_COLUMNS = ("c_custkey", "c_name", "c_mktsegment")
ORDER_CORE_COLUMNS = ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
# Columns required to identify each order and its customer, amount and date.
REQUIRED_COLUMNS = {
    "dw_customers": ("c_custkey",),
    "dw_orders": ORDER_CORE_COLUMNS,
    "order_changes": ("change_id", "op", *ORDER_CORE_COLUMNS),
}
# Descriptive attributes, which may legitimately be null in every row.
DESCRIPTIVE_COLUMNS = (
    *(column for column in CUSTOMERS if column != "c_custkey"),
    *(
        column
        for column in ORDERS
        if column not in (*ORDER_CORE_COLUMNS, "o_loaded_at")
    ),
)


class SourceError(ValueError):
    """Raised when an input source is invalid."""


def require_columns(
    table_name: str, required: Iterable[str], available: Container[str]
) -> None:
    missing = [column for column in required if column not in available]
    if missing:
        raise SourceError(f"{table_name} lacks required columns: {', '.join(missing)}")


def subset_schema(schema: Schema, *columns: str) -> Schema:
    """Return a schema containing only `columns`, in the given order."""
    return {column: schema[column] for column in columns}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in schema.items())
