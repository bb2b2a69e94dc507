"""Faults in the inputs, and what they do to the report."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    struct,
    to_date,
    when,
)

from ebbwatch.functions.calendars import days_since
from ebbwatch.functions.numeric import money_sum, coalesce_zero
from ebbwatch.functions.rules import risk_state
from ebbwatch.operators.activity import (
    join_customers,
    totals_by_view,
    risk_state_for_view,
)
from ebbwatch.operators.risk import sum_columns
from ebbwatch.policy import STANDARD, ChurnPolicy

LATE_LOAD_DAYS = 7

_LOAD_PRECEDENCE = ("o_loaded_at", "o_totalprice", "o_orderdate", "o_custkey")


def audit_inputs(
    customers: DataFrame,
    orders: DataFrame,
    territories: DataFrame,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """One row per check with the rows that fail it. A null fails only the checks for nulls."""
    segment = col("c_mktsegment")
    day = col("o_orderdate")
    customer_faults = _count_check_failures(
        customers,
        {
            "null_segment": segment.isNull(),
            "untidy_segment": segment.rlike(r"\A\z|\A | \z|[a-z]"),
            "null_nation": col("c_nationkey").isNull(),
        },
        foreign_key="c_nationkey",
        known=territories.select("n_nationkey"),
        unknown_check="unknown_nation",
    )
    order_faults = _count_check_failures(
        orders,
        {
            "null_customer": col("o_custkey").isNull(),
            "null_date": day.isNull(),
            "null_price": col("o_totalprice").isNull(),
            "negative_price": col("o_totalprice") < 0,
            "after_anchor": day > lit(policy.as_of),
            "late_load": datediff("o_loaded_at", day) > LATE_LOAD_DAYS,
        },
        foreign_key="o_custkey",
        known=customers.select("c_custkey"),
        unknown_check="unknown_customer",
    )
    repeats = orders.agg(
        lit("repeated_key").alias("check_name"),
        (count("*") - count_distinct("o_orderkey")).alias("failed_rows"),
        count("*").alias("total_rows"),
    )

    def of_table(name: str, faults: DataFrame) -> DataFrame:
        return faults.select(lit(name).alias("table_name"), *repeats.columns)

    return of_table("dw_customers", customer_faults).unionByName(
        of_table("dw_orders", order_faults.unionByName(repeats))
    )


def _count_check_failures(
    rows: DataFrame,
    checks: Mapping[str, Column],
    foreign_key: str,
    known: DataFrame,
    unknown_check: str,
) -> DataFrame:
    """Count per foreign key first, so that looking the key up joins one row per value."""
    key = col(foreign_key)
    per_key = rows.groupBy(key).agg(
        count("*").alias("total_rows"),
        *(count_if(failed).alias(name) for name, failed in checks.items()),
    )
    dangles = key.isNotNull() & col("known_key").isNull()
    names = [*checks, unknown_check]
    return (
        per_key.join(known.toDF("known_key"), key == col("known_key"), "left")
        .withColumn(unknown_check, when(dangles, col("total_rows")))
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in ("total_rows", *names))
        )
        .unpivot("total_rows", names, "check_name", "failed_rows")
    )


def reconcile_revenue(
    customers: DataFrame, orders: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Put every order row and cent in one bucket: a tier, active, or why it is left out."""
    totals = orders.groupBy("o_custkey").agg(
        count("*").alias("order_rows"),
        money_sum("o_totalprice").alias("amount"),
        days_since(F.max("o_orderdate"), policy.as_of).alias("days"),
    )
    bucket = (
        when(col("o_custkey").isNull(), "NO_CUSTOMER")
        .when(col("c_custkey").isNull(), "UNKNOWN_CUSTOMER")
        .when(col("days").isNull(), "UNDATED")
        .otherwise(risk_state(col("days"), col("amount"), policy))
    )
    return (
        totals.join(customers, col("o_custkey") == col("c_custkey"), "left")
        .groupBy(bucket.alias("bucket"))
        .agg(
            *sum_columns("order_rows"),
            count("o_custkey").alias("customers"),
            *sum_columns("amount"),
        )
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """One row per o_orderkey: the latest load, then the greatest price, date and customer.

    Being an aggregate, this folds a heap of copies in each task before the shuffle. The remaining
    columns break any tie that is left, so a retried task picks the same row.
    """
    others = [
        name for name in orders.columns if name not in ("o_orderkey", *_LOAD_PRECEDENCE)
    ]
    winner = F.max(struct(*_LOAD_PRECEDENCE, *others))
    kept = orders.groupBy("o_orderkey").agg(winner.alias("row"))
    return kept.select("o_orderkey", "row.*").select(*orders.columns)


def deduplication_impact(
    customers: DataFrame,
    orders: DataFrame,
    cleaned: DataFrame,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Revenue and risk state, before and after cleaning, of each customer that loses order rows."""
    is_cleaned = col("is_cleaned")
    both = orders.withColumn("is_cleaned", lit(False)).unionByName(
        cleaned.withColumn("is_cleaned", lit(True))
    )
    totals = totals_by_view(both, {"before": ~is_cleaned, "after": is_cleaned})
    removed = col("before_orders") - col("after_orders")
    return join_customers(customers, totals.filter(removed > 0)).select(
        "c_custkey",
        removed.alias("rows_removed"),
        col("before_revenue").alias("revenue_before"),
        col("after_revenue").alias("revenue_after"),
        risk_state_for_view("before", policy.as_of, policy).alias("state_before"),
        risk_state_for_view("after", policy.as_of, policy).alias("state_after"),
    )


def late_order_restatement(
    customers: DataFrame, orders: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Customers whose state at the anchor date changes once the orders loaded later are counted."""
    anchor = lit(policy.as_of)
    views = {"reported": to_date("o_loaded_at") <= anchor, "restated": lit(True)}
    totals = totals_by_view(orders.filter(col("o_orderdate") <= anchor), views)
    misjudged = totals.select(
        "o_custkey",
        risk_state_for_view("reported", policy.as_of, policy).alias("reported_state"),
        risk_state_for_view("restated", policy.as_of, policy).alias("restated_state"),
        "reported_revenue",
        "restated_revenue",
        (col("restated_orders") - col("reported_orders")).alias("late_orders"),
    ).filter(col("reported_state") != col("restated_state"))
    return join_customers(customers.select("c_custkey", "c_mktsegment"), misjudged)
