"""Churn risk tiers and revenue at risk by segment, tier and territory.

`by` lists additional grouping columns that identify a report, such as a territory or a date, so one
job can produce many reports. Windows here run only over small aggregates, never over customer rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    grouping,
    row_number,
    sqrt,
    try_divide,
    when,
)

from ebbwatch.functions.numeric import (
    ceil_div,
    fraction,
    coalesce_zero,
    percent_of,
    rounded_ratio,
)
from ebbwatch.functions.rules import is_churned, risk_tier
from ebbwatch.operators.ordering import with_position
from ebbwatch.policy import STANDARD, ChurnPolicy

RECENCY_MEASURES = ("customers", "valued_customers", "revenue_at_risk")
EXPOSURE_COLUMNS = (*RECENCY_MEASURES, "days_silent")
SEGMENT_COLUMNS = (
    "c_mktsegment",
    "churned_customers",
    "revenue_at_risk",
    "avg_customer_value",
    "avg_days_silent",
    "pct_of_total_risk",
)
TIER_COLUMNS = ("c_mktsegment", "churn_risk_tier", "customers", "revenue_at_risk")


def customer_risk_tiers(
    activity: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Return churned customers with a churn_risk_tier of HIGH, MEDIUM or LOW."""
    days_inactive = col("days_since_last_order")
    tier = risk_tier(days_inactive, col("total_revenue"), policy)
    return activity.filter(is_churned(days_inactive, policy)).withColumn(
        "churn_risk_tier", tier
    )


def aggregate_exposure(churned: DataFrame, *keys: str) -> DataFrame:
    """Aggregate churned customers by `keys` into additive measures used for averages and shares."""
    total_days_inactive = F.sum("days_since_last_order").alias("days_silent")
    return churned.groupBy(*keys).agg(*_customer_aggregates(), total_days_inactive)


def recency_counts(buyers: DataFrame) -> DataFrame:
    """Aggregate buyer counts and revenue by segment and last order date.

    The row count per segment is bounded by the number of dates, yet the result is enough to
    compute exposure for any as-of date and churn threshold.
    """
    return buyers.groupBy("c_mktsegment", "last_order_date").agg(
        *_customer_aggregates()
    )


def exposure_from_recency(
    counts: DataFrame, days_inactive: Column, *keys: str
) -> DataFrame:
    """Compute the `aggregate_exposure` measures from the churned rows of `recency_counts`."""
    total_days_inactive = F.sum(col("customers") * days_inactive).alias("days_silent")
    return counts.groupBy(*keys).agg(
        *sum_columns(*RECENCY_MEASURES), total_days_inactive
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def with_segment_metrics(exposures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add averages, share of report revenue and the rank `seq` to segment-level exposures."""
    revenue = col("revenue_at_risk")
    ranked = exposures.withColumns(
        {
            "seq": row_number().over(_revenue_at_risk_window(by)),
            "report_revenue": F.sum(revenue).over(
                _with_unbounded_frame(_revenue_at_risk_window(by))
            ),
        }
    )
    avg_days_inactive = rounded_ratio(col("days_silent"), col("customers"), 0)
    return ranked.withColumns(
        {
            "churned_customers": col("customers"),
            "avg_customer_value": rounded_ratio(revenue, col("valued_customers"), 2),
            "avg_days_silent": avg_days_inactive.cast("bigint"),
            "pct_of_total_risk": percent_of(revenue, col("report_revenue")),
        }
    ).drop("report_revenue")


def segment_risk(churned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each segment's churn count, revenue, average value and inactivity, and revenue share.

    Revenue at risk is the lifetime revenue of churned customers, not a forecast. Percentages are
    rounded independently and may not sum to 100.
    """
    segments = with_segment_metrics(
        aggregate_exposure(churned, *by, "c_mktsegment"), by
    )
    return segments.select(*by, "seq", *SEGMENT_COLUMNS)


def tier_breakdown(churned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return customer counts and revenue per segment and tier, numbered alphabetically by both."""
    window = Window.partitionBy(*by).orderBy(
        asc_nulls_last("c_mktsegment"), "churn_risk_tier"
    )
    tiers = aggregate_exposure(churned, *by, "c_mktsegment", "churn_risk_tier")
    return tiers.select(*by, row_number().over(window).alias("seq"), *TIER_COLUMNS)


def risk_totals(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `segment_risk` rows into totals per report. Without `by`, always return one row."""
    return segments.groupBy(*by).agg(
        coalesce_zero(F.sum("churned_customers")).alias("customers"),
        *sum_columns("revenue_at_risk"),
    )


def segment_ranking(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each report's segments by revenue at risk and add the cumulative percentage."""
    rank_window = _revenue_at_risk_window(by)
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = segments.withColumns(
        {
            "risk_rank": row_number().over(rank_window),
            "leading": F.sum("revenue_at_risk").over(cumulative_window),
            "total": F.sum("revenue_at_risk").over(_with_unbounded_frame(rank_window)),
        }
    )
    cumulative_pct = percent_of(col("leading"), col("total")).alias("cumulative_pct")
    return ranked.select(
        *by, "c_mktsegment", "revenue_at_risk", "risk_rank", cumulative_pct
    )


def tier_distribution(tiers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each tier's share of customers and revenue, per segment and overall (`is_total`)."""
    segment_keys = [*by, "c_mktsegment", "churn_risk_tier"]
    total_keys = [*by, "churn_risk_tier"]
    aggregated = tiers.groupingSets([segment_keys, total_keys], *segment_keys).agg(
        (grouping("c_mktsegment") == 1).alias("is_total"),
        *sum_columns("customers", "revenue_at_risk"),
    )
    segment_window = Window.partitionBy(*by, "is_total", "c_mktsegment")
    return aggregated.withColumns(
        {
            "all_customers": F.sum("customers").over(segment_window),
            "all_revenue": F.sum("revenue_at_risk").over(segment_window),
        }
    ).select(
        *by,
        "is_total",
        *TIER_COLUMNS,
        percent_of(col("customers"), col("all_customers")).alias("pct_of_customers"),
        percent_of(col("revenue_at_risk"), col("all_revenue")).alias("pct_of_revenue"),
    )


def territory_rollup(churned: DataFrame, territories: DataFrame) -> DataFrame:
    """Roll up revenue at risk by region, territory and segment, with shares of the parent level.

    Includes a grand total. Customers with a null or unmatched territory are grouped under UNKNOWN.
    """
    enriched = (
        aggregate_exposure(churned, "c_nationkey", "c_mktsegment")
        .join(territories, col("c_nationkey") == col("n_nationkey"), "left")
        .fillna("UNKNOWN", ["r_name", "n_name"])
    )
    level = (
        when(grouping("r_name") == 1, "total")
        .when(grouping("n_name") == 1, "region")
        .when(grouping("c_mktsegment") == 1, "territory")
        .otherwise("segment")
    )
    rolled_up = enriched.rollup("r_name", "n_name", "c_mktsegment").agg(
        level.alias("rollup_level"), *sum_columns("customers", "revenue_at_risk")
    )
    level = col("rollup_level")
    parent_window = Window.partitionBy(
        level,
        when(level.isin("territory", "segment"), col("r_name")),
        when(level == "segment", col("n_name")),
    )
    parent_revenue = when(
        level != "total", F.sum("revenue_at_risk").over(parent_window)
    )
    return rolled_up.withColumn("parent_revenue", parent_revenue).select(
        "rollup_level",
        "r_name",
        "n_name",
        "c_mktsegment",
        col("customers").alias("churned_customers"),
        "revenue_at_risk",
        percent_of(col("revenue_at_risk"), col("parent_revenue")).alias(
            "pct_of_parent"
        ),
    )


def risk_concentration(churned: DataFrame) -> DataFrame:
    """Return revenue at risk and its cumulative share by customer percentile, highest first.

    Customers with no priced orders are excluded.
    """
    revenues = churned.filter(col("total_revenue").isNotNull()).select(
        "c_custkey", "total_revenue"
    )
    ranked = with_position(revenues, [desc("total_revenue"), "c_custkey"])
    percentile = ceil_div(100 * col("position"), col("group_size")).cast("int")
    window = Window.orderBy("top_percent")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        ranked.groupBy(percentile.alias("top_percent"))
        .agg(
            count("*").alias("customers"),
            F.sum("total_revenue").alias("revenue_at_risk"),
            F.min("total_revenue").alias("min_revenue"),
        )
        .withColumns(
            {
                "so_far": F.sum("revenue_at_risk").over(window),
                "total": F.sum("revenue_at_risk").over(unbounded_window),
            }
        )
        .withColumn("cumulative_pct", percent_of(col("so_far"), col("total")))
        .drop("so_far", "total")
    )


def segment_churn_rates(
    activity: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Test each segment's churn rate against the overall rate.

    A small chi_square indicates systemic churn; a large z_score identifies an outlier segment.
    """
    days_inactive = col("days_since_last_order")
    buyer_count = col("buyers")
    churned_count = col("churned_customers")
    window = Window.partitionBy()
    overall_rate = fraction(
        F.sum(churned_count).over(window), F.sum(buyer_count).over(window)
    )
    counts = (
        activity.filter(days_inactive.isNotNull())
        .groupBy("c_mktsegment")
        .agg(
            count("*").alias("buyers"),
            count_if(is_churned(days_inactive, policy)).alias("churned_customers"),
        )
        .withColumn("overall", overall_rate)
    )
    expected_count = buyer_count * col("overall")
    stddev = sqrt(expected_count * (1 - col("overall")))
    segment_stats = counts.select(
        "c_mktsegment",
        buyer_count,
        churned_count,
        fraction(churned_count, buyer_count).alias("churn_rate"),
        expected_count.alias("expected_churned"),
        try_divide(churned_count - expected_count, stddev).alias("z_score"),
    )
    return segment_stats.withColumn(
        "chi_square", F.sum(F.pow("z_score", 2)).over(window)
    )


def _customer_aggregates() -> list[Column]:
    return [
        count("*").alias("customers"),
        count("total_revenue").alias("valued_customers"),
        F.sum("total_revenue").alias("revenue_at_risk"),
    ]


def _revenue_at_risk_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(
        desc_nulls_first("revenue_at_risk"), asc_nulls_last("c_mktsegment")
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window to the whole partition, so totals reuse the sort done for ranks."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
