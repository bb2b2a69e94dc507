"""Aggregations that use small, mergeable sketches instead of a sort or a distinct count."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
)

from ebbwatch.functions.calendars import Mondays
from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.functions.numeric import MONEY
from ebbwatch.functions.rules import churn_date
from ebbwatch.policy import STANDARD, ChurnPolicy

# Minimum support accepted by Spark's frequent-items sketch.
_MIN_HEAVY_SHARE = Decimal("0.0001")
# Amounts below this have at most 15 significant digits, so they round-trip through double.
_DOUBLE_PRECISION_LIMIT = 10**13


def active_customers(
    customers: DataFrame,
    orders: DataFrame,
    weeks: Mondays,
    policy: ChurnPolicy = STANDARD,
    precision: int = 14,
) -> DataFrame:
    """Count orders and distinct buyers within the policy's activity window, per Monday and segment.

    order_rows is exact. active_customers merges weekly HyperLogLog sketches with 2**precision
    buckets; the standard error is 0.8% at the default precision. Orders are shuffled at most once,
    for the segment join; after that only sketches are shuffled.
    """
    order_date = col("o_orderdate")
    recent_orders = (
        orders.filter(
            order_date.between(
                date_sub(lit(weeks.first), policy.silent_days), weeks.last
            )
        )
        .select(col("o_custkey").alias("c_custkey"), order_date)
        .dropna()
    )
    segments = customers.select("c_custkey", "c_mktsegment")
    stop_period = least(
        weeks.period_of(churn_date(order_date, policy)), lit(len(weeks))
    )
    sketches = (
        skew_aware_join(recent_orders, segments, ["c_custkey"], "inner")
        .withColumns({"start": weeks.period_of(order_date), "stop": stop_period})
        .filter(col("start") < col("stop"))
        .groupBy("c_mktsegment", "start", "stop")
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("c_custkey", precision).alias("buyers"),
        )
    )
    return (
        sketches.withColumn("period", explode(sequence("start", col("stop") - 1)))
        .groupBy(weeks.date_of(col("period")).alias("as_of"), "c_mktsegment")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def risk_quantiles(
    activity: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of lifetime revenue and days inactive for each segment's buyers.

    Each estimate is an observed value with a relative rank error of at most 1/accuracy. The sketch
    stores doubles, so revenues too large to keep cent precision are recovered from the input.
    """
    measures = {"revenue": "total_revenue", "days": "days_since_last_order"}
    group_key = struct("c_mktsegment", "measure").alias("group")
    amount = col("amount")
    amounts = (
        activity.withColumns(
            {name: col(column).cast(MONEY) for name, column in measures.items()}
        )
        .unpivot("c_mktsegment", list(measures), "measure", "amount")
        .withColumn("value", amount.cast("double"))
    )
    quantiles = percentile_approx("value", [pct / 100 for pct in percentiles], accuracy)
    estimates = (
        amounts.groupBy("c_mktsegment", "measure")
        .agg(count(amount).alias("customers"), quantiles.alias("values"))
        .select(group_key, "customers", posexplode("values").alias("place", "value"))
    )
    large_amounts = (
        amounts.filter(F.abs("value") >= _DOUBLE_PRECISION_LIMIT)
        .groupBy(group_key, "value")
        .agg(F.min(amount).alias("exact"))
    )
    return estimates.join(large_amounts, ["group", "value"], "left").select(
        "group.*",
        get(lit(list(percentiles)), col("place")).alias("percentile_point"),
        "customers",
        coalesce("exact", col("value").cast(MONEY)).alias("estimate"),
    )


def find_heavy_hitters(
    orders: DataFrame, share: Decimal = Decimal("0.003")
) -> DataFrame:
    """Return accounts with more than `share` of all orders, without shuffling by customer.

    A frequent-items sketch yields at most 1/share candidates with no false negatives. A second
    pass counts the candidates exactly and groups all other accounts into one bucket.
    """
    if not _MIN_HEAVY_SHARE <= share < 1:
        raise ValueError(f"share must be at least {_MIN_HEAVY_SHARE} and below 1")
    key = col("o_custkey")
    customer_keys = orders.select(key).filter(key.isNotNull())
    candidates = customer_keys.freqItems(["o_custkey"], float(share)).first()[0]
    counts = customer_keys.groupBy(
        when(key.isin(candidates), key).alias("o_custkey")
    ).agg(count("*").alias("estimated_orders"))
    return (
        counts.agg(
            collect_list(struct(*counts.columns)).alias("counts"),
            F.sum("estimated_orders").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(key.isNotNull() & (col("estimated_orders") > share * col("total_rows")))
    )
