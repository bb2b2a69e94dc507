"""Customer lifecycle analysis: inactivity periods, cohorts, survival, win-backs and forecasts.

These jobs look back from the policy's as-of date and ignore orders with a null or later date.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    median,
    posexplode,
    product,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from ebbwatch.functions.calendars import QuarterEnds, days_since
from ebbwatch.functions.numeric import MONEY, fraction, money_sum, coalesce_zero
from ebbwatch.functions.rules import TIERS, churn_date, is_churned, risk_tier
from ebbwatch.operators.activity import (
    attributed_orders,
    join_customers,
    totals_by_view,
    risk_state_for_view,
)
from ebbwatch.operators.timeline import (
    first_churned_period,
    order_cadence,
    span_struct,
    span_totals,
    cumulative_order_spans,
)
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.scratch import materialize

BUYER_STATES = ("ACTIVE", *TIERS)
# A customer key is hot if its orders would make up this fraction of an average task's rows.
_HOT_KEY_TASK_FRACTION = 0.01
# Minimum support accepted by Spark's frequent-items sketch. Yields at most 10,000 keys.
_MIN_HOT_KEY_FRACTION = 1e-4


def inactivity_periods(
    customers: DataFrame, orders: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Return each inactivity period long enough to count as churn, with its return date, if any.

    Orders are shuffled once, by customer. Only hot keys are pre-aggregated by day, which avoids
    task skew at the cost of two extra scans.
    """
    valid_orders = attributed_orders(orders, policy.as_of).select(
        "o_custkey", col("o_orderdate").alias("last_order_date"), "o_totalprice"
    )
    hot_keys = broadcast(_find_hot_customer_keys(valid_orders))
    non_hot_orders = valid_orders.join(hot_keys, "o_custkey", "left_anti")
    hot_daily_totals = (
        valid_orders.join(hot_keys, "o_custkey", "left_semi")
        .groupBy("o_custkey", "last_order_date")
        .agg(money_sum("o_totalprice").alias("o_totalprice"))
    )
    # An earlier union would widen every price to the type of the sums before it is shuffled.
    periods = _compute_inactivity_periods(non_hot_orders, policy).unionByName(
        _compute_inactivity_periods(hot_daily_totals, policy)
    )
    # Rebalance the small result into a separate stage so one task does not hold all sorts at once.
    periods = periods.hint("rebalance", "o_custkey")
    return join_customers(customers.select("c_custkey", "c_mktsegment"), periods)


def _find_hot_customer_keys(orders: DataFrame) -> DataFrame:
    """Return all hot o_custkey values. The result may include false positives."""
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = orders.freqItems(
        ["o_custkey"],
        max(_HOT_KEY_TASK_FRACTION / num_partitions, _MIN_HOT_KEY_FRACTION),
    )
    # The sketch depends on row order, so materialize it to keep the hot-key split consistent.
    return materialize(sketch.select(explode(sketch[0]).alias("o_custkey")))


def _compute_inactivity_periods(orders: DataFrame, policy: ChurnPolicy) -> DataFrame:
    """Find gaps in each customer's order history that exceed the churn threshold.

    Only the last row of a day can start a gap, and its running total includes that whole day.
    """
    customer_window = Window.partitionBy("o_custkey").orderBy("last_order_date")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day_window = Window.partitionBy("o_custkey", "last_order_date")
    previous_date = lag("last_order_date").over(customer_window)
    end_date = coalesce("return_date", lit(policy.as_of))
    starts_gap = is_churned(col("silent_days"), policy)
    may_end_gap = is_churned(col("days_before"), policy) | (col("days_before") == 0)
    periods = (
        orders.withColumns(
            {
                "days_before": datediff("last_order_date", previous_date),
                "return_date": lead("last_order_date").over(customer_window),
                "revenue_before": F.sum("o_totalprice").over(cumulative_window),
            }
        )
        .withColumn("silent_days", days_since("last_order_date", end_date))
        # Keep all orders on a return date: the first ends the gap, the rest have days_before = 0.
        .filter(starts_gap | may_end_gap)
        .withColumn("day_revenue", F.sum("o_totalprice").over(day_window))
        .withColumn("return_revenue", lead("day_revenue").over(customer_window))
        .filter(starts_gap)
    )
    return periods.select(
        "o_custkey",
        "last_order_date",
        "return_date",
        "silent_days",
        col("revenue_before").cast(MONEY),
        col("return_revenue").cast(MONEY),
    )


def threshold_sweep(
    customers: DataFrame,
    orders: DataFrame,
    thresholds: Sequence[int],
    as_of: date = STANDARD.as_of,
) -> DataFrame:
    """Compute current churn and the historical return rate for each candidate threshold."""
    buyers = join_customers(customers.select("c_custkey"), order_cadence(orders, as_of))
    all_gaps = array_prepend("gaps", datediff(lit(as_of), "last_order_date"))
    is_open = col("place") == 0
    gap_histogram = (
        buyers.select("total_revenue", posexplode(all_gaps).alias("place", "days"))
        .groupBy("days")
        .agg(
            count_if(is_open).alias("open"),
            F.sum(when(is_open, col("total_revenue"))).alias("revenue"),
            count_if(~is_open).alias("ended"),
        )
    )
    candidates = lit(sorted(set(thresholds)))
    exceeded_thresholds = F.filter(
        candidates, lambda threshold: col("days") > threshold
    )
    all_thresholds = orders.sparkSession.tvf.explode(candidates).toDF("threshold_days")
    churned_count = coalesce_zero(F.sum("open"))
    ended_count = coalesce_zero(F.sum("ended"))
    return (
        gap_histogram.withColumn("threshold_days", explode(exceeded_thresholds))
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold_days")
        .agg(
            churned_count.alias("churned_customers"),
            F.sum("revenue").alias("revenue_at_risk"),
            ended_count.alias("ended_silences"),
            fraction(ended_count, churned_count + ended_count).alias("return_rate"),
        )
    )


def survival_curves(
    customers: DataFrame, orders: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Compute Kaplan-Meier curves per segment for the days from first order to first churn.

    Buyers who have not churned by the as-of date are right-censored at that date. An order placed
    on the churn date itself keeps the customer active.
    """
    churn_gap_flags = transform("gaps", lambda gap: gap > policy.silent_days + 1)
    pre_churn_order_date = get(
        "dates", array_position(churn_gap_flags, True).cast("int") - 1
    )
    first_churn = churn_date(coalesce(pre_churn_order_date, "last_order_date"), policy)
    buyers = order_cadence(orders, policy.as_of).select(
        "o_custkey",
        get("dates", 0).alias("first_order"),
        first_churn.alias("first_churn"),
    )
    observation_end = least("first_churn", lit(policy.as_of))
    exit_counts = (
        join_customers(customers, buyers)
        .groupBy(
            "c_mktsegment",
            days_since("first_order", observation_end).alias("tenure_days"),
        )
        .agg(
            F.count("*").alias("exits"),
            count_if(col("first_churn") <= lit(policy.as_of)).alias("churned"),
        )
    )
    segment_window = Window.partitionBy("c_mktsegment")
    conditional_survival = 1 - fraction(col("churned"), col("at_risk"))
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("exits").over(segment_window.orderBy(desc("tenure_days")))
        )
        .filter(col("churned") > 0)
        .select(
            "c_mktsegment",
            "tenure_days",
            "at_risk",
            "churned",
            product(conditional_survival)
            .over(segment_window.orderBy("tenure_days"))
            .alias("survival"),
        )
    )


def cohort_retention(
    customers: DataFrame, orders: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Compute retention in each complete quarter for cohorts defined by first-order quarter."""
    quarters = QuarterEnds(policy.as_of)
    start = col("start")
    members = col("members")
    churned = col("churned")
    spans = (
        join_customers(
            customers.select("c_custkey"), cumulative_order_spans(orders, quarters)
        )
        .groupBy(
            "first_start",
            start,
            first_churned_period(quarters, policy).alias("churns"),
            "stop",
        )
        .agg(F.count("*").alias("members"), F.sum("new_revenue").alias("revenue"))
    )
    # A customer's spans are contiguous, and a new one starts in each quarter with an order.
    measures = {name: col(name) for name in ("members", "revenue", "churned")}
    zero, stop = lit(0), col("stop")
    full_span = span_struct(
        start, stop, members=members, revenue=col("revenue"), churned=zero
    )
    churned_span = span_struct(
        col("churns"), stop, members=zero, revenue=zero, churned=members
    )
    exploded_spans = spans.select("first_start", inline(array(full_span, churned_span)))
    return span_totals(exploded_spans, quarters, ["first_start"], measures).select(
        quarters.first_day_of(col("first_start")).alias("cohort"),
        (col("period") - col("first_start")).alias("quarter_offset"),
        members.alias("cohort_size"),
        col("entered_members").alias("buying_customers"),
        col("entered_revenue").alias("revenue"),
        churned.alias("churned_customers"),
        fraction(members - churned, members).alias("retention_rate"),
    )


def net_revenue_retention(
    customers: DataFrame, orders: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Split each segment's yearly revenue change into lost, contraction, expansion and gained.

    A customer's annual revenue is treated as 0 if it is null or negative.
    """
    years = range(first_year - 1, last_year + 1)
    in_range = col("o_orderdate").between(date(years[0], 1, 1), date(years[-1], 12, 31))
    views = {f"y{year}": F.year("o_orderdate") == year for year in years}
    buyers = join_customers(customers, totals_by_view(orders.filter(in_range), views))

    def annual_revenue(year: int, alias: str) -> Column:
        return greatest(f"y{year}_revenue", lit(0)).alias(alias)

    year_pairs = [
        struct(
            lit(year).alias("order_year"),
            annual_revenue(prior_year, "was"),
            annual_revenue(year, "now"),
        )
        for prior_year, year in pairwise(years)
    ]
    prior, current = col("was"), col("now")

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    breakdown = (
        buyers.select("c_mktsegment", inline(array(*year_pairs)))
        .filter((prior > 0) | (current > 0))
        .groupBy("order_year", "c_mktsegment")
        .agg(
            F.sum(prior).alias("prior_revenue"),
            sum_if(current == 0, prior).alias("lost"),
            sum_if((current > 0) & (current < prior), prior - current).alias(
                "contraction"
            ),
            sum_if((prior > 0) & (prior < current), current - prior).alias("expansion"),
            sum_if(prior == 0, current).alias("gained"),
            F.sum(current).alias("current_revenue"),
        )
    )
    retained_revenue = col("current_revenue") - col("gained")
    return breakdown.withColumn(
        "net_retention", fraction(retained_revenue, col("prior_revenue"))
    )


def win_back_rates(
    customers: DataFrame,
    orders: DataFrame,
    scoring_date: date,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Backtest risk tiers using the return rates of customers churned at `scoring_date`.

    Returns are counted through the as-of date. The exact median stores one counter per distinct
    day count rather than one value per customer.
    """
    order_date = col("o_orderdate")
    views = {
        "then": order_date <= lit(scoring_date),
        "since": order_date > lit(scoring_date),
    }
    totals = totals_by_view(orders.filter(order_date <= lit(policy.as_of)), views)
    days_inactive = days_since("then_last", scoring_date)
    tier = risk_tier(days_inactive, col("then_revenue"), policy)
    return (
        join_customers(customers, totals.filter(is_churned(days_inactive, policy)))
        .groupBy("c_mktsegment", tier.alias("churn_risk_tier"))
        .agg(
            F.count("*").alias("customers"),
            F.count("since_first").alias("returned_customers"),
            fraction(F.count("since_first"), F.count("*")).alias("return_rate"),
            F.sum("since_revenue").alias("recovered_revenue"),
            median(datediff("since_first", lit(scoring_date))).alias(
                "median_days_to_return"
            ),
        )
    )


def tier_forecast(
    customers: DataFrame,
    orders: DataFrame,
    quarter_ends: Sequence[date],
    quarters_ahead: int,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Forecast customer counts per segment and risk state with a Markov chain.

    Transition probabilities are estimated from consecutive `quarter_ends`, and the forecast starts
    from the last one. A state with no observed outgoing transitions is treated as absorbing.
    """
    views = {
        f"q{i}": col("o_orderdate") <= lit(end) for i, end in enumerate(quarter_ends)
    }
    states = [
        risk_state_for_view(view, end, policy).alias(view)
        for view, end in zip(views, quarter_ends)
    ]
    historical_orders = orders.filter(col("o_orderdate") <= lit(quarter_ends[-1]))
    buyers = join_customers(customers, totals_by_view(historical_orders, views))
    chains = _markov_chains(
        buyers.groupBy("c_mktsegment", *states).count(), list(views)
    )

    def apply_transitions(counts: Column, _: Column) -> Column:
        def expected_count(dst: str) -> Column:
            return sum(
                counts[i] * col(f"{src}_to_{dst}") for i, src in enumerate(BUYER_STATES)
            )

        return array(*map(expected_count, BUYER_STATES))

    forecast = aggregate(sequence(lit(1), "quarters_ahead"), "now", apply_transitions)
    counts_by_state = explode(map_from_arrays(lit(list(BUYER_STATES)), forecast))
    horizon = explode(lit(list(range(1, quarters_ahead + 1))))
    return chains.withColumn("quarters_ahead", horizon).select(
        "c_mktsegment",
        "quarters_ahead",
        counts_by_state.alias("risk_state", "expected_customers"),
    )


def _markov_chains(path_counts: DataFrame, state_cols: Sequence[str]) -> DataFrame:
    """Compute current state counts (`now`) and transition probabilities (X_to_Y) per segment.

    `path_counts` holds the customer `count` for each sequence of states in `state_cols`.
    """

    def count_transitions(src: str, dst: str | None) -> Column:
        is_match = (col("old") == src) & col("new").eqNullSafe(dst)
        return coalesce_zero(F.sum(when(is_match, col("count")))).cast("double")

    probabilities = []
    for src in BUYER_STATES:
        transition_counts = {dst: count_transitions(src, dst) for dst in BUYER_STATES}
        total = sum(transition_counts.values())
        for dst, count in transition_counts.items():
            probability = coalesce(try_divide(count, total), lit(float(src == dst)))
            probabilities.append(probability.alias(f"{src}_to_{dst}"))

    # Each path's last state has a null successor; those rows give the forecast's initial counts.
    states = [*map(col, state_cols), lit(None).cast("string")]
    transitions = (
        struct(src.alias("old"), dst.alias("new")) for src, dst in pairwise(states)
    )
    initial_counts = array(*(count_transitions(state, None) for state in BUYER_STATES))
    return (
        path_counts.select("c_mktsegment", "count", inline(array(*transitions)))
        .groupBy("c_mktsegment")
        .agg(initial_counts.alias("now"), *probabilities)
    )
