"""Point-in-time history of the weekly report. Each Monday includes orders dated on or before it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    greatest,
    inline,
    lag,
    least,
    lit,
    sqrt,
    unix_date,
    when,
)

from ebbwatch.functions.calendars import Mondays, days_since
from ebbwatch.functions.numeric import fraction
from ebbwatch.functions.rules import risk_state, state_change_days
from ebbwatch.operators.activity import join_customers
from ebbwatch.operators.alerts import row_alerts
from ebbwatch.operators.risk import SEGMENT_COLUMNS, with_segment_metrics
from ebbwatch.operators.timeline import (
    churn_spans,
    span_struct,
    span_totals,
    cumulative_order_spans,
)
from ebbwatch.policy import STANDARD, ChurnPolicy


def segment_trend(
    customers: DataFrame,
    orders: DataFrame,
    weeks: Mondays,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Return the segment summary for each Monday, with the week-over-week change in customers."""
    calendar = weeks.with_lead_in(1)
    measures = {
        **_customer_revenue_measures(),
        "last_order_days": unix_date("last_order_date"),
    }
    spans = churn_spans(customers, orders, calendar, policy)
    totals = _with_period_dates(
        span_totals(spans, calendar, ["c_mktsegment"], measures), calendar, weeks
    )
    exposures = totals.filter(col("customers") > 0).withColumns(
        {
            "revenue_at_risk": _revenue_or_null(),
            "days_silent": col("customers") * unix_date("as_of")
            - col("last_order_days"),
            "customer_change": col("entered_customers") - col("left_customers"),
        }
    )
    trend = with_segment_metrics(exposures, by=["as_of"])
    return trend.select("as_of", *SEGMENT_COLUMNS, "customer_change")


def alert_episodes(
    trend: DataFrame, weeks: Mondays, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Group the alerts of a `segment_trend` into episodes of consecutive Mondays.

    An episode is open if it includes the last Monday in `weeks`. An open one-week episode is new.
    """
    alerts = trend.select("as_of", inline(row_alerts(policy)))
    row_number = F.row_number().over(
        Window.partitionBy("c_mktsegment", "rule").orderBy("as_of")
    )
    # Gaps and islands: subtracting row_number weeks maps consecutive Mondays to the same date.
    return (
        alerts.withColumn("episode", date_sub("as_of", 7 * row_number))
        .groupBy("c_mktsegment", "rule", "episode")
        .agg(
            F.min("as_of").alias("first_week"),
            F.max("as_of").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.max("observed").alias("peak"),
            (F.max("as_of") == lit(weeks.last)).alias("is_open"),
        )
        .drop("episode")
    )


def risk_bridge(
    customers: DataFrame,
    orders: DataFrame,
    weeks: Mondays,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Reconcile weekly customers and revenue by segment: opening + entered - returned = closing."""
    if policy.silent_days < 7:
        raise ValueError("a weekly bridge needs silent_days of at least 7")
    calendar = weeks.with_lead_in(1)
    spans = churn_spans(customers, orders, calendar, policy)
    totals = span_totals(
        spans, calendar, ["c_mktsegment"], _customer_revenue_measures()
    )
    columns = []
    for name in ("customers", "revenue"):
        closing = col(name)
        entered = col(f"entered_{name}")
        returned = col(f"left_{name}")
        columns += [
            (closing - entered + returned).alias(f"opening_{name}"),
            entered,
            returned.alias(f"returned_{name}"),
            closing.alias(f"closing_{name}"),
        ]
    non_empty = totals.filter(col("customers") + col("left_customers") > 0)
    return _with_period_dates(non_empty, calendar, weeks).select(
        "as_of", "c_mktsegment", *columns
    )


def trend_anomalies(
    customers: DataFrame,
    orders: DataFrame,
    weeks: Mondays,
    policy: ChurnPolicy = STANDARD,
    baseline_weeks: int = 13,
    z_threshold: int = 3,
) -> DataFrame:
    """Flag spikes in each segment's newly churned customers against its own rolling baseline.

    The comparison uses exact integer arithmetic, so a z_score equal to the threshold is never
    flagged as an anomaly.
    """
    if baseline_weeks < 2:
        raise ValueError("a baseline needs at least two weeks")
    # The extra leading week absorbs all customers who churned before the baseline starts.
    calendar = weeks.with_lead_in(baseline_weeks + 1)
    spans = churn_spans(customers, orders, calendar, policy).select(
        "c_mktsegment", "start", "stop", lit(1).alias("weight")
    )
    padding_spans = (
        customers.select("c_mktsegment")
        .distinct()
        .withColumns({"start": lit(0), "stop": lit(len(calendar)), "weight": lit(0)})
    )
    counts = span_totals(
        spans.unionByName(padding_spans),
        calendar,
        ["c_mktsegment"],
        {"customers": col("weight")},
    )

    n = baseline_weeks
    count = col("entered_customers").cast("decimal(18,0)")
    baseline = Window.partitionBy("c_mktsegment").orderBy("period").rowsBetween(-n, -1)
    rolling_sums = counts.withColumns(
        {
            "total": F.sum(count).over(baseline),
            "squares": F.sum(count * count).over(baseline),
        }
    )
    total = col("total")
    scaled_dev = n * count - total
    scaled_var = n * col("squares") - total * total
    stddev = sqrt(scaled_var.cast("double") / (n * (n - 1)))
    is_spike = (scaled_dev > 0) & (
        scaled_dev * scaled_dev * (n - 1) > z_threshold**2 * n * scaled_var
    )
    return _with_period_dates(rolling_sums, calendar, weeks).select(
        "as_of",
        "c_mktsegment",
        col("entered_customers").alias("newly_churned"),
        (total.cast("double") / n).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        fraction(scaled_dev, n * stddev).alias("z_score"),
        ((scaled_var > 0) & is_spike).alias("is_anomaly"),
    )


def tier_transitions(
    customers: DataFrame,
    orders: DataFrame,
    weeks: Mondays,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Sum customers and revenue by Monday and risk state transition, including self-transitions."""
    calendar = weeks.with_lead_in(1)
    state = col("state")
    start = col("start")
    stop = col("stop")
    previous_state = lag(state, 1, "NONE").over(
        Window.partitionBy("c_custkey").orderBy(start)
    )
    first_week = span_struct(start, start + 1, from_state=col("before"))
    later_weeks = span_struct(start + 1, stop, from_state=state)
    measures = _customer_revenue_measures()
    transitions = (
        _state_spans(customers, orders, calendar, policy)
        .withColumn("before", previous_state)
        .groupBy("before", state, start, stop)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            state.alias("to_state"), *measures, inline(array(first_week, later_weeks))
        )
    )
    measure_columns = {name: col(name) for name in measures}
    totals = span_totals(
        transitions, calendar, ["from_state", "to_state"], measure_columns
    )
    return _with_period_dates(
        totals.filter(col("customers") > 0), calendar, weeks
    ).select(
        "as_of",
        "from_state",
        "to_state",
        "customers",
        _revenue_or_null().alias("total_revenue"),
    )


def _state_spans(
    customers: DataFrame, orders: DataFrame, calendar: Mondays, policy: ChurnPolicy
) -> DataFrame:
    """Split the full calendar into spans of constant risk state and revenue for each customer."""
    start = col("start")
    stop = col("stop")
    revenue = col("total_revenue")
    joined = join_customers(
        customers.select("c_custkey"), cumulative_order_spans(orders, calendar), "left"
    )
    joined = joined.fillna(len(calendar), ["start", "stop", "first_start"])

    bounds = [start]
    for days in state_change_days(policy):
        change_period = calendar.period_of(date_add("last_order_date", days))
        bounds.append(least(greatest(change_period, start), stop))
    subspans = [
        span_struct(low, high, is_buyer=lit(True))
        for low, high in zip(bounds, [*bounds[1:], stop])
    ]
    non_buyer_stop = when(start == col("first_start"), start).otherwise(0)
    subspans.append(span_struct(lit(0), non_buyer_stop, is_buyer=lit(False)))

    days = when(col("is_buyer"), days_since("last_order_date", calendar.date_of(start)))
    return (
        joined.select("c_custkey", "last_order_date", revenue, inline(array(*subspans)))
        .filter(start < stop)
        .withColumns(
            {
                "state": risk_state(days, revenue, policy),
                "total_revenue": when(col("is_buyer"), revenue),
            }
        )
    )


def _customer_revenue_measures() -> dict[str, Column]:
    revenue = col("total_revenue")
    return {
        "customers": lit(1),
        "valued_customers": revenue.isNotNull().cast("int"),
        "revenue": revenue,
    }


def _revenue_or_null() -> Column:
    """Return running revenue, or null instead of 0 if it has no non-null inputs, matching SUM."""
    return when(col("valued_customers") > 0, col("revenue"))


def _with_period_dates(
    totals: DataFrame, calendar: Mondays, weeks: Mondays
) -> DataFrame:
    """Add the `as_of` date for each period of `calendar` and filter out the lead-in periods."""
    dated = totals.withColumn("as_of", calendar.date_of(col("period")))
    return dated.filter(col("as_of") >= lit(weeks.first))
