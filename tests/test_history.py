"""Compare replays with independent per-Monday runs, using policies and date ranges the plans do not."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from ebbwatch import ChurnPolicy
from ebbwatch.functions.calendars import Mondays
from ebbwatch.functions.rules import risk_state
from ebbwatch.jobs.snapshots import backfill_weekly_snapshots
from ebbwatch.operators import weekly
from ebbwatch.operators.activity import customer_activity
from ebbwatch.operators.timeline import snapshots, span_totals
from ebbwatch.plans.year_end import read_tables
from tests.odd_tables import KEYS, PRICES
from tests.support import file_mtimes, sort_rows, make_df, order, rows, write_warehouse

WEEKS = Mondays(date(1998, 3, 9), date(1998, 4, 13))
SHORT_THRESHOLD_POLICY = ChurnPolicy(
    silent_days=9, high_days=30, medium_min_days=17, medium_max_days=23
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, odd):
    """Return the edge-case tables with extra orders on every day in and around the replayed weeks."""
    rng = random.Random(7)
    daily_orders = [
        order(n, rng.choice(KEYS), 250 + n % 90, rng.choice(PRICES)) for n in range(270)
    ]
    folder = tmp_path_factory.mktemp("dense")
    orders = odd["dw_orders"] + daily_orders
    return read_tables(spark, write_warehouse(folder, **{**odd, "dw_orders": orders}))


@pytest.fixture(scope="module", params=[9, 20], ids=lambda days: f"{days}_days")
def policy(request):
    """Return a policy that aggregates orders in one-week (9 days) or three-week (20 days) buckets."""
    return replace(SHORT_THRESHOLD_POLICY, silent_days=request.param)


@pytest.fixture(scope="module")
def states(tables, policy):
    """Return each customer's risk state and revenue for every Monday, including one lead-in week."""
    state = risk_state(col("days_since_last_order"), col("total_revenue"), policy)
    return {
        (monday, key): (label, revenue)
        for monday in WEEKS.with_lead_in(1).dates()
        for key, label, revenue in customer_activity(
            *tables, monday, monday, keep_non_buyers=True
        )
        .select("c_custkey", state, "total_revenue")
        .collect()
    }


def test_snapshots_match_independent_weekly_runs(tables, policy, states):
    actual = snapshots(*tables, WEEKS, policy)
    assert rows(
        actual, "as_of", "c_custkey", "churn_risk_tier", "total_revenue"
    ) == sort_rows(
        (monday, key, state, revenue)
        for (monday, key), (state, revenue) in states.items()
        if monday >= WEEKS.first and state not in ("NONE", "ACTIVE")
    )


def test_tier_transitions_match_consecutive_runs(tables, policy, states):
    expected = Counter(
        (monday, states[monday - timedelta(weeks=1), key][0], state)
        for (monday, key), (state, _) in states.items()
        if monday >= WEEKS.first
    )
    actual = rows(weekly.tier_transitions(*tables, WEEKS, policy))
    assert {row[:3]: row[3] for row in actual} == expected


def test_risk_bridge_matches_weekly_churned_customer_sets(tables, policy, states):
    churned = {
        key for key, (state, _) in states.items() if state not in ("NONE", "ACTIVE")
    }
    expected = []
    for monday in WEEKS.dates():
        before = {key for day, key in churned if day == monday - timedelta(weeks=1)}
        after = {key for day, key in churned if day == monday}
        expected.append(
            (monday, len(before), len(after - before), len(before - after), len(after))
        )
    count_columns = [
        f"{step}_customers" for step in ("opening", "entered", "returned", "closing")
    ]
    bridge = weekly.risk_bridge(*tables, WEEKS, policy)
    assert rows(bridge.groupBy("as_of").sum(*count_columns)) == expected


def test_span_totals_match_per_period_sums(spark):
    rng = random.Random(9)
    periods = range(len(WEEKS) + 1)
    spans = [
        (
            rng.choice(["a", None]),
            rng.choice(periods),
            rng.choice(periods),
            rng.randint(-5, 5),
        )
        for _ in range(30)
    ]
    spans += [(None, 2, 3, 7), (None, 5, 6, -1), ("only empty spans", 3, 3, 9)]
    spans_df = make_df(spark, spans, "team string, start int, stop int, amount int")
    actual = span_totals(spans_df, WEEKS, ["team"], {"amount": col("amount")})
    non_empty_spans = [span for span in spans if span[1] < span[2]]
    assert rows(actual) == sort_rows(
        (
            team,
            period,
            sum(
                n
                for key, start, stop, n in non_empty_spans
                if key == team and start <= period < stop
            ),
            sum(
                n
                for key, start, _, n in non_empty_spans
                if (key, start) == (team, period)
            ),
            sum(
                n
                for key, _, stop, n in non_empty_spans
                if (key, stop) == (team, period)
            ),
        )
        for team in {span[0] for span in non_empty_spans}
        for period in range(
            min(start for key, start, _, _ in non_empty_spans if key == team),
            len(WEEKS),
        )
    )


def test_partial_backfill_overwrites_only_requested_partitions(tables, tmp_path):
    first, *later = WEEKS.dates()
    before = rows(
        backfill_weekly_snapshots(*tables, str(tmp_path), WEEKS, SHORT_THRESHOLD_POLICY)
    )
    original_mtimes = file_mtimes(tmp_path / f"as_of={first}")
    no_churn_policy = replace(SHORT_THRESHOLD_POLICY, silent_days=99_999)
    after = backfill_weekly_snapshots(
        *tables, str(tmp_path), Mondays(later[0], later[-1]), no_churn_policy
    )
    assert rows(after) == [row for row in before if row[0] == first] != []
    assert file_mtimes(tmp_path / f"as_of={first}") == original_mtimes
