"""Snapshot tables of churned customers, partitioned by report date."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, to_date

from ebbwatch.functions.calendars import Mondays, RunTimes
from ebbwatch.operators.timeline import snapshots
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.partitions import replace_partitions


def backfill_weekly_snapshots(
    customers: DataFrame,
    orders: DataFrame,
    path: str,
    weeks: Mondays,
    policy: ChurnPolicy = STANDARD,
) -> DataFrame:
    """Write a churn snapshot for each Monday in `weeks`, overwriting only those partitions.

    Rebalancing produces a few full-sized files per partition instead of one small file per task.
    """
    churned = snapshots(customers, orders, weeks, policy).drop("period")
    return replace_partitions(
        churned.hint("rebalance", "as_of"), path, "as_of", weeks.dates()
    )


def store_churn_snapshots(
    customers: DataFrame,
    orders: DataFrame,
    path: str,
    days: Sequence[date],
    policy: ChurnPolicy = STANDARD,
    as_loaded: bool = False,
) -> DataFrame:
    """Write a churn snapshot for each date in `days`, overwriting only those partitions.

    Each snapshot uses the orders dated on or before its date. With `as_loaded`, they must also have
    been loaded by the end of that day, which reproduces the report as originally published.
    """
    calendar = RunTimes(
        tuple(datetime.combine(day, time.min) for day in sorted(set(days)))
    )
    effective_date = (
        greatest("o_orderdate", to_date("o_loaded_at")) if as_loaded else None
    )
    churned = snapshots(customers, orders, calendar, policy, effective_date).drop(
        "period"
    )
    return replace_partitions(churned, path, "as_of", days)
