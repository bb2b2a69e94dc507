"""Streaming results must match the batch query across micro-batch splits, restarts and replays."""

import os
import time
from dataclasses import replace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch import STANDARD
from ebbwatch.plans import streams_sql
from ebbwatch.plans.year_end import read_tables
from ebbwatch.sources.warehouse import Warehouse
from ebbwatch.streaming.activity import ActivityStream
from ebbwatch.streaming.buying_periods import BuyingPeriodStream
from ebbwatch.streaming.corrected_tiers import CorrectedTierStream
from ebbwatch.streaming.segment_alerts import SegmentAlertStream
from ebbwatch.streaming.weekly_orders import WeeklyOrderStream
from tests.support import (
    arrow_table,
    assert_matches_sql,
    customer,
    days_ago,
    make_table_df,
    order,
    order_change,
    rows,
)

# Job class -> (number of static inputs taken from (customers, orders), source, result table, SQL).
JOBS = {
    ActivityStream: (0, "dw_orders", "totals", streams_sql.INCREMENTAL_ACTIVITY),
    SegmentAlertStream: (1, "dw_orders", "summary", streams_sql.STREAM_SEGMENT_ALERTS),
    WeeklyOrderStream: (1, "dw_orders", "weeks", streams_sql.STREAM_WEEKLY_ORDERS),
    BuyingPeriodStream: (0, "dw_orders", "periods", streams_sql.STREAM_CHURN_EVENTS),
    CorrectedTierStream: (
        2,
        "order_changes",
        "tiers",
        streams_sql.STREAM_CORRECTED_TIERS,
    ),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a file to a table and streams the table one file per batch."""

    def append_file(table, records, days_old=0, drop_columns=()):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        file = folder / f"{uuid4().hex}.parquet"
        pq.write_table(
            arrow_table(table, records).drop_columns(list(drop_columns)), file
        )
        os.utime(file, (time.time() - days_old * 86_400,) * 2)
        return Warehouse(spark, str(tmp_path)).stream(table, files_per_batch=1)

    return append_file


@pytest.mark.parametrize("kind", JOBS)
def test_stream_matches_batch_after_restart_replay_and_backdated_file(
    spark, tmp_path, odd, odd_folder, deliver, kind
):
    num_inputs, source, result_attr, sql = JOBS[kind]
    job_args = (
        spark,
        str(tmp_path / "job"),
        *read_tables(spark, odd_folder)[:num_inputs],
    )

    class FailBeforeSecondCommitStream(kind):
        def apply(self, batch, version):
            super().apply(batch, version)
            if version == 2:
                raise InterruptedError("stopped on purpose")

    deliver(source, odd[source][0::3])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        FailBeforeSecondCommitStream(*job_args).catch_up(
            deliver(source, odd[source][1::3])
        )
    deliver(source, [])
    job = kind(*job_args)
    job.catch_up(deliver(source, odd[source][2::3], days_old=30))
    assert_matches_sql(
        getattr(job, result_attr).read(), sql, odd_folder, ["seq", "avg_customer_value"]
    )


def test_micro_batch_upserts_only_changed_customers(spark, tmp_path, deliver):
    job = ActivityStream(spark, str(tmp_path / "job"))
    query = job.start(
        deliver("dw_orders", [order(n, n, 10) for n in range(5)]), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        deliver("dw_orders", [order(9, 3, 2000)])
        query.processAllAvailable()
    finally:
        query.stop()
    (second_batch_path,) = (tmp_path / "job" / "totals").glob("*2-upsert-*")
    upserted_df = spark.read.parquet(str(second_batch_path))
    columns = ("o_custkey", "total_orders", "first_order_date")
    assert rows(upserted_df, *columns) == [(3, 2, days_ago(2000))]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_win_back_clears_segment_and_new_as_of_applies_without_orders(
    spark, tmp_path, deliver
):
    customers_df = make_table_df(
        spark, "dw_customers", [customer(1, "A"), customer(2, "B")]
    )

    def run_alerts(stream_df, policy=STANDARD):
        job = SegmentAlertStream(spark, str(tmp_path / "job"), customers_df, policy)
        job.catch_up(stream_df)
        return rows(
            job.summary.read(), "c_mktsegment", "avg_days_silent", "silence_alert"
        )

    stream_df = deliver("dw_orders", [order(1, 1, 600), order(2, 2, 400)])
    assert run_alerts(stream_df) == [("A", 600, True), ("B", 400, False)]
    assert run_alerts(deliver("dw_orders", [order(3, 1, 150)])) == [("B", 400, False)]
    later_policy = replace(STANDARD, as_of=days_ago(-200))
    assert run_alerts(stream_df, later_policy) == [("A", 350, False), ("B", 600, True)]


def test_revenue_at_risk_resets_to_null_when_only_null_prices_remain(
    spark, tmp_path, deliver
):
    customers_df = make_table_df(spark, "dw_customers", [customer(1), customer(2)])
    job = SegmentAlertStream(spark, str(tmp_path / "job"), customers_df)
    job.catch_up(
        deliver("dw_orders", [order(1, 1, 400, price=5), order(2, 2, 400, price=None)])
    )
    job.catch_up(deliver("dw_orders", [order(3, 1, 0)]))
    assert rows(job.summary.read(), "churned_customers", "revenue_at_risk") == [
        (1, None)
    ]


def test_late_order_merges_periods_and_retracts_their_events(spark, tmp_path, deliver):
    job = BuyingPeriodStream(spark, str(tmp_path / "job"))
    columns = ("period_start", "total_orders", "churn_date", "is_win_back")
    job.catch_up(deliver("dw_orders", [order(1, 1, 700), order(2, 1, 100)]))
    assert rows(job.periods.read(), *columns) == [
        (days_ago(700), 1, days_ago(399), False),
        (days_ago(100), 1, None, True),
    ]
    job.catch_up(deliver("dw_orders", [order(3, 1, 400)]))
    assert rows(job.periods.read(), *columns) == [(days_ago(700), 3, None, False)]


def test_out_of_order_update_does_not_restore_deleted_order(spark, tmp_path, deliver):
    customers_df = make_table_df(spark, "dw_customers", [customer(1), customer(2)])
    orders_df = make_table_df(
        spark, "dw_orders", [order(1, 1, 500), order(2, 1, 10), order(3, 2, 450)]
    )
    job = CorrectedTierStream(spark, str(tmp_path / "job"), customers_df, orders_df)

    def apply_and_get_churned(change):
        job.catch_up(deliver("order_changes", [change]))
        return rows(job.tiers.read(), "c_custkey", "days_since_last_order")

    assert apply_and_get_churned(order_change(1, "U", 2, buyer=2, days=10)) == [
        (1, 500)
    ]
    assert apply_and_get_churned(order_change(3, "D", 2)) == [(1, 500), (2, 450)]
    assert apply_and_get_churned(order_change(2, "U", 2, buyer=1, days=10)) == [
        (1, 500),
        (2, 450),
    ]


def test_state_folder_rejects_different_thresholds_or_job(spark, tmp_path, deliver):
    folder = str(tmp_path / "job")
    stream_df = deliver("dw_orders", [order(1, 1, 700)])
    BuyingPeriodStream(spark, folder).catch_up(stream_df)
    stricter_job = BuyingPeriodStream(spark, folder, replace(STANDARD, silent_days=90))
    for conflicting_job in (stricter_job, ActivityStream(spark, folder)):
        with pytest.raises(ValueError, match="belongs to another job"):
            conflicting_job.catch_up(stream_df)


def test_later_file_missing_required_column_fails_with_column_name(
    spark, tmp_path, deliver
):
    job = ActivityStream(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver(
            "dw_orders", [order(1, 1, 700), order(2, 1, None)], drop_columns=["o_clerk"]
        )
    )
    with pytest.raises(
        StreamingQueryException, match="lacks the required column o_orderdate"
    ):
        job.catch_up(
            deliver("dw_orders", [order(3, 1, 5)], drop_columns=["o_orderdate"])
        )
    assert rows(job.totals.read(), "total_orders", "last_order_date") == [
        (2, days_ago(700))
    ]


def test_single_key_lookup_prunes_files(spark, tmp_path, odd_folder):
    customers_df, orders_df = read_tables(spark, odd_folder)
    alerts = SegmentAlertStream(spark, str(tmp_path / "alerts"), customers_df)
    periods = BuyingPeriodStream(spark, str(tmp_path / "periods"))
    tiers = CorrectedTierStream(spark, str(tmp_path / "tiers"), customers_df, orders_df)
    for job in (alerts, periods):
        job.catch_up(Warehouse(spark, odd_folder).stream("dw_orders"))
    tiers.seed()
    for table in (
        alerts.buyers,
        periods.periods,
        tiers.lookup.by_order,
        tiers.lookup.by_customer,
    ):
        (key,) = table.keys
        value = table.read().first()[key]
        matched_df = table.read(matching=spark.range(value, value + 1).toDF(key))
        assert rows(matched_df) == rows(table.read().filter(f"{key} = {value}"))
        assert len(matched_df.inputFiles()) <= len(table.read().inputFiles()) / 10


@pytest.mark.parametrize(
    "kind", [SegmentAlertStream, WeeklyOrderStream, CorrectedTierStream]
)
def test_long_running_stream_prunes_customer_partitions_for_single_key(
    spark, tmp_path, odd, odd_folder, deliver, kind
):
    num_inputs, source, result_attr, sql = JOBS[kind]
    job = kind(
        spark, str(tmp_path / "job"), *read_tables(spark, odd_folder)[:num_inputs]
    )
    deliver(source, odd[source][:-1])
    query = job.start(deliver(source, odd[source][-1:]), every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        getattr(job, result_attr).read(), sql, odd_folder, ["seq", "avg_customer_value"]
    )

    keys_df = job.customers.select("c_custkey")
    matched_df = job.customers_for(
        keys_df.filter(keys_df.c_custkey == keys_df.first()[0])
    )
    assert matched_df.count() == 1
    assert (
        len(matched_df.inputFiles()) <= len(job.customers_for(keys_df).inputFiles()) / 5
    )
