"""Tests for merging change feeds with partial, out-of-order, duplicate and interrupted batches."""

import pytest
from pyspark.sql.functions import assert_true, col

from ebbwatch.jobs.corrections import OrderLookup
from ebbwatch.jobs.merges import ActivityTable, MergedTable
from ebbwatch.operators.activity import order_totals
from ebbwatch.operators.changes import CUSTOMER_FEED, ORDER_FEED
from ebbwatch.plans import upkeep_sql
from ebbwatch.sources import keyed_table
from ebbwatch.sources.keyed_table import KeyedTable
from tests.support import (
    assert_matches_sql,
    customer,
    customer_change,
    days_ago,
    make_table_df,
    money,
    order,
    order_change,
    rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("feed", "base", "changes", "sql"),
    [
        (ORDER_FEED, "dw_orders", "order_changes", upkeep_sql.ORDER_CHANGE_MERGE),
        (
            CUSTOMER_FEED,
            "dw_customers",
            "customer_changes",
            upkeep_sql.CUSTOMER_CHANGE_MERGE,
        ),
    ],
    ids=["orders", "customers"],
)
def test_overlapping_and_replayed_batches_match_single_merge(
    spark, tmp_path, odd, odd_folder, feed, base, changes, sql
):
    columns, expected = run_sql(sql, odd_folder)

    def merge_batch(records):
        table = MergedTable(spark, str(tmp_path), feed).start_from(
            make_table_df(spark, base, odd[base])
        )
        table.merge(make_table_df(spark, changes, records))
        return table.read()

    merge_batch(odd[changes][:100])
    assert rows(merge_batch(odd[changes][80:]), *columns) == expected
    assert rows(merge_batch(odd[changes]), *columns) == expected


def test_non_feed_columns_are_preserved_after_delete_and_reinsert(spark, tmp_path):
    base_df = make_table_df(
        spark, "dw_customers", [customer(1, "OLD", c_acctbal=money(12), c_phone="00-1")]
    )
    table = MergedTable(spark, str(tmp_path), CUSTOMER_FEED).start_from(base_df)
    table.merge(
        make_table_df(spark, "customer_changes", [customer_change(9, "D", 1, 20, None)])
    )
    assert table.read().isEmpty()
    table.merge(
        make_table_df(
            spark, "customer_changes", [customer_change(3, "I", 1, 10, "NEW")]
        )
    )
    columns = ("c_mktsegment", "c_acctbal", "c_phone", "origin")
    assert rows(table.read(), *columns) == [("NEW", 12, "00-1", "updated")]


def test_failed_merge_leaves_table_unchanged(
    spark, tmp_path, odd, odd_folder, monkeypatch
):
    orders_df = make_table_df(spark, "dw_orders", odd["dw_orders"]).select(
        ORDER_FEED.key, *ORDER_FEED.values
    )
    changes_df = make_table_df(spark, "order_changes", odd["order_changes"])
    table = MergedTable(spark, str(tmp_path), ORDER_FEED).start_from(orders_df)
    original_upsert = KeyedTable.upsert

    def fail_while_writing(self, merged_df, version):
        key_assertion = assert_true(col("o_orderkey") < 100, "stopped")
        original_upsert(self, merged_df.filter(key_assertion.isNull()), version=version)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail_while_writing)
        table.merge(changes_df)
    assert rows(table.read().drop("origin")) == rows(orders_df)
    table.merge(changes_df)
    assert_matches_sql(table.read(), upkeep_sql.ORDER_CHANGE_MERGE, odd_folder)


def test_refresh_applies_cancellations_and_reassignments_idempotently(spark, tmp_path):
    base_orders = [order(1, 1, 500), order(2, 1, 10), order(3, 2, 30), order(4, 3, 40)]
    orders_df = make_table_df(spark, "dw_orders", base_orders)
    cancelled = order_change(1, "D", 2)
    reassigned = order_change(2, "U", 3, buyer=4, days=30, price=7)
    changes_df = make_table_df(spark, "order_changes", [cancelled, reassigned])
    table = ActivityTable(spark, str(tmp_path)).start_from(orders_df)
    for _ in range(2):
        table.refresh(orders_df, changes_df)
        assert rows(
            table.read(), "o_custkey", "total_revenue", "last_order_date", "refreshed"
        ) == [
            (1, 100, days_ago(500), True),
            (3, 100, days_ago(40), False),
            (4, 7, days_ago(30), True),
        ]


@pytest.mark.parametrize(
    ("repeats_earlier", "limit"), [(True, "10m"), (False, "10m"), (True, "-1")]
)
def test_refresh_matches_full_recompute_after_each_batch(
    spark, tmp_path, configure, repeats_earlier, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    base_orders = [
        order(1, 1, 10, 7),
        order(2, 3, 20, 8),
        *(order(10 + n, n, 600) for n in range(1, 8)),
    ]
    orders_df = make_table_df(spark, "dw_orders", base_orders).select(
        ORDER_FEED.key, *ORDER_FEED.values
    )
    # Order 1 is reassigned then cancelled, 2 is reassigned twice, and 3 is inserted then cancelled.
    reassignments = [
        order_change(1, "U", 1, 2, 10, 7),
        order_change(2, "U", 2, 4, 20, 8),
    ]
    first_batch = [*reassignments, order_change(3, "I", 3, 9, 30, 9)]
    second_batch = [
        order_change(4, "D", 1),
        order_change(5, "U", 2, 5, 20, 8),
        order_change(6, "D", 3),
    ]
    activity_table = ActivityTable(spark, str(tmp_path / "activity")).start_from(
        orders_df
    )
    merged_table = MergedTable(spark, str(tmp_path / "orders"), ORDER_FEED).start_from(
        orders_df
    )
    for batch in (
        first_batch,
        first_batch * repeats_earlier + second_batch,
        first_batch,
    ):
        activity_table.refresh(orders_df, make_table_df(spark, "order_changes", batch))
        merged_table.merge(make_table_df(spark, "order_changes", batch))
        recomputed_df = order_totals(merged_table.read())
        assert rows(activity_table.read(), *recomputed_df.columns) == rows(
            recomputed_df
        )
    assert rows(activity_table.read().filter("refreshed"), "o_custkey") == [
        (1,),
        (3,),
        (5,),
    ]


def test_refresh_recovers_from_partial_failure(spark, tmp_path, monkeypatch):
    orders_df = make_table_df(spark, "dw_orders", [order(1, 1, 10)])
    table = ActivityTable(spark, str(tmp_path)).start_from(orders_df)
    reassignments = [
        order_change(n, "U", 1, buyer=n, days=10, price=n) for n in (2, 3, 4)
    ]
    table.refresh(orders_df, make_table_df(spark, "order_changes", reassignments[:1]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.table, "upsert", lambda *args: 1 / 0)
        table.refresh(
            orders_df, make_table_df(spark, "order_changes", reassignments[:2])
        )
    table.refresh(orders_df, make_table_df(spark, "order_changes", reassignments))
    assert rows(table.read(), "o_custkey", "total_revenue") == [(4, 4)]


@pytest.mark.parametrize("broadcast_bytes", [10, keyed_table.BROADCAST_BYTES])
def test_merged_table_read_avoids_shuffle_and_hot_key_detection(
    spark, tmp_path, odd, odd_folder, as_if_large, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(keyed_table, "BROADCAST_BYTES", broadcast_bytes)
    orders_df = make_table_df(spark, "dw_orders", odd["dw_orders"]).select(
        ORDER_FEED.key, *ORDER_FEED.values
    )
    table = MergedTable(spark, str(tmp_path), ORDER_FEED).start_from(orders_df)
    table.merge(make_table_df(spark, "order_changes", odd["order_changes"]))
    monkeypatch.setattr(type(orders_df), "freqItems", None)
    table.read().explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_matches_sql(table.read(), upkeep_sql.ORDER_CHANGE_MERGE, odd_folder)


def test_single_change_after_large_batch_matches_full_recompute(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    orders_df = make_table_df(
        spark, "dw_orders", [order(n, n % 900, n % 700, n) for n in range(4000)]
    )
    orders_df = orders_df.select(ORDER_FEED.key, *ORDER_FEED.values)
    large_batch = [
        order_change(n, "U", n, n % 800, n % 500, 2 * n) for n in range(3000)
    ]
    activity_table = ActivityTable(spark, str(tmp_path / "activity")).start_from(
        orders_df
    )
    merged_table = MergedTable(spark, str(tmp_path / "orders"), ORDER_FEED).start_from(
        orders_df
    )
    for batch in (large_batch, [order_change(3000, "U", 1000, 7, 0, 1)]):
        activity_table.refresh(orders_df, make_table_df(spark, "order_changes", batch))
        merged_table.merge(make_table_df(spark, "order_changes", batch))
    recomputed_df = order_totals(merged_table.read())
    assert rows(activity_table.read(), *recomputed_df.columns) == rows(recomputed_df)


def test_refresh_with_many_new_customers_skips_order_owner_lookup(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    orders_df = make_table_df(
        spark, "dw_orders", [order(n, n, n % 700, n) for n in range(8000)]
    )
    table = ActivityTable(spark, str(tmp_path)).start_from(
        orders_df.filter("o_orderkey < 2")
    )
    cancelled_df = make_table_df(spark, "order_changes", [order_change(1, "D", 0)])
    monkeypatch.setattr(OrderLookup, "owners_of", None)
    table.refresh(orders_df, cancelled_df, orders_df.filter("o_orderkey >= 2"))
    recomputed_df = order_totals(orders_df.filter("o_orderkey > 0"))
    assert rows(table.read(), *recomputed_df.columns) == rows(recomputed_df)
