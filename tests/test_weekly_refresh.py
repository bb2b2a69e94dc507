"""Tests for the weekly job across incremental loads and failures, using synthetic branch lines."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter

from ebbwatch.jobs.weekly_refresh import Deliveries, WeeklyRefresh
from ebbwatch.sources.configured import Sources
from tests.support import (
    customer,
    customer_change,
    file_mtimes,
    make_table_df,
    order,
    order_change,
    rows,
    write_warehouse,
)

FIRST = datetime(1999, 2, 22, 8)
SECOND = datetime(1999, 3, 1, 8)
THIRD = datetime(1999, 3, 8, 8)


@pytest.fixture
def deliveries(spark, tmp_path):
    """Return inputs where order 2 is reassigned to customer 2 by run 2 and deleted by run 3."""

    def build_deliveries(*raw_lines):
        folder = write_warehouse(
            tmp_path / f"in-{len(raw_lines)}",
            dw_customers=[customer(1, "A"), customer(2, "B"), customer(3, "C")],
            dw_orders=[
                order(1, 1, 600),
                order(2, 1, 10, price=7),
                order(3, 2, 600),
                order(4, 3, 700, price=1, o_loaded_at=SECOND),
            ],
            order_changes=[
                order_change(1, "U", 2, 2, 10, 7),
                order_change(2000, "D", 2),
            ],
            customer_changes=[customer_change(1, "U", 3, -58, "D")],
            order_export=[
                dict(line_id=n, file_name="a.tbl", raw_line=line)
                for n, line in enumerate(raw_lines)
            ],
        )
        return Deliveries.from_sources(spark, Sources.in_folder(folder))

    lines = ["8|3|F|20|1997-01-01||||", "broken", "9|3|F|300|1999-02-27||||"]
    return build_deliveries(*lines[:1]), build_deliveries(*lines)


def test_restart_after_failure_processes_inputs_exactly_once(
    spark, tmp_path, deliveries, monkeypatch
):
    initial_inputs, updated_inputs = deliveries
    job = WeeklyRefresh(spark, str(tmp_path / "job"))
    assert job.run(initial_inputs, FIRST)
    first_run_rows = rows(job.states())
    assert [row[1:] for row in first_run_rows] == [
        ("A", "ACTIVE", 1, 2, 107),
        ("B", "LOW", 1, 1, 100),
        ("C", "LOW", 1, 1, 20),
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("ebbwatch.jobs.weekly_refresh.run_report", lambda *args: 1 / 0)
        job.run(updated_inputs, SECOND)
    assert rows(job.states()) == first_run_rows

    restarted = WeeklyRefresh(spark, job.folder)
    assert restarted.run(updated_inputs, THIRD)
    assert rows(restarted.states()) == [
        *first_run_rows,
        (date(1999, 3, 8), "A", "LOW", 1, 1, 100),
        (date(1999, 3, 8), "B", "LOW", 1, 1, 100),
        (date(1999, 3, 8), "D", "ACTIVE", 1, 3, 321),
    ]
    assert rows(restarted.quarantine.read(), "raw_line", "reason") == [
        ("broken", "bad_shape")
    ]
    assert len(list(tmp_path.rglob("churn_report_*.txt"))) == 2

    mtimes_before = file_mtimes(tmp_path / "job")
    assert not restarted.run(updated_inputs, THIRD) and not restarted.run(
        updated_inputs, SECOND
    )
    assert file_mtimes(tmp_path / "job") == mtimes_before


@pytest.fixture
def scans(monkeypatch, capsys, configure):
    """Return a helper that lists the FileScan plan nodes of Parquet writes since its last call."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]


def test_writes_fully_scan_stored_orders_and_activity_once_per_run(
    spark, tmp_path, deliveries, as_if_large, scans
):
    job = WeeklyRefresh(spark, str(tmp_path / "job"))
    for inputs, run_time in zip(deliveries, (FIRST, THIRD)):
        job.run(inputs, run_time)
        full_scans = [scan for scan in scans() if "PartitionFilters: []" in scan]
        assert sum("/job/orders" in scan for scan in full_scans) == 1
        assert sum("/job/activity/0" in scan for scan in full_scans) == 1


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_handles_duplicates_nulls_and_late_arriving_changes(
    spark, tmp_path, deliveries, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    orders = [order(1, 1, 600)] * 2 + [
        order(2, None, 10),
        order(3, 2, None, None),
        order(4, 3, 10),
    ]
    delete_event = order_change(1, "D", 4)
    update_event = order_change(2, "U", 2, 3, 10, 5)
    initial_inputs = replace(
        deliveries[0],
        orders=make_table_df(spark, "dw_orders", orders),
        branch_lines=make_table_df(spark, "order_export", []),
        order_changes=make_table_df(spark, "order_changes", [delete_event] * 2),
        customer_changes=make_table_df(spark, "customer_changes", []),
    )
    # Late-arriving changes: all are timestamped before the run that missed them.
    updated_inputs = replace(
        initial_inputs,
        order_changes=make_table_df(
            spark,
            "order_changes",
            [delete_event, update_event, order_change(3, "D", 3)],
        ),
        customer_changes=make_table_df(
            spark, "customer_changes", [customer_change(1, "U", 1, 5, None)]
        ),
    )
    job = WeeklyRefresh(spark, str(tmp_path / "job"))
    job.run(initial_inputs, SECOND)
    job.run(updated_inputs, THIRD)
    assert [row[1:] for row in rows(job.states())] == [
        ("A", "LOW", 1, 2, 200),
        ("B", "NONE", 1, 1, None),
        ("C", "NONE", 1, 0, None),
        ("B", "NONE", 1, 0, None),
        ("C", "ACTIVE", 1, 1, 5),
        (None, "LOW", 1, 2, 200),
    ]
    assert rows(job.activity.read(), "o_custkey", "refreshed") == [
        (1, False),
        (3, True),
    ]
    segments_df = spark.read.parquet(f"{job.folder}/report/segments")
    assert rows(segments_df, "c_mktsegment", "revenue_at_risk") == [
        ("A", 200),
        (None, 200),
    ]
