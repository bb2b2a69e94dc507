"""Tests for report jobs and requested runs, including reruns and failure recovery."""

from dataclasses import replace
from datetime import datetime

import pytest

from ebbwatch import STANDARD
from ebbwatch.jobs.report_run import ReportArchive, run_report, run_territory_reports
from ebbwatch.jobs.requested_runs import run_requested_reports
from ebbwatch.operators.activity import order_totals
from ebbwatch.plans import reports, reports_sql, segments_sql
from ebbwatch.plans.year_end import RUN_TIME, read_tables
from ebbwatch.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    customer,
    file_mtimes,
    make_table_df,
    order,
    rows,
    run_sql,
)


def make_run_requests(spark, *timestamps):
    records = [
        {"run_id": n, "requested_at": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]
    return make_table_df(spark, "run_requests", records)


@pytest.mark.parametrize("warehouse", ["sample_folder", "odd_folder", "empty_folder"])
def test_report_run_returns_saved_report_and_message(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    (run,) = reports.risk_report_run(spark, folder).collect()
    *_, customer_count, revenue = run_sql(segments_sql.RISK_TOTALS, folder)[1][-1]
    assert (run.churned_customers, run.revenue_at_risk) == (customer_count, revenue)
    _, alert_rows = run_sql(segments_sql.SEGMENT_ALERTS, folder)
    assert run.alerts.split("\n") == [row[-1] for row in alert_rows]
    assert run.file_name == "churn_report_1999-01-04_08-00.txt"
    assert run.subject == "Churn Risk Report - January 04, 1999"
    assert f" {customer_count} customers" in run.summary
    assert ("NULL" if revenue is None else f"${revenue:,.2f}") in run.summary
    assert run.body.index(run.alerts) < run.body.index(run.summary)

    _, segments, tiers, alerts, summary = run.report.split(f"\n{'-' * 60}\n")
    for text, sql in (
        (segments, segments_sql.SEGMENT_RISK),
        (tiers, segments_sql.TIER_BREAKDOWN),
    ):
        assert text.split("\n\n")[0].count("\n") == len(run_sql(sql, folder)[1])
    assert (alerts, summary) == (f"{run.alerts}\n\nAI EXECUTIVE SUMMARY", run.summary)


def test_rerun_in_same_minute_overwrites_output_without_duplicate_message(
    spark, odd_folder, tmp_path
):
    customers_df, orders_df = read_tables(spark, odd_folder)
    tables = customers_df, order_totals(orders_df)
    archive = run_report(*tables, str(tmp_path), RUN_TIME, sender="me@x.example")
    for name, sql in (
        ("segments", segments_sql.SEGMENT_RISK),
        ("tiers", segments_sql.TIER_BREAKDOWN),
        ("alerts", segments_sql.SEGMENT_ALERTS),
    ):
        assert_matches_sql(archive.table(name), sql, odd_folder, more=["run_stamp"])
    (first_message,) = archive.table("outbox").collect()
    assert first_message.recipient == first_message.sender == "me@x.example"

    no_churn_policy = replace(STANDARD, silent_days=99_999)
    run_report(
        *tables,
        str(tmp_path),
        RUN_TIME.replace(second=40),
        no_churn_policy,
        "me@x.example",
    )
    assert archive.table("segments").isEmpty() and archive.table("tiers").isEmpty()
    assert rows(archive.table("alerts"), "rule") == [("none",)]
    (rerun_message,) = archive.table("outbox").collect()
    (file,) = tmp_path.rglob("*.txt")
    assert rerun_message.message_id == first_message.message_id
    assert (file.name, file.read_bytes()) == (
        rerun_message.attachment_name,
        rerun_message.attachment,
    )
    assert b"No anomalies detected" in rerun_message.attachment


def test_territory_reports_and_messages_use_same_model_response(
    spark, odd_folder, tmp_path
):
    # Stub model that returns a different response on every call.
    def stub_model(request):
        return {"choices": [{"message": {"content": f"Written at {datetime.now()}."}}]}

    recipients_df = Warehouse(spark, odd_folder).table("report_recipients")
    customers_df, orders_df = read_tables(spark, odd_folder, "c_nationkey")
    tables = customers_df, order_totals(orders_df)
    archive = run_territory_reports(
        *tables, recipients_df, str(tmp_path), RUN_TIME, model=stub_model
    )
    extra_columns = ["message_id", "body", "attachment", "run_stamp"]
    assert_matches_sql(
        archive.table("outbox"), reports_sql.OUTBOX_ENVELOPES, odd_folder, extra_columns
    )
    report_by_territory = dict(rows(archive.saved_reports(), "c_nationkey", "report"))
    for territory, body in rows(archive.table("outbox"), "c_nationkey", "body"):
        response = report_by_territory[territory].split("\n")[-1]
        assert response.startswith("Written at") and response in body

    with pytest.raises(ValueError, match="belongs to another job"):
        run_report(*tables, str(tmp_path), RUN_TIME)


def test_restart_finishes_pending_runs_and_skips_completed_runs(
    spark, odd_folder, tmp_path, monkeypatch
):
    requests_df = Warehouse(spark, odd_folder).table("run_requests")
    args = (requests_df, *read_tables(spark, odd_folder), str(tmp_path))
    original_store = ReportArchive.store

    def fail_on_year_end_outbox(self, name, table, stamps):
        if name == "outbox" and "1998-12-31_00-00" in stamps:
            raise InterruptedError
        return original_store(self, name, table, stamps)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReportArchive, "store", fail_on_year_end_outbox)
        run_requested_reports(*args, runs_per_pass=3)
    completed_mtimes = {
        file: mtime
        for file, mtime in file_mtimes(tmp_path).items()
        if "run_stamp=" in file and "1998-12-31" not in file
    }

    completed_df = run_requested_reports(*args, runs_per_pass=3)
    assert_matches_sql(completed_df, reports_sql.SCHEDULED_REPORT_RUNS, odd_folder)
    all_mtimes = file_mtimes(tmp_path)
    assert completed_mtimes and completed_mtimes.items() <= all_mtimes.items()
    archive = ReportArchive(spark, str(tmp_path))
    file_names = rows(completed_df, "file_name")
    assert rows(archive.saved_reports(), "file_name") == file_names
    assert rows(archive.table("outbox"), "attachment_name") == file_names

    run_requested_reports(*args)
    assert file_mtimes(tmp_path) == all_mtimes


def test_later_request_in_same_minute_replaces_run_and_includes_late_order(
    spark, tmp_path
):
    early = RUN_TIME.replace(second=5)
    late = RUN_TIME.replace(second=50)
    orders = [order(1, 1, 500), order(2, 1, 20, o_loaded_at=late)]
    tables = make_table_df(spark, "dw_customers", [customer(1)]), make_table_df(
        spark, "dw_orders", orders
    )
    columns = ("run_id", "churned_customers")
    completed_df = run_requested_reports(
        make_run_requests(spark, early), *tables, str(tmp_path)
    )
    assert rows(completed_df, *columns) == [(0, 1)]
    completed_df = run_requested_reports(
        make_run_requests(spark, early, late), *tables, str(tmp_path)
    )
    assert rows(completed_df, *columns) == [(1, 0)]
    assert ReportArchive(spark, str(tmp_path)).table("outbox").count() == 1
