"""Check prompts, summaries, reports and messages for layout and agreement with reference SQL."""

import json
from pathlib import Path
from uuid import uuid4

import pytest

from ebbwatch.operators.reporting import report_facts
from ebbwatch.operators.summaries import (
    ModelService,
    with_computed_summary,
    with_model_summary,
    with_summary,
)
from ebbwatch.plans import reports, reports_sql, year_end_sql
from ebbwatch.plans.year_end import read_churned
from tests.support import assert_matches_sql, rows, run_sql


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def summaries(spark, folder):
    return reports.executive_summaries(spark, folder)


@pytest.fixture(scope="module")
def facts(spark, odd_folder):
    return report_facts(
        read_churned(spark, odd_folder, "c_nationkey"), by=["c_nationkey"]
    )


def test_summaries_include_metrics_and_alerts(summaries, folder):
    assert_matches_sql(
        summaries, reports_sql.TERRITORY_FIGURES, folder, more=["summary"]
    )
    alerts = dict(run_sql(reports_sql.TERRITORY_ALERT_LINES, folder)[1])
    for territory, churned, revenue, high, medium, low, top_segment, text in rows(
        summaries
    ):
        assert text.startswith("NULL" if revenue is None else f"${revenue:,.2f}")
        assert f" {churned} customers" in text
        assert f"{high} are HIGH, {medium} are MEDIUM and {low} are LOW" in text
        assert f'segment is "{"NULL" if top_segment is None else top_segment}"' in text
        assert alerts[territory] in text
        assert "\n1. " in text and "\n2. " in text


def test_prompts_contain_exact_territory_rows_in_order(spark, folder):
    prompts_df = reports.summary_prompts(spark, folder)
    extra_columns = ["churned_customers", "revenue_at_risk", "prompt"]
    assert_matches_sql(
        prompts_df, reports_sql.TERRITORY_ALERT_LINES, folder, more=extra_columns
    )
    sql_by_title = {
        "Segments": year_end_sql.segments("c_nationkey"),
        "Segments by tier": year_end_sql.tiers("c_nationkey"),
    }
    tables = {
        title: run_sql(f"SELECT report, * EXCLUDE (report) FROM {sql}", folder)[1]
        for title, sql in sql_by_title.items()
    }

    def tokenize(values):
        return " ".join(
            "NULL" if value is None else str(value) for value in values
        ).split()

    for territory, churned, revenue, alerts, prompt in rows(prompts_df):
        assert "250-300 words" in prompt and prompt.endswith(f"\n{alerts}")
        assert f"customers: {churned}\n" in prompt
        assert f"risk: {'NULL' if revenue is None else revenue}\n" in prompt
        for title, table in tables.items():
            rendered_lines = (
                prompt.split(f"\n{title}\n")[1].split("\n\n")[0].split("\n")[1:]
            )
            expected_rows = [tokenize(row[2:]) for row in table if row[0] == territory]
            assert [line.split() for line in rendered_lines] == expected_rows


def test_reports_and_messages_have_matching_content(spark, folder, summaries):
    reports_df = reports.risk_reports(spark, folder)
    assert_matches_sql(
        reports_df, reports_sql.TERRITORY_FINDINGS, folder, ["file_name", "report"]
    )
    summary_by_territory = dict(rows(summaries, "c_nationkey", "summary"))
    report_by_territory = {}
    for territory, file_name, findings, report in rows(reports_df):
        top_rule, _, generated, bottom_rule, rest = report.split("\n", 4)
        assert file_name == "churn_report_1999-01-04_08-00.txt"
        assert top_rule == bottom_rule == "=" * 60
        assert generated == "Generated: January 04, 1999 at 08:00"
        assert (
            rest
            == f"\n{findings}\n\nAI EXECUTIVE SUMMARY\n{'-' * 60}\n{summary_by_territory[territory]}"
        )
        report_by_territory[territory] = report

    outbox_df = reports.report_outbox(spark, folder)
    extra_columns = ["message_id", "body", "attachment"]
    assert_matches_sql(outbox_df, reports_sql.OUTBOX_ENVELOPES, folder, extra_columns)
    messages = outbox_df.collect()
    assert len({message.message_id for message in messages}) == len(messages)
    for message in messages:
        assert (
            message.attachment
            == f"{report_by_territory[message.c_nationkey]}\n".encode()
        )
        assert message.body == (
            f"Hello,\n\nANOMALY STATUS:\n{message.alerts}\n\n"
            f"EXECUTIVE SUMMARY:\n{summary_by_territory[message.c_nationkey]}\n\nFull report attached."
        )


def test_null_revenue_segment_is_not_top_segment(spark):
    churned_df = spark.sql(
        """SELECT col1 AS c_mktsegment, CAST(col2 AS DECIMAL(38, 2)) AS total_revenue,
            'LOW' AS churn_risk_tier, 400L AS days_since_last_order
        FROM VALUES ('unpriced', NULL), (NULL, -5), ('credited', -5)"""
    )
    assert (
        with_computed_summary(report_facts(churned_df)).first().top_segment
        == "credited"
    )


def test_model_is_called_once_per_prompt_and_first_choice_is_used(
    spark, odd_folder, tmp_path
):
    log_dir = str(tmp_path)

    # Stub model that logs each request and returns synthetic responses.
    def stub_model(request):
        Path(log_dir, uuid4().hex).write_text(json.dumps(request))
        return {
            "choices": [
                {"message": {"content": text}} for text in (f"a {uuid4()}", "b")
            ]
        }

    summaries_df = reports.model_written_summaries(spark, odd_folder, stub_model)
    first_read = rows(summaries_df, "summary", "summary_source", "model_error")
    assert first_read == rows(summaries_df, "summary", "summary_source", "model_error")
    assert {(text[0], *rest) for text, *rest in first_read} == {("a", "model", None)}
    requests = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert [request["max_tokens"] for request in requests] == [1024] * len(first_read)
    prompts = rows(reports.summary_prompts(spark, odd_folder), "prompt")
    assert (
        sorted((request["messages"][0]["content"],) for request in requests) == prompts
    )


def test_model_response_with_wrong_total_is_kept_but_flagged(facts):
    # Stub model that reports the correct customer count but greatly overstates the revenue.
    def stub_model(request):
        count = (
            request["messages"][0]["content"].split("Churned customers: ")[1].split()[0]
        )
        return {
            "choices": [
                {"message": {"content": f"{count} customers, worth $900 billion."}}
            ]
        }

    summaries_df = with_model_summary(facts, stub_model)
    verdicts = rows(
        summaries_df, "summary_source", "revenue_verdict", "customers_verdict"
    )
    assert set(verdicts) == {("model", "overstated", "ok")}
    assert with_summary(facts, None).dtypes == summaries_df.dtypes


@pytest.mark.parametrize(
    "bad_reply", [None, {"error": {"type": "busy"}}, '{"choices": [']
)
def test_failed_model_call_is_retried(facts, bad_reply):
    seen = set()

    # Stub model that fails the first attempt at each request and succeeds on retry.
    def stub_model(request):
        if str(request) not in seen:
            seen.add(str(request))
            if bad_reply is None:
                raise TimeoutError("busy")
            return bad_reply
        return '{"choices": [{"message": {"content": "second try"}}]}'

    summaries_df = with_model_summary(
        facts, ModelService(stub_model, attempts=2, pause_seconds=0)
    )
    assert set(rows(summaries_df, "summary", "model_error")) == {("second try", None)}


@pytest.mark.parametrize(
    ("model", "error"),
    [
        (lambda request: 1 / 0, "ZeroDivisionError: division by zero"),
        (lambda request: {"choices": []}, "unusable reply"),
        (lambda request: {"error": "quota"}, 'error reply: "quota"'),
    ],
)
def test_model_failure_falls_back_to_computed_summary(facts, model, error):
    summaries_df = with_model_summary(facts, ModelService(model, pause_seconds=0))
    assert set(rows(summaries_df, "summary_source", "model_error")) == {
        ("computed", error)
    }
    columns = ("c_nationkey", "summary")
    assert rows(summaries_df, *columns) == rows(with_computed_summary(facts), *columns)
