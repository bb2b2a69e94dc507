"""Ingestion tests for order files, duplicate loads and model replies. All test data is synthetic."""

import json
from datetime import date, datetime

from ebbwatch.jobs.intake import (
    load_order_export,
    store_cleaned_orders,
    take_in_replies,
)
from ebbwatch.operators.quality import deduplicate_orders
from ebbwatch.operators.replies import fact_check
from tests.support import make_table_df, money, order, rows


def reply(content):
    return json.dumps(
        {"choices": [{"message": {"content": content}, "finish_reason": "stop"}]}
    )


def call(call_id, body, status=200, **columns):
    defaults = {
        "report_id": call_id,
        "called_at": datetime(1998, 1, 5),
        "http_status": status,
    }
    return {"call_id": call_id, "reply": body, **defaults, **columns}


def test_lines_are_parsed_or_quarantined_and_reload_is_idempotent(spark, tmp_path):
    padded_line = " 07 ||F|-1.5|1999-02-28|1-RUSH||1| soon "
    raw_lines = ["O_ORDERKEY|x", padded_line, "7|8|F|1|1999-02-29||||", None]
    lines = [
        {"line_id": n, "file_name": "a.tbl", "raw_line": text}
        for n, text in enumerate(raw_lines)
    ]
    load_order_export(make_table_df(spark, "order_export", lines[:3]), str(tmp_path))
    orders, quarantine = load_order_export(
        make_table_df(spark, "order_export", lines), str(tmp_path)
    )
    assert rows(orders) == [
        (
            "a.tbl",
            1,
            7,
            None,
            "F",
            money("-1.50"),
            date(1999, 2, 28),
            "1-RUSH",
            None,
            1,
            "soon",
        )
    ]
    assert rows(quarantine) == [
        ("a.tbl", 2, raw_lines[2], "bad_date"),
        ("a.tbl", 3, None, "bad_shape"),
    ]


def test_deduplication_keeps_latest_load_and_is_idempotent(spark, tmp_path):
    reloaded = order(
        1, 5, 10, price=1, o_loaded_at=datetime(1999, 2, 1), o_clerk="kept"
    )
    tied = [order(2, 5, 10, price=None), order(2, 5, 10, price=-1, o_clerk="kept")]
    orders = make_table_df(
        spark, "dw_orders", [order(1, 5, 10, price=9), reloaded, reloaded, *tied]
    )
    cleaned = store_cleaned_orders(orders, str(tmp_path))
    assert cleaned.columns == orders.columns
    assert rows(cleaned, "o_orderkey", "o_clerk") == [(1, "kept"), (2, "kept")]
    assert rows(deduplicate_orders(cleaned)) == rows(cleaned)


def test_unusable_calls_are_quarantined_with_raw_reply(spark, tmp_path):
    valid_body = reply("fine")
    malformed = [
        valid_body[:-1],
        valid_body + " x",
        valid_body + "]",
        valid_body + ',"1"',
    ]
    malformed += [valid_body.replace('"', "'"), "", None]
    no_content = [
        reply(""),
        reply(None),
        reply(12),
        reply(["a"]),
        f"[{valid_body}]",
        '{"choices": []}',
    ]
    cases = [(valid_body, None, "timeout"), (valid_body, 429, "http_error")]
    cases += [(body, 200, "malformed") for body in malformed]
    cases += [(body, 200, "no_content") for body in no_content]
    calls = make_table_df(
        spark, "summary_calls", [call(n, *case[:2]) for n, case in enumerate(cases)]
    )
    take_in_replies(calls, str(tmp_path))
    summaries, quarantine = take_in_replies(calls, str(tmp_path))
    assert rows(summaries, "status", "summary", "words") == [
        ("missing", None, None)
    ] * len(cases)
    assert [
        row[1:] for row in rows(quarantine, "call_id", "reply", "http_status", "fault")
    ] == cases


def test_accepts_valid_json_rejected_by_spark_parser(spark, tmp_path):
    text = "$5 from 2 customers, café"
    usages = ['{"t": 1, "t": 1}', "9" * 6000, "[" * 1200 + "]" * 1200]
    usable = [f'{reply(text)[:-1]}, "usage": {usage}}}' for usage in usages]
    usable.append(f'{{"choices": [], {reply(text)[1:]}')
    unusable = [f'{reply(text)[:-1]}, "choices": []}}', f"{usable[0]} x"]
    unusable.append(usable[0].replace("1}", "NaN}"))
    calls = make_table_df(
        spark, "summary_calls", map(call, range(7), [*usable, *unusable])
    )
    summaries, quarantine = take_in_replies(calls, str(tmp_path))
    assert rows(summaries.dropna(), "call_id", "summary") == [
        (n, text) for n in range(4)
    ]
    faults = rows(quarantine, "call_id", "fault")
    assert faults == [(4, "no_content"), (5, "malformed"), (6, "malformed")]
    assert rows(fact_check(calls), "call_id", "claimed_customers") == [
        (n, 2) for n in range(4)
    ]


def test_selects_latest_usable_call_and_preserves_its_text(spark, tmp_path):
    text = ' "café" \U0001f4c1\tend\r\n'
    calls = [
        call(1, reply("tied, with a lower id"), report_id=9),
        call(2, reply(text), report_id=9),
        call(3, reply("earlier"), report_id=9, called_at=datetime(1998, 1, 1)),
        call(4, reply("refused"), 429, report_id=9, called_at=datetime(1998, 2, 1)),
    ]
    summaries, _ = take_in_replies(
        make_table_df(spark, "summary_calls", calls), str(tmp_path)
    )
    assert rows(summaries) == [(9, 4, 2, text, 2, "off_length")]


def test_fact_check_parses_complete_numbers_and_applies_exact_thresholds(spark):
    cases = {
        "$1.05 MILLION, 105 customers": (1_050_000, "ok", 105, "ok"),
        "$1,050,000.01, $1 million; 94 customers": (
            1_050_000.01,
            "overstated",
            94,
            "understated",
        ),
        "$950 thousand in 1998, 3, 95 customers": (950_000, "ok", 95, "ok"),
        "$1  million in release 1.2.100 customers": (1, "understated", 100, "ok"),
        f"${'9' * 40} and 100 Customers": (1e40, "overstated", None, "unchecked"),
        "$ 1 million": (None, "unchecked", None, "unchecked"),
    }
    figures = [{"accounts": 100, "amount": money(1_000_000)}]
    calls = [call(n, reply(text), figures=figures) for n, text in enumerate(cases)]
    checked = fact_check(make_table_df(spark, "summary_calls", calls))
    claims = checked.drop("actual_revenue", "actual_customers")
    assert [row[1:] for row in rows(claims)] == list(cases.values())
