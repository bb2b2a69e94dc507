"""Synthetic edge-case data for a small test warehouse.

Values are sampled from short lists at and around every threshold, so ties, nulls, duplicates and
boundary cases occur in many combinations. One hot customer key has a third of the orders and changes.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    Record,
    customer,
    customer_change,
    days_ago,
    money,
    order,
    order_change,
    write_warehouse,
)

HOT_KEY = 7
KEYS = [0, -3, 2**62, *range(1, 118)]
SEGMENTS = [
    "MARINE",
    "MARINE",
    "TEXTILE",
    "marine",
    "MARINE ",
    "",
    None,
    "NULL",
    "100%s",
]
SEGMENTS += ["CAFÉ", "CAFÉ", "Ａ wide", "\U0001f4c1 old ledger, carried over"]
DAYS = [
    None,
    -32,
    -1,
    0,
    3,
    269,
    270,
    299,
    300,
    301,
    302,
    303,
    304,
    364,
    365,
    400,
    401,
    402,
]
DAYS += [510, 511, 600, 601, 602, 603, 665, 666, 702, 903, 1400, 2200, 2500, 2900]
PRICES = [
    None,
    "0",
    "-250000",
    "0.01",
    "500000",
    "1000000",
    "1000000.01",
    "1500000",
    "1500000.01",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    return {
        "dw_customers": [_random_customer(rng, key) for key in KEYS],
        "dw_orders": _with_duplicates(rng, [_random_order(rng) for _ in range(330)]),
        "order_changes": _with_duplicates(
            rng, [_random_order_change(rng, n) for n in range(150)]
        ),
        "customer_changes": _with_duplicates(
            rng, [_random_customer_change(rng, n) for n in range(240)]
        ),
        "order_export": [_random_export_line(rng, n) for n in range(400)],
        "summary_calls": [_random_summary_call(rng, n) for n in range(200)],
        "territories": [
            {"n_nationkey": key, "n_name": f"T{key}", "r_name": region}
            for key, region in enumerate(["NORTH", "NORTH", "UNKNOWN", "SOUTH"])
        ],
        "report_recipients": [
            {"c_nationkey": nation, "recipient": address}
            for nation in (0, 1, 1, None, 55)
            for address in (
                "a@x.example",
                " A@X.example ",
                "É@x.example",
                "nobody",
                "",
                None,
            )
        ],
        "run_requests": [
            {
                "run_id": 2**40 - n,
                "run_kind": "launch",
                "requested_at": datetime.fromisoformat(ts),
            }
            for n, ts in enumerate(
                [
                    "1985-01-01 00:00",
                    "1998-03-06 12:00",
                    "1998-04-05 02:30",
                    "1998-12-31 00:00",
                ]
                + ["1998-12-31 11:59:01", "1998-12-31 11:59:59", "1998-12-31 11:59:59"]
            )
        ],
        "risk_policies": [
            _make_policy("standard", 0, 300, 400, 300, 400),
            _make_policy("overlapping", 184, 90, 100, 0, 9999),
            _make_policy("inverted_range", -90, 300, 400, 400, 300),
            _make_policy("everyone", 0, -1000, 400, 300, 400),
            _make_policy("nobody", 0, 36500, 400, 300, 400),
        ],
    }


def write_edge_case_warehouse(folder: Path, tables: dict[str, list[Record]]) -> str:
    """Write the tables, plus copies of customers and orders with different table names and types."""
    write_warehouse(folder, **tables)
    pq.write_table(
        pq.read_table(folder / "dw_customers.parquet"), folder / "customer.parquet"
    )
    orders = pq.read_table(folder / "dw_orders.parquet")
    prices = [
        1.005,
        -2.675,
        float("nan"),
        float("inf"),
        1e16,
        1e-7,
        123456789.125,
        None,
    ]
    external_columns = {
        "o_orderkey": pa.array(range(len(orders)), pa.int64()),
        "o_custkey": orders["o_custkey"],
        "o_orderdate": orders["o_loaded_at"],
        "o_totalprice": pa.array((prices * len(orders))[: len(orders)], pa.float64()),
    }
    pq.write_table(pa.table(external_columns), folder / "orders.parquet")
    return str(folder)


def _with_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    all_records = records + rng.choices(records, k=len(records) // 8)
    rng.shuffle(all_records)
    return all_records


def _random_customer_key(rng: random.Random) -> int:
    return HOT_KEY if rng.random() < 1 / 3 else rng.choice([*KEYS, 900, 901])


def _random_customer(rng: random.Random, key: int) -> Record:
    phone = rng.randrange(90)
    street = rng.randrange(90)
    return customer(
        key,
        rng.choice(SEGMENTS),
        c_nationkey=rng.choice([0, 0, 1, 2, 99, None]),
        c_phone=rng.choice(
            [f"00-{phone}", f"(00) {phone}", f"00{phone}", "n/a", "٣", None]
        ),
        c_address=rng.choice(
            [f"{street} Quay", f" {street} QUAY ", f"00{street}", " ", None]
        ),
        c_acctbal=money(rng.choice([None, "-10.50", "0", "7000"])),
    )


def _random_order(rng: random.Random) -> Record:
    customer_key = None if rng.random() < 0.03 else _random_customer_key(rng)
    record = order(
        rng.randrange(900), customer_key, rng.choice(DAYS), rng.choice(PRICES)
    )
    load_delay = timedelta(days=rng.choice([0, 0, 0, 0, 0.5, -2, 7, 8, 300.5, 700]))
    return {**record, "o_loaded_at": record["o_loaded_at"] + load_delay}


def _random_order_change(rng: random.Random, change_id: int) -> Record:
    op, key = rng.choice("IUUD"), rng.randrange(150)
    values = (
        rng.choice([_random_customer_key(rng)] * 9 + [None]),
        rng.choice(DAYS),
        rng.choice(PRICES),
    )
    return order_change(change_id, op, key, *(() if op == "D" else values))


def _random_customer_change(rng: random.Random, change_id: int) -> Record:
    op = rng.choice("IUUUD")
    segment = None if op == "D" else rng.choice(SEGMENTS[:7])
    return customer_change(
        change_id, op, _random_customer_key(rng), rng.choice(DAYS[1:]), segment
    )


def _random_export_line(rng: random.Random, line_id: int) -> Record:
    keys = ["17"] * 20 + [
        " 007 ",
        "9" * 18,
        "9" * 19,
        "",
        "-1",
        "١",
        "5\n",
        " O_OrderKey",
    ]
    prices = ["-0.5", "12", "9" * 16 + ".99", ""] * 4
    prices += ["9" * 17, "1.", "1.005", "$3", "1e3", "\t1"]
    dates = ["1999-02-28", "2000-02-29", "0001-01-01", "1582-10-10", ""] * 2
    dates += [
        "1900-02-29",
        "0000-01-01",
        "1999-2-3",
        "1999-02-03 10:00",
        "1999-02-03\n",
    ]
    fields = [
        rng.choice(keys),
        rng.choice(keys),
        "F",
        rng.choice(prices),
        rng.choice(dates),
    ]
    full_line = "|".join([*fields, "1-RUSH", "", rng.choice(["1", "x"]), ""])
    line = rng.choice(
        [full_line] * 12 + [None, "", full_line + "|", full_line[:-1], "o_orderKey|"]
    )
    return {
        "line_id": line_id,
        "file_name": f"branch-{line_id // 150}.tbl",
        "raw_line": line,
    }


def _random_summary_call(rng: random.Random, call_id: int) -> Record:
    revenue_claim = rng.choice(
        ["$1.05 Million", "$1,050,000.01", "$950 thousand", "$949,999.", "$ 5"]
    )
    count_claim = rng.choice(
        ["105 customers", "1,060 customers", "94.9 customers", "100 Customers"]
    )
    filler = " word" * rng.choice([0, 245, 246, 247, 296, 297, 298])
    content = rng.choice(
        [f"{revenue_claim}\t{count_claim}\r\n{filler}"] * 6
        + ["", " ", None, 12, {"a": 1}]
    )
    finish_reason = rng.choice(["stop", "length", None])
    first_choice = {"message": {"content": content}, "finish_reason": finish_reason}
    body = json.dumps({"choices": [first_choice, {"message": {"content": "second"}}]})
    invalid_bodies = [
        None,
        "",
        body[:-1],
        body + "]",
        f"[{body}]",
        '{"choices": []}',
        '{"error": {}}',
    ]
    figure = {"accounts": 50, "amount": money(500_000)}
    return {
        "call_id": call_id,
        "report_id": rng.randrange(80),
        "called_at": datetime(1998, 1, rng.randint(1, 2)),
        "figures": rng.choice(
            [[figure, figure]] * 4 + [[figure, {}, None], [{}], [], None]
        ),
        "http_status": rng.choice([200] * 6 + [429, None]),
        "reply": rng.choice([body] * 20 + invalid_bodies),
    }


def _make_policy(
    name: str,
    days: int,
    silent_days: int,
    high_days: int,
    medium_min: int,
    medium_max: int,
) -> Record:
    return {
        "policy_name": name,
        "as_of": days_ago(days),
        "silent_days": silent_days,
        "high_days": high_days,
        "high_revenue": money(1_500_000),
        "medium_min_days": medium_min,
        "medium_max_days": medium_max,
        "medium_revenue": money(1_000_000),
        "share_alert_pct": money("20.5"),
        "silence_alert_days": 510,
    }
