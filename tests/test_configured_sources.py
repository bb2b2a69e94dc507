import csv
from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit

from ebbwatch.sources.configured import (
    Source,
    SourceError,
    Sources,
    conform_to_schema,
    require_unique_key,
)
from ebbwatch.sources.schemas import PRICE
from tests.support import money, rows


@pytest.fixture(scope="module")
def foreign_tables(spark):
    """Build tables with schema drift: different column types, order and case, plus an extra column."""
    prices = [1.005, -1.005, 12345678.9, float("nan"), float("inf"), 1e16, None]
    orders = [
        (price, "x", datetime(1998, 3, 1, 23, 59), 1, n)
        for n, price in enumerate(prices)
    ]
    return {
        "dw_orders": spark.createDataFrame(
            orders,
            "O_TotalPrice double, extra string, O_ORDERDATE timestamp_ntz, "
            "o_custkey int, o_orderkey int",
        ),
        "dw_customers": spark.createDataFrame(
            [("", 1, 'a "b", c'), (None, 2, None), (" pad ", 3, "é")],
            "C_MKTSEGMENT string, C_CUSTKEY int, c_name string",
        ),
    }


@pytest.mark.parametrize("kind", ["parquet", "orc", "csv", "json", "table"])
def test_all_source_formats_return_same_rows(spark, tmp_path, foreign_tables, kind):
    for name, df in foreign_tables.items():
        writer = df.coalesce(1).write
        if kind == "table":
            writer.saveAsTable(f"foreign_{name}")
        else:
            writer.options(
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
            )
            writer.save(f"{tmp_path}/{name}.{kind}", kind, header=True)
    catalog_sources = Sources(
        {name: Source(table=f"foreign_{name}") for name in foreign_tables}
    )
    sources = (
        catalog_sources if kind == "table" else Sources.in_folder(str(tmp_path), kind)
    )

    prices = ["1.01", "-1.01", "12345678.90", None, None, None, None]
    customers = sources.customers(spark)
    orders = sources.orders(spark)
    order_date = date(1998, 3, 1)
    assert [dtype for _, dtype in orders.dtypes] == [
        "bigint",
        "bigint",
        "decimal(18,2)",
        "date",
    ]
    assert rows(orders) == [
        (n, 1, money(price), order_date) for n, price in enumerate(prices)
    ]
    assert rows(customers) == [(1, 'a "b", c', ""), (2, None, None), (3, "é", " pad ")]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_standard_csv_preserves_quotes_commas_and_line_breaks(
    spark, tmp_path, line_end
):
    names = [
        'Acme "Best", Ltd',
        "two\nlines",
        '"',
        "ends in \\",
        'a, \\"b\\"',
        "c, \\",
        "",
        None,
    ]
    customers = [(key, name, "BUILDING") for key, name in enumerate(names)]
    with open(tmp_path / "dw_customers.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_STRINGS)
        writer.writerows([("c_custkey", "c_name", "c_mktsegment"), *customers])
    assert rows(Sources.in_folder(str(tmp_path), "csv").customers(spark)) == customers


@pytest.mark.parametrize(
    "line", ["2,short", "2,one,too,many", '2,"stray" quote,MARINE']
)
def test_load_fails_on_malformed_csv_line(spark, tmp_path, line):
    (tmp_path / "dw_customers.csv").write_text(
        f"c_custkey,c_name,c_mktsegment\n1,a,b\n{line}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        Sources.in_folder(str(tmp_path), "csv").customers(spark)


def test_json_allows_missing_descriptive_columns_but_requires_keys_and_dates(
    spark, tmp_path
):
    sources = Sources.in_folder(str(tmp_path), "json")
    (tmp_path / "dw_customers.json").write_text('{"C_CUSTKEY": 1, "c_name": "a"}\n')
    assert rows(sources.customers(spark)) == [(1, "a", None)]
    (tmp_path / "dw_orders.json").write_text('{"o_orderkey": 1, "o_totalprice": 5}\n')
    with pytest.raises(
        SourceError, match="lacks required columns: o_custkey, o_orderdate"
    ):
        sources.orders(spark)
    (tmp_path / "dw_orders.json").write_text("")
    assert rows(sources.orders(spark)) == []


def test_blank_strings_become_null_except_in_string_columns(spark):
    source = spark.sql(
        "SELECT ' 7 ' AS key, '' AS day, ' ' AS price, ' ' AS name, 1.005F AS fee"
    )
    schema = {
        "key": "bigint",
        "day": "date",
        "price": PRICE,
        "name": "string",
        "fee": PRICE,
    }
    assert rows(conform_to_schema(source, schema)) == [
        (7, None, None, " ", money("1.01"))
    ]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_timestamp_to_date_cast_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = lit(["1998-03-01T00:00:00Z", "1998-03-01T23:59:59Z"]).cast(
        "array<timestamp>"
    )
    source = spark.range(1).select(explode(timestamps).alias("day"))
    assert rows(conform_to_schema(source, {"day": "date"})) == [(date(1998, 3, 1),)] * 2


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(
        SourceError, match="dw_orders lacks required columns: o_orderdate"
    ):
        conform_to_schema(
            spark.range(1), {"id": "bigint", "o_orderdate": "date"}, "dw_orders"
        )


@pytest.mark.parametrize(
    ("keys", "fault"), [([1, None], "is null"), ([1, 2, 2], "repeats the value 2")]
)
def test_customer_key_must_be_unique_and_non_null(spark, keys, fault):
    customers = spark.range(1).select(explode(lit(keys)).alias("c_custkey"))
    with pytest.raises(SourceError, match=f"c_custkey {fault}"):
        require_unique_key(customers, "c_custkey")


def test_loads_sources_from_toml(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("FIELD_SEPARATOR", ";")
    (tmp_path / "accounts.txt").write_text(
        "c_mktsegment;c_custkey;c_name\nMARINE;4;Dock Co\n"
    )
    config = tmp_path / "sources.toml"
    config.write_text(
        f'[dw_customers]\nlocation = "{tmp_path}/accounts.txt"\nformat = "csv"\n'
        'options = { sep = "${FIELD_SEPARATOR}", header = true }\n'
    )
    sources = Sources.from_toml(str(config))
    assert rows(sources.customers(spark)) == [(4, "Dock Co", "MARINE")]
    with pytest.raises(SourceError, match="no source is configured for dw_orders"):
        sources.orders(spark)


@pytest.mark.parametrize("section", ['path = "x"', 'location = "x"\ntable = "y"', ""])
def test_rejects_invalid_source_config(tmp_path, section):
    config = tmp_path / "sources.toml"
    config.write_text(f"[dw_orders]\n{section}\n")
    with pytest.raises(SourceError):
        Sources.from_toml(str(config))
