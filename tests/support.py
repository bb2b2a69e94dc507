"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch import STANDARD
from ebbwatch.sources.schemas import TABLES, to_ddl

Record = Mapping[str, object]


def days_ago(days: int | None) -> date | None:
    """Return the date `days` days before the standard as-of date."""
    return None if days is None else STANDARD.as_of - timedelta(days=days)


def money(amount: str | int | None) -> Decimal | None:
    return None if amount is None else Decimal(amount)


def customer(key: int, segment: str | None = "MARINE", **columns: object) -> Record:
    return {"c_custkey": key, "c_name": f"c{key}", "c_mktsegment": segment, **columns}


def order(
    key: int,
    buyer: int | None,
    days: int | None,
    price: str | int | None = 100,
    **columns: object,
) -> Record:
    """Build an order placed `days` days before the as-of date, loaded at noon that day by default."""
    return {
        "o_orderkey": key,
        "o_custkey": buyer,
        "o_orderdate": days_ago(days),
        "o_totalprice": money(price),
        "o_loaded_at": datetime.combine(days_ago(days or 0), time(12)),
        **columns,
    }


def order_change(
    change_id: int,
    op: str,
    key: int,
    buyer: int | None = None,
    days: int | None = None,
    price: str | int | None = None,
) -> Record:
    changed_at = datetime(1999, 3, 1) + timedelta(minutes=change_id)
    return order(
        key, buyer, days, price, change_id=change_id, op=op, changed_at=changed_at
    )


def customer_change(
    change_id: int, op: str, key: int, days: int, segment: str | None
) -> Record:
    changed_at = datetime.combine(days_ago(days), time(9))
    return customer(key, segment, change_id=change_id, op=op, changed_at=changed_at)


def arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the declared schema of `table_name`. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table_name])))
    return pa.Table.from_pylist(list(records), schema)


def make_table_df(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, records), StructType.fromDDL(to_ddl(TABLES[table_name]))
    )


def make_df(spark: SparkSession, data: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, values)) for values in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_warehouse(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every declared table as Parquet. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted by value."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(data: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, ignoring floats because engines may round them differently."""

    def sort_key(row: tuple) -> list:
        return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]

    return sorted(data, key=sort_key)


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a warehouse folder and return its column names and sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        relation = conn.sql(sql)
        return relation.columns, sort_rows(relation.fetchall())


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, more: Sequence[str] = ()
) -> None:
    """Assert that `df` matches the query's rows and columns, ignoring the extra columns in `more`."""
    columns, expected = run_sql(sql, folder)
    assert [column for column in df.columns if column not in more] == columns
    actual = rows(df, *columns)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def file_mtimes(folder: Path) -> dict[str, int]:
    """Map each file to its modification time, so tests can check that it was not rewritten."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }
