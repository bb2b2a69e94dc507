"""Parser for branch order files, which have nine pipe-delimited, unquoted fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, split, trim, when

from ebbwatch.sources.schemas import ORDERS

FIELDS = {name: dtype for name, dtype in ORDERS.items() if name != "o_loaded_at"}

_KEY_PATTERN = "[0-9]{1,18}"
_PRICE_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_header() -> Column:
    """Return a predicate for whether raw_line's first field is o_orderkey, ignoring ASCII case."""
    return col("raw_line").rlike(r"(?i)\A *o_orderkey *(\||\z)")


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each raw_line into a `status` and, where that is 'ok', the typed order columns.

    Other lines get the status 'header' or the first failed check: 'bad_shape', 'bad_key',
    'bad_price' or 'bad_date'. Empty fields become null; only the order key is required.
    """
    fields = col("fields")
    raw = {name: col(f"{name}_text") for name in FIELDS}

    def matches(name: str, pattern: str) -> Column:
        return raw[name].rlike(rf"\A(?:{pattern})\z")

    def is_empty(name: str) -> Column:
        return raw[name] == ""

    is_valid_date = (
        matches("o_orderdate", _DATE_PATTERN)
        & raw["o_orderdate"].try_cast("date").isNotNull()
    )
    status = (
        when(is_header(), "header")
        .when(fields.isNull() | (size(fields) != len(FIELDS)), "bad_shape")
        .when(~matches("o_orderkey", _KEY_PATTERN), "bad_key")
        .when(~(is_empty("o_custkey") | matches("o_custkey", _KEY_PATTERN)), "bad_key")
        .when(
            ~(is_empty("o_totalprice") | matches("o_totalprice", _PRICE_PATTERN)),
            "bad_price",
        )
        .when(~(is_empty("o_orderdate") | is_valid_date), "bad_date")
        .otherwise("ok")
    )
    typed_columns = (
        when(
            (col("status") == "ok") & ~is_empty(name), raw[name].try_cast(dtype)
        ).alias(name)
        for name, dtype in FIELDS.items()
    )
    return (
        lines.withColumn("fields", split("raw_line", r"\|"))
        .withColumns(
            {f"{name}_text": trim(get(fields, i)) for i, name in enumerate(FIELDS)}
        )
        .withColumn("status", status)
        .select(*lines.columns, "status", *typed_columns)
    )
