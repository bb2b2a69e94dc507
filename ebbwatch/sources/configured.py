"""Configurable input sources, validated and cast to the declared schemas."""

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from os.path import expandvars
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, timestamp_add, trim, unix_micros
from pyspark.sql.types import FloatType, StringType, StructField, TimestampType

from ebbwatch.sources.schemas import (
    CUSTOMER_CORE_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    ORDER_CORE_COLUMNS,
    PRICE,
    TABLES,
    Schema,
    SourceError,
    require_columns,
    subset_schema,
)

# Read text formats as strings so that type inference cannot alter amounts. Setting the CSV
# nullValue to a character that never occurs distinguishes a quoted "" from a missing value.
# Column pruning is off because a wrong field count is only detected when all columns are parsed.
_FORMAT_DEFAULTS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "nullValue": "\0",
        "multiLine": "true",
        "mode": "FAILFAST",
        "columnPruning": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
    },
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Source:
    """Source configuration for one table: a catalog `table`, or any Spark `format` with options.

    CSV is read in multiline mode, which limits each file to one task. If no field contains line
    breaks, set multiLine = false so Spark can split large files. Embedded quotes may be doubled or
    backslash-escaped. Detecting the style takes an extra scan unless the `escape` option is set.
    """

    location: str | None = None
    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.location and self.table:
            raise SourceError("a source has a location or a table name, not both")
        if not (self.location or self.table or self.options):
            raise SourceError(
                "a source needs a location, a table name or connection options"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw table without conforming it to the declared schema."""
        if self.table:
            return spark.read.options(**self.options).table(self.table)
        option_items = (
            *_FORMAT_DEFAULTS.get(self.format, {}).items(),
            *self.options.items(),
        )
        options = {name.lower(): value for name, value in option_items}
        if self.format == "csv" and self.location and "escape" not in options:
            options["escape"] = _detect_escape_char(
                spark.read.text(self.location), options
            )
        return spark.read.format(self.format).options(**options).load(self.location)


@dataclass(frozen=True)
class Sources:
    """Sources for the input tables, keyed by their names in `schemas.TABLES`."""

    by_table: Mapping[str, Source]

    @classmethod
    def in_folder(
        cls, data_dir: str, format: str = "parquet", **options: str
    ) -> "Sources":
        """Configure every table to be read from `<data_dir>/<name>.<format>` with `options`."""
        return cls(
            {
                n: Source(f"{data_dir}/{n}.{format}", None, format, options)
                for n in TABLES
            }
        )

    @classmethod
    def from_toml(cls, path: str) -> "Sources":
        """Load sources from a TOML file with one section of Source fields per table.

        Options may reference environment variables as ${NAME} to keep passwords out of the file.
        """
        by_table = {}
        for name, section in tomllib.loads(
            Path(path).read_text(encoding="utf-8")
        ).items():
            raw_options = section.pop("options", {})
            options = {
                key: expandvars(str(value)) for key, value in raw_options.items()
            }
            try:
                by_table[name] = Source(**section, options=options)
            except TypeError as error:
                raise SourceError(f"{path}, section [{name}]: {error}") from None
        return cls(by_table)

    def load(self, spark: SparkSession, name: str, *columns: str) -> DataFrame:
        """Load a table's `columns` (default: all declared), cast to their declared types."""
        if name not in self.by_table:
            raise SourceError(f"no source is configured for {name}")
        schema = subset_schema(TABLES[name], *columns) or TABLES[name]
        df = self.by_table[name].read(spark)
        if self.by_table[name].format == "json":
            # JSON writers omit null fields, so all-null columns are missing from the input.
            optional_columns = (
                schema.keys() & DESCRIPTIVE_COLUMNS if df.columns else schema.keys()
            )
            missing_columns = optional_columns - {
                column.lower() for column in df.columns
            }
            df = df.withColumns(dict.fromkeys(missing_columns, lit(None)))
        return conform_to_schema(df, schema, name)

    def customers(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Load the customers and validate that their key is unique and non-null."""
        customers = self.load(
            spark, "dw_customers", *CUSTOMER_CORE_COLUMNS, *extra_columns
        )
        require_unique_key(customers, "c_custkey")
        return customers

    def orders(self, spark: SparkSession, *extra_columns: str) -> DataFrame:
        """Load the orders with order key, customer key, price, date and any `extra_columns`."""
        return self.load(spark, "dw_orders", *ORDER_CORE_COLUMNS, *extra_columns)


def _detect_escape_char(lines: DataFrame, options: Mapping[str, str]) -> str:
    """Return a backslash (Spark's default) if any line needs it to parse, else the quote char."""
    quote = options.get("quote", '"')
    q, separator = map(
        re.escape, (quote, options.get("sep", options.get("delimiter", ",")))
    )

    def is_well_formed(quoted_pattern: str) -> Column:
        field_pattern = f"(?:{q}(?:{quoted_pattern})*+{q}|[^{q}{separator}]*+)"
        return col("value").rlike(f"^{field_pattern}(?:{separator}{field_pattern})*+$")

    needs_backslash = is_well_formed(rf"[^{q}\\]++|\\.") & ~is_well_formed(
        f"[^{q}]++|{q}{q}"
    )
    escaped_lines = lines.filter(col("value").contains(f"\\{quote}") & needs_backslash)
    return quote if escaped_lines.isEmpty() else "\\"


def conform_to_schema(
    df: DataFrame, schema: Schema, name: str = "the input"
) -> DataFrame:
    """Select the declared columns by case-insensitive name and cast to their declared types."""
    fields = {column.name.lower(): column for column in df.schema}
    require_columns(name, schema, fields)
    casts = (
        _cast_column(fields[column], dtype).alias(column)
        for column, dtype in schema.items()
    )
    return df.select(*casts)


def _cast_column(column: StructField, dtype: str) -> Column:
    value = col(column.name)
    if dtype == PRICE:
        # Cast floats via string, as widening adds spurious digits. Invalid prices become null.
        raw_price = (
            value.cast("string") if isinstance(column.dataType, FloatType) else value
        )
        return raw_price.try_cast(dtype)
    if isinstance(column.dataType, TimestampType):
        # Interpret timestamps in UTC so that the session time zone cannot shift the date.
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        value = timestamp_add("MICROSECOND", unix_micros(value), epoch)
    elif isinstance(column.dataType, StringType) and dtype != "string":
        value = nullif(trim(value), lit(""))
    return value.cast(dtype)


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise SourceError if `key` has nulls or duplicates. Duplicates would double-count revenue."""
    counts = df.groupBy(key).count()
    violation = counts.filter(col(key).isNull() | (col("count") > 1)).first()
    if violation is not None:
        reason = (
            "is null"
            if violation[key] is None
            else f"repeats the value {violation[key]}"
        )
        raise SourceError(f"{key} {reason} in {violation['count']} row(s)")
