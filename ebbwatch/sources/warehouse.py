"""Batch and streaming readers for Parquet tables that already match the declared schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from ebbwatch.sources.schemas import (
    CUSTOMER_CORE_COLUMNS,
    REQUIRED_COLUMNS,
    PRICE,
    TABLES,
    to_ddl,
    require_columns,
)

# Cap the micro-batch size so that little work is lost if a backlog run is interrupted.
FILES_PER_BATCH = 10_000
# By default Spark ignores files over a week older than the newest, which would skip backfills.
_MAX_FILE_AGE = "365000d"
# Per-type defaults for columns missing from a file. These values never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9123456789012345678L",
    "string": "'column absent from file'",
    "date": "DATE'1603-02-07'",
    PRICE: "-9123456789012345.67BD",
}


@dataclass(frozen=True)
class Warehouse:
    """Reads tables stored as `<folder>/<name>.parquet`, each a single file or a folder of files.

    Use `sources.configured` for inputs with a different layout, format or column types.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the declared columns present in a table, cast to their declared types.

        Referencing a missing column raises an error that names it. Reading with the declared schema
        would instead fill it with nulls, and the report would incorrectly show no churn risk.
        """
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        available_columns = {column.lower() for column in df.columns}
        require_columns(name, REQUIRED_COLUMNS.get(name, ()), available_columns)
        fields = (
            (column, dtype)
            for column, dtype in TABLES[name].items()
            if column in available_columns
        )
        return df.selectExpr(*(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in fields))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        # The file source treats a plain path as a directory; a glob also matches a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return read_file_stream(self.spark, pattern, name, files_per_batch)

    def customers(self, *extra_columns: str) -> DataFrame:
        """Read the customer key, name and segment, plus any `extra_columns`."""
        return self.table("dw_customers").select(*CUSTOMER_CORE_COLUMNS, *extra_columns)

    def orders(self) -> DataFrame:
        return self.table("dw_orders")


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files at `path`, regardless of age, using the schema of `table_name`.

    If a file lacks a required column that the query uses, the query fails with an error naming
    the file and the column.
    """
    schema = StructType.fromDDL(to_ddl(TABLES[table_name]))
    sentinels = {
        column: _MISSING_COLUMN_SENTINELS[TABLES[table_name][column]]
        for column in REQUIRED_COLUMNS.get(table_name, ())
    }
    for column, sentinel in sentinels.items():
        schema[column].metadata = {"EXISTS_DEFAULT": sentinel}

    def validate_column(column: str) -> Column:
        error_message = concat(
            "_metadata.file_path", lit(f" lacks the required column {column}")
        )
        is_missing = col(column) == expr(sentinels[column])
        return when(is_missing, raise_error(error_message)).otherwise(col(column))

    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    stream = spark.readStream.schema(schema).options(**options).parquet(path)
    return stream.withColumns({column: validate_column(column) for column in sentinels})
