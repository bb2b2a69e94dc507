"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    regexp_count,
    substring,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def word_count(column: str = "text") -> Column:
    return regexp_count(text_or_empty(column), lit(WORD)).cast("long")


def row_key() -> Column:
    """Return a 96-bit hash of a document's id and text, either of which may be null or duplicated.

    Duplicate texts with different ids get different keys, which avoids skew in joins on the key.
    """
    digest = md5(
        concat_ws("\n", col("doc_id").cast("string"), lit(""), text_or_empty())
    )
    # Spark adds no null filter to a non-nullable key, so inner and outer joins can share a shuffle.
    return coalesce(unhex(substring(digest, 1, 24)), lit(b""))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_columns(
    rows: DataFrame, output_cols: Sequence[str], **temp_cols: Column
) -> DataFrame:
    """Pack all input columns except `output_cols` into a `row` struct and add `temp_cols`.

    This avoids name collisions between input and temporary columns. Unpack the struct with
    `select("row.*", *output_cols)`.
    """
    row_struct = F.struct(*map(quoted, rows.drop(*output_cols).columns)).alias("row")
    return rows.select(
        row_struct, *(column.alias(name) for name, column in temp_cols.items())
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the `fields` of a struct as columns, computing the struct once."""
    return pack_columns(rows, fields, result=struct).select(
        "row.*", *(f"result.{f}" for f in fields)
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Pass it explicitly before compute-heavy stages so Spark does not coalesce small partitions.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
