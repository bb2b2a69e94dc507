"""Human-readable formatting for currency, percentages, timestamps and fixed-width tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    date_format,
    format_number,
    format_string,
    greatest,
    hour,
    length,
    lit,
    lpad,
    minute,
    transform,
    translate,
    trim,
    zip_with,
)

NULL_TEXT = "NULL"


def cell(value: Column) -> Column:
    """Cast a value to string, rendering null as NULL_TEXT."""
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def currency(amount: Column) -> Column:
    """Format an amount as currency with two decimal places, e.g. $1,234.50 or $-1,234.50."""
    return cell(concat(lit("$"), format_number(amount, 2)))


def percentage(share: Column) -> Column:
    """Format a decimal percentage, preserving trailing zeros, e.g. 20.20%."""
    return cell(concat(share.cast("string"), lit("%")))


def normalize_text(text: Column | str) -> Column:
    """Normalize user-entered text for comparison: trim spaces and lowercase ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def join_lines(*parts: Column | str) -> Column:
    """Join the parts with newlines. Strings are treated as literals, not column names."""
    return concat_ws("\n", *map(lit, parts))


def format_long_date(timestamp: Column) -> Column:
    """Format a date in long form, e.g. January 04, 1999."""
    return date_format(timestamp.cast("date"), "MMMM dd, yyyy")


def format_time(timestamp: Column, separator: str = ":") -> Column:
    """Format a time, e.g. 08:00, even if it falls in a DST gap of the session time zone."""
    return format_string(f"%02d{separator}%02d", hour(timestamp), minute(timestamp))


def format_minute_stamp(timestamp: Column) -> Column:
    """Format a run timestamp to the minute for use in file names, e.g. 1999-01-04_08-00."""
    return concat_ws(
        "_", timestamp.cast("date").cast("string"), format_time(timestamp, "-")
    )


@dataclass(frozen=True)
class TableColumn:
    """Column spec for a text table: field name, formatter and left padding of the header."""

    name: str
    render: Callable[[Column], Column] = cell
    header_margin: int = 0


def fixed_width_table(rows: Column, columns: Sequence[TableColumn]) -> Column:
    """Render an array of structs as a right-aligned text table with uppercase headers.

    Each column is as wide as its longest cell or header, so nothing is truncated.
    """
    header = array(*(lit(column.name.upper()) for column in columns))
    header_widths = array(
        *(lit(len(column.name) + column.header_margin) for column in columns)
    )
    body = transform(
        rows,
        lambda row: array(*(column.render(row[column.name]) for column in columns)),
    )

    def update_widths(widths: Column, cells: Column) -> Column:
        return zip_with(
            widths, cells, lambda width, text: greatest(width, length(text))
        )

    def render_table(widths: Column) -> Column:
        def render_row(cells: Column) -> Column:
            padded = zip_with(cells, widths, lambda text, width: lpad(text, width, " "))
            return array_join(padded, " ")

        return array_join(transform(concat(array(header), body), render_row), "\n")

    return aggregate(body, header_widths, update_widths, render_table)
