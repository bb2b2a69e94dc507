"""Exact decimal arithmetic for monetary values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    nullif,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

MONEY = "decimal(38,2)"
PERCENT = "decimal(18,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum as MONEY, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round the exact quotient once, half away from zero. Return null for a zero denominator.

    High-precision decimal division keeps only six decimal places, and double rounding can push a
    share across an alert threshold. Subtracting the remainder first makes the division exact.
    """
    dividend = numerator.cast(MONEY) * (2 * 10**scale)
    divisor = nullif(denominator.cast(MONEY), lit(0))
    adjusted_dividend = dividend + when(dividend < 0, -F.abs(divisor)).otherwise(
        F.abs(divisor)
    )
    unscaled_value = (adjusted_dividend - adjusted_dividend % (2 * divisor)) / (
        2 * divisor
    )
    return (unscaled_value * Decimal(1).scaleb(-scale)).cast(f"decimal(38,{scale})")


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to two decimal places, or null for a zero total."""
    return rounded_ratio(part.cast(MONEY) * 100, total, 2).cast(PERCENT)


def fraction(part: Column, total: Column) -> Column:
    """Return the unrounded quotient as a double, or null for a zero total."""
    return try_divide(part.cast("double"), total.cast("double"))


def ceil_div(numerator: Column, denominator: Column) -> Column:
    """Divide two positive integers and round up, without converting to double."""
    return call_function("div", numerator + denominator - 1, denominator)


def array_sum(values: Column, data_type: str) -> Column:
    """Sum an array as `data_type`. Like SQL SUM, skip nulls and return null if no values remain."""

    def add(acc: Column, value: Column) -> Column:
        return coalesce(acc + value, acc, value).cast(data_type)

    return aggregate(values, lit(None).cast(data_type), add)


def array_median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle values, or null if it is empty."""

    def compute_median(sorted_values: Column) -> Column:
        lower, upper = (
            get(sorted_values, shiftright(size(sorted_values) - n, 1)) for n in (1, 0)
        )
        return (lower + upper) / 2

    # Bind the sorted array to a lambda variable so it is sorted once, not on every reference.
    return transform(array(sort_array(values)), compute_median)[0]
