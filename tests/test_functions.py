import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from ebbwatch.functions.calendars import (
    Mondays,
    QuarterEnds,
    RunTimes,
    local_time,
    week_end,
)
from ebbwatch.functions.numeric import array_median, percent_of, rounded_ratio
from ebbwatch.functions.text import (
    currency,
    format_minute_stamp,
    percentage,
    normalize_text,
)


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def test_ratios_match_exact_fractions(spark):
    rng = random.Random(5)
    cents = [
        (n, d) for n in range(-15, 16) for d in (-200, -8, -2, 2, 3, 8, 200, 20_000)
    ]
    cents += [
        (rng.randint(-(10**26), 10**26), rng.randint(10**13, 10**24))
        for _ in range(300)
    ]
    cents += [(10**22 * 41 + offset, 10**22 * 4000) for offset in (-1, 0, 1)]
    pairs = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in cents]
    n, d = col("n"), col("d")
    results = spark.createDataFrame(pairs, "n decimal(38,2), d decimal(38,2)").select(
        n, d, rounded_ratio(n, d, 0), rounded_ratio(n, d, 2), percent_of(n, d)
    )
    for numerator, denominator, ratio_0dp, ratio_2dp, percent in results.collect():
        exact = Fraction(numerator) / Fraction(denominator)
        assert ratio_0dp == round_half_away_from_zero(exact, 0)
        assert ratio_2dp == round_half_away_from_zero(exact, 2)
        assert percent == round_half_away_from_zero(100 * exact, 2)


def test_percent_of_avoids_double_rounding(spark):
    assert evaluate(spark, percent_of(lit(2_050_496), lit(10_000_000))) == [
        Decimal("20.50")
    ]


def test_ratio_is_null_for_null_input_or_zero_denominator(spark):
    one, zero, null = lit(1), lit(0), lit(None)
    ratios = percent_of(one, zero), percent_of(null, one), rounded_ratio(one, null, 2)
    assert evaluate(spark, *ratios) == [None, None, None]


def test_array_median(spark):
    arrays = [lit(values).cast("array<int>") for values in ([], [4], [2, 1], [2, 9, 1])]
    assert evaluate(spark, *map(array_median, arrays)) == [None, 4.0, 1.5, 2.0]


def test_currency_and_percentage_formatting(spark):
    amounts = ["1234.5", "0", "-1234.5", "-0.01", "12345678901234567890.01", None]
    decimals = [lit(amount).cast("decimal(38,2)") for amount in amounts]
    assert evaluate(spark, *map(currency, decimals)) == [
        "$1,234.50",
        "$0.00",
        "$-1,234.50",
        "$-0.01",
        "$12,345,678,901,234,567,890.01",
        "NULL",
    ]
    percentages = percentage(decimals[0]), percentage(decimals[-1])
    assert evaluate(spark, *percentages) == ["1234.50%", "NULL"]


def test_normalize_text_changes_only_spaces_and_ascii_letters(spark):
    assert evaluate(spark, normalize_text(lit("  ÉA b\t "))) == ["Éa b\t"]


def test_minute_stamp_preserves_time_in_dst_gap(spark):
    dst_gap_time = local_time(datetime(1998, 4, 5, 2, 30, 59))
    assert evaluate(spark, format_minute_stamp(dst_gap_time)) == ["1998-04-05_02-30"]


def test_date_maps_to_first_monday_on_or_after_it(spark):
    weeks = Mondays(date(1998, 1, 1), date(1998, 1, 18))
    assert (
        weeks.dates()
        == [weeks.first, weeks.last]
        == [date(1998, 1, 5), date(1998, 1, 12)]
    )
    days = [lit(date(1998, 1, day)) for day in (1, 5, 6, 12, 13)]
    assert evaluate(spark, *map(weeks.period_of, days)) == [0, 0, 1, 1, 2]
    assert [monday.day for monday in evaluate(spark, *map(week_end, days))] == [
        5,
        5,
        12,
        12,
        19,
    ]


def test_rejects_date_range_without_monday():
    with pytest.raises(ValueError, match="no Monday"):
        Mondays(date(1998, 1, 6), date(1998, 1, 11))


@pytest.mark.parametrize(
    ("end", "last"),
    [(date(1998, 12, 31), date(1998, 12, 31)), (date(1998, 12, 30), date(1998, 9, 30))],
)
def test_calendar_includes_only_complete_quarters(spark, end, last):
    quarters = QuarterEnds(end)
    assert quarters.last == last
    assert evaluate(spark, quarters.date_of(lit(len(quarters) - 1))) == [last]


def test_timestamp_maps_to_first_run_at_or_after_it(spark):
    runs = RunTimes((datetime(1998, 1, 5, 8), datetime(1998, 1, 12, 8)))
    timestamps = [
        datetime(1998, 1, 5, 8),
        datetime(1998, 1, 5, 8, 0, 0, 1),
        datetime(1999, 1, 1),
    ]
    assert evaluate(spark, *(runs.period_of(local_time(ts)) for ts in timestamps)) == [
        0,
        1,
        2,
    ]
