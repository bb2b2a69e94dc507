"""Reporting calendars.

A calendar indexes its periods from 0. Using these period indexes lets a single pass over the
orders compute results for every Monday, quarter end or report run.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    date_add,
    date_sub,
    datediff,
    get,
    lit,
    quarter,
    when,
    year,
)


class Calendar(ABC):
    """An ascending sequence of reporting dates or timestamps."""

    @property
    @abstractmethod
    def last(self) -> date:
        """The date of the last period."""

    @abstractmethod
    def __len__(self) -> int:
        """Return the number of periods."""

    @abstractmethod
    def period_of(self, moment: Column) -> Column:
        """Return the index of the first period at or after `moment`, or at least len() if none."""

    @abstractmethod
    def date_of(self, period: Column) -> Column:
        """Return the reporting date of a period."""

    def periods_within(self, days: int) -> int:
        """Return the number of consecutive periods guaranteed to fit in `days` days (minimum 1)."""
        return 1


@dataclass(frozen=True)
class Mondays(Calendar):
    """Every Monday from `start` through `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.first > self.end:
            raise ValueError(f"there is no Monday from {self.start} through {self.end}")

    @property
    def first(self) -> date:
        return self.start + timedelta(days=-self.start.weekday() % 7)

    @property
    def last(self) -> date:
        return self.end - timedelta(days=self.end.weekday())

    def __len__(self) -> int:
        return (self.last - self.first).days // 7 + 1

    def dates(self) -> list[date]:
        return [self.first + timedelta(weeks=week) for week in range(len(self))]

    def with_lead_in(self, weeks: int) -> "Mondays":
        """Return a calendar that starts `weeks` weeks earlier, for metrics that need a lookback."""
        return Mondays(self.first - timedelta(weeks=weeks), self.end)

    def period_of(self, moment: Column) -> Column:
        days = datediff(moment, lit(self.first))
        return when(days <= 0, 0).otherwise(ceil(days / 7).cast("int"))

    def date_of(self, period: Column) -> Column:
        return date_add(lit(self.first), period * 7)

    def periods_within(self, days: int) -> int:
        return max(days // 7, 1)


@dataclass(frozen=True)
class QuarterEnds(Calendar):
    """The last day of every calendar quarter, from the start of year 1 through `end`."""

    end: date

    @property
    def last(self) -> date:
        years, quarters = divmod(len(self), 4)
        return date(years + 1, 3 * quarters + 1, 1) - timedelta(days=1)

    def __len__(self) -> int:
        next_day = self.end + timedelta(days=1)
        return (next_day.year - 1) * 4 + (next_day.month - 1) // 3

    def period_of(self, moment: Column) -> Column:
        return (year(moment) - 1) * 4 + quarter(moment) - 1

    def first_day_of(self, period: Column) -> Column:
        return add_months(lit("0001-01-01").cast("date"), period * 3)

    def date_of(self, period: Column) -> Column:
        return date_sub(self.first_day_of(period + 1), 1)


@dataclass(frozen=True)
class RunTimes(Calendar):
    """A short, ascending list of local timestamps, such as a batch of requested report runs."""

    times: tuple[datetime, ...]

    def __post_init__(self) -> None:
        if not self.times or list(self.times) != sorted(set(self.times)):
            raise ValueError("run times must be ascending, distinct and at least one")

    @property
    def last(self) -> date:
        return self.times[-1].date()

    def __len__(self) -> int:
        return len(self.times)

    def period_of(self, moment: Column) -> Column:
        moment = moment.cast("timestamp_ntz")
        period = when(moment > local_time(self.times[-1]), len(self))
        for index, run_time in enumerate(self.times):
            period = period.when(moment <= local_time(run_time), index)
        return period

    def time_of(self, period: Column) -> Column:
        return get(array(*map(local_time, self.times)), period)

    def date_of(self, period: Column) -> Column:
        return self.time_of(period).cast("date")


def local_time(moment: datetime) -> Column:
    """Return the wall-clock time as a `timestamp_ntz` literal, with no time zone conversion."""
    return lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def week_end(day: Column | str) -> Column:
    """Return the weekly reporting date for `day`: the first Monday on or after it."""
    return F.next_day(date_sub(day, 1), "Mon")


def days_since(day: Column | str, as_of: Column | date) -> Column:
    """Return the number of calendar days from `day` to `as_of`, negative if `day` is later."""
    return datediff(lit(as_of), day).cast("bigint")
