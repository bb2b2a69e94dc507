"""Thresholds for churn classification, risk tiers and segment alerts."""

from dataclasses import dataclass, fields
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class ChurnPolicy:
    """Churn and alert thresholds. The defaults match the standard weekly report.

    Attributes:
        as_of: Reference date. Days inactive is this date minus the last order date.
        lapse_cutoff: A customer has lapsed if their last order date is earlier or missing.
        silent_days: A buyer is churned if inactive for more than this many days.
        high_days, high_revenue: HIGH requires days inactive and revenue above these values.
        medium_min_days, medium_max_days, medium_revenue: MEDIUM requires days inactive within the
            inclusive range and revenue above `medium_revenue`.
        share_alert_pct: Alert when a segment's share of revenue at risk exceeds this percentage.
        silence_alert_days: Alert when a segment's average inactivity exceeds this many days.
        top_n: Number of customers in each ranked list.
    """

    as_of: date = date(1998, 12, 31)
    lapse_cutoff: date = date(1998, 1, 1)
    silent_days: int = 300
    high_days: int = 400
    high_revenue: Decimal = Decimal("1500000")
    medium_min_days: int = 300
    medium_max_days: int = 400
    medium_revenue: Decimal = Decimal("1000000")
    share_alert_pct: Decimal = Decimal("20.5")
    silence_alert_days: int = 510
    top_n: int = 20

    def __post_init__(self) -> None:
        for field in fields(self):
            value = _parse_setting(field.name, field.type, getattr(self, field.name))
            object.__setattr__(self, field.name, value)
        if self.medium_min_days > self.medium_max_days:
            raise ValueError("medium_min_days must not exceed medium_max_days")
        if self.share_alert_pct > 100:
            raise ValueError("share_alert_pct must not exceed 100")
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1")


_EXPECTED_FORMATS = {
    date: "a date like 1998-12-31",
    int: "a whole number from 0 to 999999",
    Decimal: "a non-negative amount with at most two decimals",
}


def _parse_setting(name: str, target_type: type, value: object) -> date | int | Decimal:
    """Parse and validate a setting from its string form, so CLI and Python values behave alike."""
    try:
        if target_type is date:
            return date.fromisoformat(str(value))
        number = target_type(str(value))
        within_limits = (
            number < 1_000_000 if target_type is int else number == round(number, 2)
        )
        if within_limits and number >= 0:
            return round(number, 2)
    except (ValueError, ArithmeticError):
        pass
    raise ValueError(f"{name} must be {_EXPECTED_FORMATS[target_type]}, not {value!r}")


STANDARD = ChurnPolicy()
