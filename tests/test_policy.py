from datetime import date
from decimal import Decimal

import pytest

from ebbwatch import ChurnPolicy


def test_coerces_strings_and_floats_to_exact_values():
    policy = ChurnPolicy(as_of="2001-12-31", silent_days="180", share_alert_pct=20.1)
    assert (policy.as_of, policy.silent_days) == (date(2001, 12, 31), 180)
    assert policy.share_alert_pct == Decimal("20.1")


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("as_of", "1998-02-30"),
        ("as_of", None),
        ("silent_days", -1),
        ("silent_days", 1.5),
        ("silent_days", 2**31),
        ("high_revenue", "NaN"),
        ("high_revenue", "Infinity"),
        ("medium_revenue", "0.005"),
        ("medium_min_days", 401),
        ("share_alert_pct", 100.01),
        ("top_n", 0),
    ],
)
def test_invalid_threshold_error_includes_field_name(name, value):
    with pytest.raises(ValueError, match=name):
        ChurnPolicy(**{name: value})
