"""Threshold alerts on the segment summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ebbwatch.functions.rules import (
    Thresholds,
    all_clear_alert,
    triggered_alerts,
    share_alert,
    silence_alert,
)
from ebbwatch.policy import STANDARD, ChurnPolicy

_ALERT_INPUT_COLUMNS = ("c_mktsegment", "pct_of_total_risk", "avg_days_silent")


def row_alerts(policy: Thresholds) -> Column:
    """Return an array of the alerts triggered by the current `segment_risk` row."""
    return triggered_alerts(*map(col, _ALERT_INPUT_COLUMNS), policy)


def report_alerts(segments: Column, policy: ChurnPolicy) -> Column:
    """Return the alerts for an ordered array of `segment_risk` rows, or one all-clear if none."""
    alerts = flatten(
        transform(
            segments,
            lambda row: triggered_alerts(
                *(row[name] for name in _ALERT_INPUT_COLUMNS), policy
            ),
        )
    )
    return when(size(alerts) > 0, alerts).otherwise(array(all_clear_alert()))


def segment_alerts(
    segments: DataFrame, policy: ChurnPolicy = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per alert, numbered by segment rank with share alerts before silence alerts.

    A report with no alerts gets one all-clear row. Without `by`, this also applies to empty input.
    """
    sorted_segments = sort_array(collect_list(struct("seq", *_ALERT_INPUT_COLUMNS)))
    reports = segments.groupBy(*by).agg(sorted_segments.alias("segments"))
    return explode_with_seq(reports, report_alerts(col("segments"), policy), by)


def with_alert_flags(segments: DataFrame, policy: ChurnPolicy = STANDARD) -> DataFrame:
    """Add share_alert and silence_alert to `segment_risk` rows."""
    return segments.withColumns(
        {
            "share_alert": share_alert(col("pct_of_total_risk"), policy),
            "silence_alert": silence_alert(col("avg_days_silent"), policy),
        }
    )


def explode_with_seq(
    reports: DataFrame, structs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Explode each report's array of structs into rows, with the 1-based position in `seq`."""
    exploded = reports.select(*by, posexplode(structs).alias("place", "row"))
    return exploded.select(*by, (col("place") + 1).alias("seq"), "row.*")
