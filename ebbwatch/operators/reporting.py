"""Build report text from churned customers, for any number of reports in one job.

`report_facts` aggregates the customers into one row per report, storing that report's small summary
tables as arrays. Every later step adds a column to that row, so no joins are needed and each
report's metrics stay isolated from the others.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    flatten,
    format_string,
    grouping,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ebbwatch.functions.numeric import coalesce_zero
from ebbwatch.functions.rules import TIERS
from ebbwatch.functions.text import (
    TableColumn,
    cell,
    format_time,
    currency,
    fixed_width_table,
    join_lines,
    format_long_date,
    format_minute_stamp,
    percentage,
)
from ebbwatch.operators.alerts import report_alerts
from ebbwatch.operators.risk import (
    EXPOSURE_COLUMNS,
    SEGMENT_COLUMNS,
    TIER_COLUMNS,
    aggregate_exposure,
    sum_columns,
    with_segment_metrics,
)
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.report_files import FILE_NAME_TEMPLATE

TITLE = "CUSTOMER RETENTION REPORT"

# Static parts of a saved report: separator lines and the four section headings.
BANNER_RULE = "=" * 60
SECTION_RULE = "-" * 60
SEGMENT_HEADING = "SEGMENT CHURN SUMMARY"
TIER_HEADING = "RISK TIER BREAKDOWN"
ALERT_HEADING = "ANOMALY DETECTION"
SUMMARY_HEADING = "AI EXECUTIVE SUMMARY"

_DISPLAY_FORMATTERS = {
    "revenue_at_risk": currency,
    "avg_customer_value": currency,
    "pct_of_total_risk": percentage,
}
_COUNT_COLUMNS = {"churned_customers", "avg_days_silent", "customers"}


def report_facts(
    churned_df: DataFrame,
    policy: ChurnPolicy = STANDARD,
    by: Sequence[str] = (),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return one row per report with its totals and ordered `segments`, `tiers` and `alert_rows`.

    A `by` group with no churned customers is omitted unless it appears in `expected`, in which case
    it gets a zero-churn report. Without `by`, the result always has exactly one row.
    """
    tier_count_columns = {f"{tier.lower()}_customers": tier for tier in TIERS}
    null_segments_last = col("c_mktsegment").isNull().alias("is_unnamed")
    segments_df = (
        aggregate_exposure(churned_df, *by, "c_mktsegment", "churn_risk_tier")
        .groupBy(*by, "c_mktsegment")
        .agg(
            *sum_columns(*EXPOSURE_COLUMNS),
            collect_list(struct(null_segments_last, *TIER_COLUMNS)).alias("tiers"),
            *(
                F.sum(when(col("churn_risk_tier") == tier, col("customers"))).alias(
                    name
                )
                for name, tier in tier_count_columns.items()
            ),
        )
    )
    metrics_df = with_segment_metrics(segments_df, by).withColumn(
        "row", struct("seq", *SEGMENT_COLUMNS)
    )
    if expected is not None:
        metrics_df = metrics_df.unionByName(
            expected.select(*by), allowMissingColumns=True
        )
    return (
        metrics_df.groupBy(*by)
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("churned_customers", *tier_count_columns)
            ),
            *sum_columns("revenue_at_risk"),
            sort_array(collect_list("row")).alias("segments"),
            sort_array(flatten(collect_list("tiers"))).alias("tiers"),
        )
        .withColumn(
            "tiers", transform("tiers", lambda row: row.dropFields("is_unnamed"))
        )
        .withColumn("alert_rows", report_alerts(col("segments"), policy))
        .withColumn("alerts", array_join("alert_rows.message", "\n"))
    )


def format_for_display(df: DataFrame) -> DataFrame:
    """Format a segment or tier table's amounts and percentages, e.g. $1,234.50 and 20.20%."""
    columns_to_format = [name for name in df.columns if name in _DISPLAY_FORMATTERS]
    return df.withColumns(
        {name: _DISPLAY_FORMATTERS[name](col(name)) for name in columns_to_format}
    )


def display_tables(churned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the formatted segment and tier tables in one DataFrame, labeled by `section`."""
    segment_keys = [*by, "c_mktsegment"]
    tier_keys = [*by, "c_mktsegment", "churn_risk_tier"]
    section = when(grouping("churn_risk_tier") == 1, "segment").otherwise("tier")
    aggregated_df = (
        aggregate_exposure(churned_df, *tier_keys)
        .groupingSets([segment_keys, tier_keys], *tier_keys)
        .agg(section.alias("section"), *sum_columns(*EXPOSURE_COLUMNS))
    )
    segment_only_columns = (
        when(col("section") == "segment", col(name)).alias(name)
        for name in ("avg_customer_value", "pct_of_total_risk")
    )
    formatted_df = format_for_display(
        with_segment_metrics(aggregated_df, [*by, "section"])
    )
    return formatted_df.select(*by, "section", *TIER_COLUMNS, *segment_only_columns)


def segment_table(plain: bool = False) -> Column:
    """Render a `report_facts` row's segment table as text; `plain` skips number formatting."""
    return _format_table("segments", SEGMENT_COLUMNS, plain)


def tier_table(plain: bool = False) -> Column:
    """Render a `report_facts` row's tier table as text; `plain` skips number formatting."""
    return _format_table("tiers", TIER_COLUMNS, plain)


def text_tables(facts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Render each report's segment and tier tables as fixed-width text, one row per section."""
    text_by_section = create_map(
        lit("segment"), segment_table(), lit("tier"), tier_table()
    )
    return facts_df.select(*by, explode(text_by_section).alias("section", "text"))


def with_report_text(
    summarized_df: DataFrame, generated_at: Column, title: Column | str = TITLE
) -> DataFrame:
    """Add `report`, `findings` and file metadata columns to report facts that have a `summary`.

    The findings are the computed part of the report: both tables and the alerts.
    """
    timestamp = col("generated_at")
    generated_line = format_string(
        "Generated: %s at %s", format_long_date(timestamp), format_time(timestamp)
    )
    findings = join_lines(
        _format_section(SEGMENT_HEADING, segment_table()),
        "",
        _format_section(TIER_HEADING, tier_table()),
        "",
        _format_section(ALERT_HEADING, col("alerts")),
    )
    report = join_lines(
        BANNER_RULE,
        title,
        generated_line,
        BANNER_RULE,
        "",
        col("findings"),
        "",
        _format_section(SUMMARY_HEADING, col("summary")),
    )
    return summarized_df.withColumns(
        {"generated_at": generated_at, "findings": findings}
    ).withColumns(
        {
            "run_stamp": format_minute_stamp(timestamp),
            "file_name": format_string(
                FILE_NAME_TEMPLATE, format_minute_stamp(timestamp)
            ),
            "report": report,
        }
    )


def territory_title() -> Column:
    """Build the report title for a single territory (`c_nationkey`)."""
    territory = concat(lit("TERRITORY "), col("c_nationkey").cast("string"))
    return concat(lit(f"{TITLE}: "), coalesce(territory, lit("NO TERRITORY")))


def _format_section(heading: str, body: Column) -> Column:
    return join_lines(heading, SECTION_RULE, body)


@cache
def _format_table(rows: str, names: tuple[str, ...], plain: bool) -> Column:
    columns = [
        TableColumn(
            name,
            cell if plain else _DISPLAY_FORMATTERS.get(name, cell),
            int(name in _COUNT_COLUMNS),
        )
        for name in names
    ]
    return fixed_width_table(col(rows), columns)
