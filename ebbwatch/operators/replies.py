"""Parse and validate responses from an LLM service."""

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring_index,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ebbwatch.functions.numeric import MONEY, array_sum
from ebbwatch.session import add_package_to_worker_path

MIN_WORDS, MAX_WORDS = 250, 300
TOLERANCE = Decimal("0.05")

_NUMBER_PATTERN = r"[0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?+"
_EXPONENTS = {"thousand": "E3", "million": "E6", "billion": "E9"}
_REVENUE_CLAIM_PATTERN = rf"\$({_NUMBER_PATTERN})(?: (?i)({'|'.join(_EXPONENTS)}))?"
_CLAIM_TYPE = "decimal(38,12)"


def with_first_choice(calls: DataFrame) -> DataFrame:
    """Add `is_valid_json`, and the `content` and `finish_reason` of each `reply`'s first choice.

    `content` is null unless the reply is a single complete JSON value with a non-empty string in
    that field. Duplicate keys resolve to the last value. Spark's parser rejects duplicate keys,
    very long numbers and deep nesting, so the few replies it rejects fall back to a Python UDF.
    """
    add_package_to_worker_path(calls.sparkSession)

    @arrow_udf("string")
    def normalize_json(replies: pa.Array) -> pa.Array:
        return pa.array(map(_extract_first_choice, replies.to_pylist()), pa.string())

    unparsed = when(col("sealed").isNull(), col("reply"))

    def get_field(path: str, data_type: str = "string") -> Column:
        return try_variant_get("sealed", path, data_type)

    is_valid = get_field("$[1]").eqNullSafe(_sentinel())
    content_path = "$[0].choices[0].message.content"
    is_text = schema_of_variant(get_field(content_path, "variant")) == "STRING"
    return (
        calls.withColumn("sealed", _parse_with_sentinel(col("reply")))
        .withColumn(
            "sealed", coalesce("sealed", _parse_with_sentinel(normalize_json(unparsed)))
        )
        .withColumns(
            {
                "is_valid_json": is_valid,
                "content": when(
                    is_valid & is_text, nullif(get_field(content_path), lit(""))
                ),
                "finish_reason": when(
                    is_valid, get_field("$[0].choices[0].finish_reason")
                ),
            }
        )
        .drop("sealed")
    )


def _parse_with_sentinel(text: Column) -> Column:
    """Parse a JSON array made of `text` followed by a sentinel that the text cannot contain.

    Spark's parser ignores trailing content after a complete value, so the sentinel confirms that
    the whole text was consumed.
    """
    return try_parse_json(concat(lit("["), text, lit(',"'), _sentinel(), lit('"]')))


def _sentinel() -> Column:
    return xxhash64("reply").cast("string")


def _extract_first_choice(reply: str | None) -> str | None:
    """Return JSON with only the first choice's content and finish_reason, or None if unparsable."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def get_string(value: object, *path: str | int) -> str | None:
        for key in path:
            container = dict(enumerate(value)) if isinstance(value, list) else value
            value = container.get(key) if isinstance(container, dict) else None
        return value if isinstance(value, str) else None

    if reply is None:
        return None
    try:
        body = json.loads(reply, parse_int=float, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    message = {"content": get_string(body, "choices", 0, "message", "content")}
    finish_reason = get_string(body, "choices", 0, "finish_reason")
    return json.dumps(
        {"choices": [{"message": message, "finish_reason": finish_reason}]}
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add the parsed first choice and a `fault` column, which is null for valid calls."""
    failure_reason = (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status") != 200, "http_error")
        .when(~col("is_valid_json"), "malformed")
        .when(col("content").isNull(), "no_content")
    )
    return with_first_choice(calls).withColumn("fault", failure_reason)


def latest_valid_summaries(validated_calls: DataFrame) -> DataFrame:
    """Return each report's attempt count, latest valid summary and length check status."""
    response = struct("called_at", "call_id", "content", "finish_reason")
    latest = col("latest")
    word_count = col("words")
    status = (
        when(latest.isNull(), "missing")
        .when(latest.finish_reason == "length", "truncated")
        .when(word_count.between(MIN_WORDS, MAX_WORDS), "ok")
        .otherwise("off_length")
    )
    return (
        validated_calls.groupBy("report_id")
        .agg(
            count("*").alias("attempts"),
            F.max(when(col("fault").isNull(), response)).alias("latest"),
        )
        .withColumn("words", regexp_count(latest.content, lit(r"[^ \t\r\n]+")))
        .select(
            "report_id",
            "attempts",
            latest.call_id.alias("call_id"),
            latest.content.alias("summary"),
            word_count,
            status.alias("status"),
        )
    )


def fact_check(calls: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Compare the totals claimed in each logged reply with the `figures` in its request."""
    # Explode instead of filtering so that Spark does not parse each reply again for the filter.
    summaries = with_first_choice(calls).select(
        "call_id", "figures", explode(array_compact(array("content"))).alias("summary")
    )
    revenue = array_sum(col("figures.amount"), MONEY)
    customer_count = array_sum(col("figures.accounts"), "bigint")
    return with_verdicts(summaries, revenue, customer_count, tolerance).drop(
        "figures", "summary"
    )


def with_verdicts(
    summaries: DataFrame,
    revenue: Column,
    customer_count: Column,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Add claimed, actual and verdict columns for the revenue and customer count in `summary`.

    The claimed revenue is the first dollar amount in the text, and the claimed customer count is
    the first number followed by the word "customers".
    """
    scale = F.lower(regexp_extract("summary", _REVENUE_CLAIM_PATTERN, 2))
    exponent = coalesce(
        *(when(scale == word, suffix) for word, suffix in _EXPONENTS.items())
    )
    revenue_text = concat_ws(
        "", regexp_extract("summary", _REVENUE_CLAIM_PATTERN, 1), exponent
    )
    # Match every number so that the suffix of a longer number is not mistaken for a claim.
    numbers = regexp_extract_all("summary", lit(f"{_NUMBER_PATTERN}(?: customers)?"), 0)
    customer_count_text = get(
        F.filter(numbers, lambda text: text.endswith(" customers")), 0
    )
    claims = summaries.withColumns(
        {
            "revenue_claim": revenue_text,
            "customers_claim": substring_index(customer_count_text, " ", 1),
            "actual_revenue": revenue,
            "actual_customers": customer_count,
        }
    )
    check_cols = []
    for metric in ("revenue", "customers"):
        claim = translate(f"{metric}_claim", ",", "")
        actual = col(f"actual_{metric}")
        check_cols += [
            claim.try_cast("double").alias(f"claimed_{metric}"),
            actual,
            _verdict(claim, actual, tolerance).alias(f"{metric}_verdict"),
        ]
    return claims.select(*summaries.columns, *check_cols)


def _verdict(claim: Column, actual: Column, tolerance: Decimal) -> Column:
    """Compare `claim` with `actual` as decimals, so a claim exactly at the tolerance passes."""
    claimed_value = claim.try_cast(_CLAIM_TYPE)
    margin = F.abs(actual.cast(_CLAIM_TYPE)) * tolerance
    lower, upper = (
        (actual.cast(_CLAIM_TYPE) + sign * margin).cast(_CLAIM_TYPE) for sign in (-1, 1)
    )
    return (
        when(claim.try_cast("double").isNull() | actual.isNull(), "unchecked")
        .when(claimed_value < lower, "understated")
        .when(claimed_value <= upper, "ok")
        .otherwise("overstated")
    )
