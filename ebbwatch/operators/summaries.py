"""Executive summaries of `report_facts` rows, generated from a template or a caller-supplied LLM.

LLMs are unreliable at aggregating tables, so all totals and percentages are precomputed here.
Both the templated summary and the LLM prompt use these precomputed values.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, get, lit, when
from pyspark.sql.types import StructType

from ebbwatch.functions.numeric import MONEY, array_sum, percent_of
from ebbwatch.functions.rules import TIERS
from ebbwatch.functions.text import cell, currency, join_lines, percentage
from ebbwatch.operators.replies import with_first_choice, with_verdicts
from ebbwatch.operators.reporting import segment_table, tier_table
from ebbwatch.sources.scratch import materialize

# Takes a chat-completion request and returns the response body as a JSON string or a mapping.
ChatModel = Callable[[dict[str, Any]], str | Mapping[str, Any]]

MAX_TOKENS = 1024


@dataclass(frozen=True)
class ModelService:
    """A chat model with retry and concurrency settings.

    At most `concurrency` calls run at a time. A call that raises, or returns an error or invalid
    JSON, is tried up to `attempts` times in total, with exponential backoff from `pause_seconds`.
    """

    ask: ChatModel
    attempts: int = 3
    pause_seconds: float = 1.0
    concurrency: int = 4

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.concurrency < 1 or self.pause_seconds < 0:
            raise ValueError(
                "attempts and concurrency must be positive, the pause not negative"
            )


# A plain ChatModel uses the default ModelService settings.
Model = ChatModel | ModelService

# The summary's source, the outcome of the model call, and validation results for quoted totals.
PROVENANCE_COLUMNS = (
    "summary_source",
    "finish_reason",
    "model_error",
    "revenue_verdict",
    "customers_verdict",
)

_PROMPT_TEMPLATE = """\
Draft the executive summary of a customer retention report for the head of sales.
Use 250-300 words and put the most critical finding first. Cover the totals, the most exposed
segments, the distribution over the risk tiers and the alerts, and close with two concrete
retention recommendations. Quote figures exactly as given below and do not add them up yourself."""

_NO_CHURN_TEMPLATE = """\
No customer is churned: 0 customers are at risk, so revenue at risk has no value (NULL).

Alerts:
%s

Recommendations:
1. Keep to the present rhythm of contact with active accounts.
2. Review the accounts that are nearing the silence threshold before the next run."""

_CHURN_SUMMARY_TEMPLATE = """\
%s of lifetime revenue is at risk across %s customers who have stopped ordering. \
The most exposed segment is "%s", with %s (%s of the total). \
By tier, %s are HIGH, %s are MEDIUM and %s are LOW risk.

Alerts:
%s

Recommendations:
1. %s
2. Aim the next win-back offer at the "%s" segment, and hold out a control group to measure it."""


def with_computed_summary(facts: DataFrame) -> DataFrame:
    """Add `top_segment` and a deterministic, template-based `summary`."""
    # Segments with null revenue sort first, so skip them when picking the top segment.
    segments_with_revenue = F.filter(
        "segments", lambda row: row.revenue_at_risk.isNotNull()
    )
    top_segment = col("top")
    recommendation = (
        when(
            col("high_customers") > 0,
            "Have account managers call the HIGH tier this week.",
        )
        .when(
            col("medium_customers") > 0,
            "Call the MEDIUM tier while its silence is recent.",
        )
        .otherwise("Reach the LOW tier by mail, since no account warrants a call.")
    )
    churn_summary = format_string(
        _CHURN_SUMMARY_TEMPLATE,
        currency(col("revenue_at_risk")),
        "churned_customers",
        cell(top_segment.c_mktsegment),
        currency(top_segment.revenue_at_risk),
        percentage(top_segment.pct_of_total_risk),
        "high_customers",
        "medium_customers",
        "low_customers",
        "alerts",
        recommendation,
        cell(top_segment.c_mktsegment),
    )
    summary = when(col("churned_customers") > 0, churn_summary).otherwise(
        format_string(_NO_CHURN_TEMPLATE, "alerts")
    )
    return (
        facts.withColumn(
            "top", coalesce(get(segments_with_revenue, 0), get("segments", 0))
        )
        .withColumns({"top_segment": top_segment.c_mktsegment, "summary": summary})
        .drop("top")
    )


def with_prompt(facts: DataFrame) -> DataFrame:
    """Add a `prompt` column containing the LLM prompt for each report's summary."""
    total_revenue = col("revenue_at_risk")

    def format_tier_line(tier: str) -> Column:
        revenue = _sum_revenue_at_risk(
            F.filter("tiers", lambda row: row.churn_risk_tier == tier)
        )
        return format_string(
            f"{tier} tier: %s customers, revenue %s",
            f"{tier.lower()}_customers",
            cell(revenue),
        )

    top_segments = F.slice(
        F.filter("segments", lambda row: row.revenue_at_risk.isNotNull()), 1, 3
    )
    prompt = join_lines(
        _PROMPT_TEMPLATE,
        "",
        "Totals",
        format_string("Churned customers: %s", "churned_customers"),
        format_string("Revenue at risk: %s", cell(total_revenue)),
        format_string(
            "Percent of it in the three most exposed segments: %s",
            cell(percent_of(col("leading_revenue"), total_revenue)),
        ),
        *map(format_tier_line, TIERS),
        "",
        "Segments",
        segment_table(plain=True),
        "",
        "Segments by tier",
        tier_table(plain=True),
        "",
        "Alerts",
        col("alerts"),
    )
    return (
        facts.withColumn("leading_revenue", _sum_revenue_at_risk(top_segments))
        .withColumn("prompt", prompt)
        .drop("leading_revenue")
    )


def with_model_summary(facts: DataFrame, model: Model) -> DataFrame:
    """Add a `summary` taken from the first choice in the model's response to each report's prompt.

    Inference runs on the executors. A report without a usable response falls back to its computed
    summary, as recorded in PROVENANCE_COLUMNS. Responses are materialized so that downstream
    actions see the same text and do not call the model again.
    """
    service = model if isinstance(model, ModelService) else ModelService(model)
    computed = with_computed_summary(facts)
    prompts = with_prompt(computed)
    schema = (
        StructType(list(prompts.schema))
        .add("reply", "string")
        .add("model_error", "string")
    )
    infer_fn = _make_inference_fn(service.ask, service.attempts, service.pause_seconds)
    responses = materialize(
        prompts.repartition(service.concurrency).mapInArrow(infer_fn, schema)
    )
    has_content = col("content").isNotNull()
    summaries = with_first_choice(responses).withColumns(
        {
            "summary": coalesce("content", "summary"),
            "summary_source": when(has_content, "model").otherwise("computed"),
            "model_error": when(
                ~has_content, coalesce("model_error", lit("unusable reply"))
            ),
        }
    )
    validated = with_verdicts(
        summaries, col("revenue_at_risk"), col("churned_customers")
    )
    return validated.select(*computed.columns, *PROVENANCE_COLUMNS)


def with_summary(facts: DataFrame, model: Model | None) -> DataFrame:
    """Add a model summary, or a computed one if `model` is None. Both yield the same columns."""
    if model is not None:
        return with_model_summary(facts, model)
    defaults = dict.fromkeys(PROVENANCE_COLUMNS, lit(None).cast("string"))
    return with_computed_summary(facts).withColumns(
        defaults | {"summary_source": lit("computed")}
    )


def _make_inference_fn(
    model: ChatModel, max_attempts: int, backoff_seconds: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that appends `reply` and `model_error` to prompt batches."""

    def call_with_retries(prompt: str) -> tuple[str | None, str | None]:
        request = {
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": MAX_TOKENS,
        }
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(backoff_seconds * 2 ** (attempt - 1))
            try:
                response = model(request)
                response = (
                    response if isinstance(response, str) else json.dumps(response)
                )
                error_message = parse_error(response)
            except Exception as error:
                error_message = f"{type(error).__name__}: {error}"
            if error_message is None:
                return response, None
        return None, error_message

    def parse_error(response: str) -> str | None:
        body = json.loads(response)
        is_error = (
            isinstance(body, dict) and "error" in body and not body.get("choices")
        )
        return f"error reply: {json.dumps(body['error'])}" if is_error else None

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                call_with_retries(prompt) for prompt in batch["prompt"].to_pylist()
            ]
            for index, name in enumerate(("reply", "model_error")):
                column = pa.array(
                    [result[index] for result in results], batch["prompt"].type
                )
                batch = batch.append_column(name, column)
            yield batch

    return infer_batches


def _sum_revenue_at_risk(rows: Column) -> Column:
    return array_sum(rows.revenue_at_risk, MONEY)
