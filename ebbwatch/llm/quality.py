"""Document quality classifier trained on ratings by ordinal regression on hashed text features."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    size,
    try_divide,
    when,
    xxhash64,
)

from ebbwatch.llm.batches import text_chunks
from ebbwatch.llm.columns import pack_columns, text_or_empty
from ebbwatch.llm.ordinal import OrdinalModel, fit_ordinal, lookup_features
from ebbwatch.llm.text_features import hashed_features
from ebbwatch.sources.scratch import Scratch

OUTPUT_COLUMNS = ("expected_grade", "tail_probability", "keep")
TOXIC, JUNK, CLEAN = 0, 1, 2
_CHUNK_BYTES = 1 << 20


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Return `doc_id` and a `grade` from the `toxic` and `quality` flags, null if undetermined."""
    non_toxic_grade = when(col("quality") == 1, CLEAN).when(col("quality") == 0, JUNK)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    most_examples: int = 20_000,
    max_features: int = 2048,
    l1_penalty: float = 1.0,
) -> OrdinalModel:
    """Train on the full text of up to `most_examples` rated documents, sampled by id hash.

    `ratings` maps `doc_id` to a numeric `grade` on any scale; the minimum per document is used.
    Spark hashes the texts and selects the `max_features` features most associated with the grade.
    Only that bounded matrix is collected to the driver and fitted, regularised by `l1_penalty`.

    Null ids, null grades and null or blank texts are ignored, and documents are deduplicated by id.
    If there are no training examples, the model has no grades.
    """
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    min_grades = valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    matched_grades = min_grades.join(docs.select("doc_id").distinct(), "doc_id")
    sample = matched_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(most_examples)

    @arrow_udf("array<int>")
    def hash_features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(hashed_features, text_chunks(batches, _CHUNK_BYTES))

    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        hashed = (
            texts.join(broadcast(sample), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "grade", hash_features_udf("text").alias("features"))
        )
        examples = scratch.materialize(hashed).filter(size("features") > 0)
        top_features = _select_top_features(examples, max_features)

        @arrow_udf("array<int>")
        def filter_features_udf(feature_lists: pa.Array) -> pa.Array:
            row_idx, feature_idx = lookup_features(feature_lists, top_features)
            offsets = np.searchsorted(
                row_idx, np.arange(len(feature_lists) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, top_features[feature_idx])

        table = examples.withColumn(
            "features", filter_features_udf("features")
        ).toArrow()
    table = table.sort_by("doc_id")
    feature_lists = table["features"].combine_chunks()
    grades = table["grade"].to_numpy()
    return fit_ordinal(feature_lists, grades, top_features, l1_penalty)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    least_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each text and add `expected_grade`, `tail_probability` and `keep`. Does not shuffle.

    `tail_probability` is P(grade >= `least_grade`); `keep` is true when it is at least
    `min_probability`.

    Null, empty or blank texts get null predictions and are not kept. If the model has no grades,
    all other texts get null predictions and are kept. Long texts are not truncated, duplicate rows
    are preserved, and empty input yields empty output. Other columns, including nulls, pass through
    unless they share a name with an output column.
    """

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in map(hashed_features, text_chunks(batches, _CHUNK_BYTES)):
            yield pa.array(
                model.scores(features), mask=features.value_lengths().to_numpy() == 0
            )

    # Mark the UDF nondeterministic, or Spark evaluates it twice when the caller filters on it.
    scored = pack_columns(
        docs, OUTPUT_COLUMNS, score=score_udf.asNondeterministic()(text_or_empty())
    )
    score = col("score")
    # P(grade >= g) for each grade g, followed by 0 for exceeding the highest grade.
    tail_probs = [
        lit(1.0),
        *(_sigmoid(score - t) for t in model.thresholds.tolist()),
        lit(0.0),
    ]
    deltas = np.diff(model.grades, prepend=0).tolist()
    expected = reduce(
        lambda acc, i: acc + deltas[i] * tail_probs[i], range(len(deltas)), lit(0.0)
    )
    is_graded = score.isNotNull() & lit(bool(deltas))
    tail_prob = when(is_graded, tail_probs[np.searchsorted(model.grades, least_grade)])
    keep = coalesce(tail_prob >= min_probability, score.isNotNull())
    outputs = zip(
        (when(is_graded, expected), tail_prob, keep), OUTPUT_COLUMNS, strict=True
    )
    return scored.select("row.*", *(column.alias(name) for column, name in outputs))


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the features with the largest Cochran-Armitage trend statistic against the grade."""
    n_docs, grade_sum = examples.agg(count("*"), F.sum("grade")).first()
    doc_freq = col("having")
    trend = col("grades") * n_docs - doc_freq * lit(grade_sum)
    return (
        examples.select(explode("features").alias("feature"), "grade")
        .groupBy("feature")
        .agg(count("*").alias("having"), F.sum("grade").alias("grades"))
        .filter(doc_freq > 1)
        .orderBy(
            try_divide(trend * trend, doc_freq * (n_docs - doc_freq)).desc(), "feature"
        )
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))
