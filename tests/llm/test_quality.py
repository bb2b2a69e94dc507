"""Test the quality classifier on held-out documents. Junk and toxic examples are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, pmod

from ebbwatch.llm.ordinal import loss_gradients
from ebbwatch.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    grade_documents,
    grades_from_labels,
    train_quality_model,
)
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, rows

RATINGS_SCHEMA = "doc_id long, grade double"


@pytest.fixture(scope="module")
def corpus(spark, large_sample_folder):
    """Return a model trained on 75% of the labeled documents, and the held-out 25%."""
    docs = spark.read.parquet(f"{large_sample_folder}/documents.parquet")
    grades = grades_from_labels(
        spark.read.parquet(f"{large_sample_folder}/labels.parquet")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 1
    model = train_quality_model(docs, grades.filter(~is_held_out))
    return model, docs.join(grades.filter(is_held_out), "doc_id")


def test_held_out_documents_are_filtered_by_grade(corpus):
    model, held_out = corpus
    by_grade = grade_documents(held_out, model).groupBy("grade")
    keep_rates = dict(rows(by_grade.agg(avg(col("keep").cast("int")))))
    mean_predictions = dict(rows(by_grade.agg(avg("expected_grade"))))
    assert (
        keep_rates[CLEAN] > 0.98
        and keep_rates[JUNK] < 0.05
        and keep_rates[TOXIC] < 0.05
    )
    assert mean_predictions == pytest.approx({TOXIC: 0, JUNK: 1, CLEAN: 2}, abs=0.3)
    assert model.thresholds[0] < model.thresholds[1]


def test_detects_toxicity_at_end_of_long_text(spark, corpus):
    model, held_out = corpus
    text = held_out.filter(col("grade") == CLEAN).orderBy(desc("n_chars")).first().text
    docs = documents(spark, [(1, text), (2, f"{text} Stupid, pathetic idiot.")])
    assert rows(grade_documents(docs, model), "doc_id", "keep") == [
        (1, True),
        (2, False),
    ]


def test_edge_case_rows_and_clashing_columns(spark, corpus):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()), "keep", "grade", "features"
    )
    actual = grade_documents(docs, corpus[0]).collect()
    assert len(actual) == len(edge_case_rows())
    for row in actual:
        if (row.text or "").strip():
            assert 0 <= row.expected_grade <= 2 and row.keep == (
                row.tail_probability >= 0.5
            )
        else:
            assert (row.expected_grade, row.tail_probability, row.keep) == (
                None,
                None,
                False,
            )
    assert_clashing_columns_survive(actual)

    ratings = [
        (1, 9.0),
        (3, 9.0),
        (4, 2.0),
        (4, 1.0),
        (5, 0.0),
        (6, None),
        (None, 9.0),
        (99, 9.0),
    ]
    model = train_quality_model(docs, make_df(spark, ratings, RATINGS_SCHEMA))
    assert model.grades.tolist() == [0, 1]


def test_five_grades_share_one_set_of_weights(spark):
    grade_words = ["awful", "weak", "fair", "good", "superb"]
    docs = documents(
        spark, [(n, f"{random_text(n, 20)} {grade_words[n % 5]}") for n in range(1200)]
    )
    ratings = make_df(spark, [(n, 10.0 * (n % 5)) for n in range(1000)], RATINGS_SCHEMA)
    model = train_quality_model(docs, ratings, most_examples=800)
    retrained = train_quality_model(docs.repartition(5), ratings, most_examples=800)
    assert (np.diff(model.thresholds) > 0).all() and np.array_equal(
        model.weights, retrained.weights
    )
    for row in grade_documents(
        docs.filter("doc_id >= 1000"), model, least_grade=25
    ).collect():
        assert abs(row.expected_grade - 10 * (row.doc_id % 5)) < 5
        assert row.keep == (row.doc_id % 5 >= 3)


@pytest.mark.parametrize(
    ("ratings", "verdict"),
    [
        ([], (None, None, True)),
        ([(1, 2.0)], (2.0, 1.0, True)),
        ([(1, 1.0)], (1.0, 0.0, False)),
    ],
)
def test_training_with_zero_or_one_grade(spark, ratings, verdict):
    docs = documents(spark, [(1, "some words")])
    model = train_quality_model(docs, make_df(spark, ratings, RATINGS_SCHEMA))
    assert tuple(grade_documents(docs, model).first())[-3:] == verdict


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    model = train_quality_model(docs, make_df(spark, [(1, 2.0)], RATINGS_SCHEMA))
    assert grade_documents(docs, model).collect() == []


def test_loss_gradients_match_finite_differences():
    levels = np.array([0, 1, 2, 3])
    params = np.array([0.3, -1.0, 2.0, 0.5, -1.0, 0.2, 1.5])

    def loss(values):
        thresholds = np.concatenate([[-np.inf], values[4:], [np.inf]])
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(values[:4] - thresholds[levels + n])) for n in (0, 1)
        )
        return -np.log(upper_cdf - lower_cdf).sum()

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    assert np.concatenate(
        loss_gradients(params[:4], levels, params[4:])
    ) == pytest.approx(expected)
