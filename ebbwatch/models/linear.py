"""Generalised linear models, fitted across the cluster and applied as plain column expressions."""

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exp, lit, log

_REG_PARAM = 0.001
# Summation order across tasks is nondeterministic. Rounding the weights keeps the resulting
# floating-point noise out of the scores.
_DECIMALS = 8


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability of the boolean `label`.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    n_rows, n_positives = train_df.agg(count("*"), count_if(label)).first()
    if n_positives in (0, n_rows):
        return lit((n_positives + 1) / (n_rows + 2))
    return 1 / (1 + exp(-_fit_glm(train_df, features, label, "binomial", lit(0.0))))


def fit_poisson_regression(
    train_df: DataFrame, features: Mapping[str, Column], label: Column, baseline: Column
) -> Column:
    """Fit a Poisson regression and return the expected count as `baseline` times a learned factor.

    `baseline` must be positive. If the training data has no positive counts, returns the baseline
    divided by one plus its training total.
    """
    observed, expected = train_df.agg(F.sum(label), F.sum(baseline)).first()
    if not observed:
        return baseline / (1 + round(expected or 0, _DECIMALS))
    return baseline * exp(_fit_glm(train_df, features, label, "poisson", log(baseline)))


def _fit_glm(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: str,
    offset: Column,
) -> Column:
    """Fit a GLM and return its linear predictor, excluding the offset."""
    examples_df = train_df.select(
        array_to_vector(array(*features.values())).alias("features"),
        label.cast("double").alias("label"),
        offset.alias("offset"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=_REG_PARAM, tol=1e-3
    )
    model = estimator.fit(examples_df)
    weights = [
        round(float(weight), _DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
    if not all(map(math.isfinite, weights)):
        raise ArithmeticError(f"the {family} regression did not converge")
    terms = (
        weight * feature for weight, feature in zip(weights[1:], features.values())
    )
    return sum(terms, lit(weights[0]))
