"""Generalised linear models over column expressions.

Fitting takes a few passes that each shuffle only a small matrix, and the solution is independent of how the
input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

# A small ridge penalty keeps the fit well defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4
# Round coefficients to this many decimal places to remove floating-point noise caused by summation order.
_DECIMAL_PLACES = 7


def fit_linear(
    examples: DataFrame, features: Sequence[Column], target: Column, fallback: Column
) -> Column:
    """Fit a linear regression and return a column predicting `target`, or `fallback` if `examples` is empty."""
    return (
        fallback
        if examples.isEmpty()
        else _fit_linear_predictor(examples, features, target, "gaussian")
    )


def fit_logistic(
    examples: DataFrame, features: Sequence[Column], outcome: Column, fallback: Column
) -> Column:
    """Fit a logistic regression and return a probability column for `outcome`, or `fallback` if `examples` is empty."""
    if examples.isEmpty():
        return fallback
    return 1 / (
        1 + exp(-_fit_linear_predictor(examples, features, outcome, "binomial"))
    )


def _fit_linear_predictor(
    examples: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    train_df = examples.select(
        array_to_vector(array(*features)), label.cast("double")
    ).toDF("features", "label")
    train_df.persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(train_df)
    finally:
        train_df.unpersist()
    terms = (
        round(float(weight), _DECIMAL_PLACES) * feature
        for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, lit(round(model.intercept, _DECIMAL_PLACES)))
