"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a boolean label on numeric features and return a predicted-probability expression.

    Falls back to the smoothed base rate if either class is missing, since the coefficients cannot
    be estimated. The probability is rounded to hide floating-point noise from parallel summation.
    """
    n_total, n_positive = examples.agg(
        F.count(label_col), F.count_if(label_col)
    ).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))

    train_df = examples.filter(F.isnotnull(label_col)).select(
        array_to_vector(F.array(*feature_cols).cast("array<double>")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    # With few features, this solver needs far fewer passes than LogisticRegression's.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1 / n_total, tol=0.01
    )
    model = regression.fit(train_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 6)
