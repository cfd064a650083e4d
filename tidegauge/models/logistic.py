"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

from tidegauge.session import materialize_with_summary

# Distributed floating-point sums vary slightly between runs. Round the coefficients to remove
# that noise and keep scores reproducible.
COEFFICIENT_DIGITS = 6


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float
) -> Column:
    """Fit a logistic regression and return a column expression for the predicted probability.

    ``label_col`` must be boolean and ``feature_cols`` non-null. Fitting uses L2-regularized
    iteratively reweighted least squares (IRLS), which takes a few distributed passes. Falls back
    to the smoothed base rate if either class is missing from the training data.
    """
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    training_df, counts = materialize_with_summary(
        assembled_df.select("features", col(label_col).cast("double").alias("label")),
        examples=count("*"),
        positives=count_if(col("label") == 1),
    )
    if counts["positives"] in (0, counts["examples"]):
        return lit((counts["positives"] + 1) / (counts["examples"] + 2))
    model = GeneralizedLinearRegression(family="binomial", regParam=l2_penalty).fit(
        training_df
    )
    log_odds = lit(round(model.intercept, COEFFICIENT_DIGITS))
    for name, weight in zip(feature_cols, model.coefficients):
        log_odds += col(name) * round(float(weight), COEFFICIENT_DIGITS)
    return 1 / (1 + exp(-log_odds))
