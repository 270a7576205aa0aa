"""Fit linear models with MLlib and apply them as plain column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# Ridge (L2) penalty. The fixed part keeps the system solvable when features are constant or collinear. The shared part
# is divided by the number of examples, so it stabilises fits on small training sets and vanishes on large ones.
_FIXED_RIDGE = 1e-4
_SHARED_RIDGE = 1.0


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    fallback: Column,
    family: str = "gaussian",
) -> Column:
    """Fit a linear model (logistic if `family="binomial"`) and return its prediction expression over `feature_cols`.

    Fitting requires at least two distinct labels. Otherwise, log a warning and return `fallback`.
    """
    feature_vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    training = examples.select(
        feature_vector.alias("features"), label.cast("double").alias("label")
    )
    example_count, has_distinct_labels = training.agg(
        F.count("*"), F.min("label") < F.max("label")
    ).first()
    if not has_distinct_labels:
        logger.warning(
            "No two of %d training examples differ in outcome; predicting by rule of thumb",
            example_count,
        )
        return fallback
    ridge_penalty = _FIXED_RIDGE + _SHARED_RIDGE / example_count
    model = GeneralizedLinearRegression(
        family=family, regParam=ridge_penalty, tol=1e-3
    ).fit(training)
    weighted_features = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    linear_predictor = sum(weighted_features, F.lit(model.intercept))
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
