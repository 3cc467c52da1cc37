"""Logistic regression training with MLlib."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tillwise.ml.features import (
    Feature,
    FeatureStats,
    build_training_set,
    drop_constant_features,
)
from tillwise.ml.logistic import LogisticModel, Term


def fit_logistic(
    train_df: DataFrame,
    feature_stats: Mapping[Feature, FeatureStats],
    label: str,
    max_iterations: int = 1000,
    tolerance: float = 1e-4,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression with an unpenalised intercept.

    The objective is the total log loss plus half the sum of squared weights. Features are
    standardised using ``feature_stats``, and constant features get weight 0. If either class is
    missing, no minimum exists and an unfitted model is returned. Optimisation stops once the last
    20 iterations together improve the objective by less than the relative ``tolerance``.
    """
    active_features, weights = drop_constant_features(feature_stats), {}
    vectors_df, negatives, positives = build_training_set(
        train_df, active_features, label
    )
    if not (negatives and positives):
        return LogisticModel()
    intercept = math.log(positives / negatives)
    if active_features:
        # MLlib averages the loss over the rows, so divide the penalty by the row count too.
        mllib_model = LogisticRegression(
            regParam=1 / (negatives + positives),
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        ).fit(vectors_df)
        weights = dict(
            zip(
                active_features,
                mllib_model.coefficients.toArray().tolist(),
                strict=True,
            )
        )
        # One-hot features are not centred, to preserve sparsity. Adjust the intercept to match.
        one_hot_stats = {
            f: stats for f, stats in active_features.items() if f.level is not None
        }
        offsets = (
            weights[f] * mean / stddev for f, (mean, stddev) in one_hot_stats.items()
        )
        intercept = mllib_model.intercept + sum(offsets)
    terms = [
        Term(f, s.mean, s.deviation or 1.0, weights.get(f, 0.0))
        for f, s in feature_stats.items()
    ]
    return LogisticModel(terms, intercept)
