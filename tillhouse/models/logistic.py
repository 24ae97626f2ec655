"""Logistic regression over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, lit


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with weights keyed by feature name. Scoring is a plain column expression."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        terms = [col(name) * weight for name, weight in self.weights.items()]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a logistic regression of a boolean label on numeric, non-null features.

    One all-zero example per class is added as a prior, so empty or single-class training data
    still produces a model, and that model never predicts exactly 0 or 1.
    """
    prior_df = examples.sparkSession.range(0, 2, 1, 1).select(
        array_repeat(lit(0.0), len(feature_cols)), col("id").cast("double")
    )
    train_df = (
        examples.select(array(*feature_cols), col(label_col).cast("double"))
        .union(prior_df)
        .toDF("features", "label")
        .withColumn("features", array_to_vector(col("features")))
    )
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(train_df)
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )
