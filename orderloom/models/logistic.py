"""Logistic regression fitted with MLlib and scored as a native column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_by_name
from orderloom.scratch import materialize


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Mapping[str, Column], label: Column
    ) -> LogisticModel:
        """Fit the model on all rows.

        One all-zero example per class is added as a weak prior, so empty or single-class training
        data still yields finite predictions.
        """
        observed_df = rows.select(
            label.cast("long").alias("label"),
            *[column.cast("double").alias(name) for name, column in features.items()],
        )
        prior_df = rows.sparkSession.range(2, numPartitions=1).toDF("label")
        training_df = union_by_name(materialize(observed_df), prior_df).fillna(0.0)
        assembled_df = training_df.select(
            "label", array_to_vector(F.array(*features)).alias("features")
        )
        model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(
            assembled_df
        )
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    def chance(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of the positive class."""
        terms = [features[name] * weight for name, weight in self.weights.items()]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
