"""Logistic regression over hashed features, trained with MLlib and applied as a column expression.

As an expression the model can score array elements in place, which avoids exploding a document's words,
scoring them and regrouping them with a shuffle.
"""

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    exp,
    from_json,
    get,
    lit,
    pmod,
)

from sparkrefine.workspace import materialize

# The number of hash buckets, and so of weights. It is independent of the training set size.
N_BUCKETS = 1 << 15


def hashed_features(**features: Column | tuple[Column, ...]) -> Column:
    """Return an array with one integer hash per named feature. A tuple of columns is hashed as one feature cross."""
    return array(
        *(
            F.hash(lit(name), *(values if isinstance(values, tuple) else (values,)))
            for name, values in features.items()
        )
    )


@dataclass(frozen=True)
class LinearScorer:
    """Scores feature arrays built by :func:`hashed_features`."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, reg_param: float = 1e-3, max_iterations: int = 15
    ) -> "LinearScorer":
        """Train on rows of ``features`` and a boolean ``label``.

        If either class has no examples, return a constant model that predicts the smoothed positive rate.
        """
        hashing_tf = HashingTF(
            numFeatures=N_BUCKETS, inputCol="features", outputCol="vector"
        )
        vectors_df = materialize(
            hashing_tf.transform(train_df).select("vector", "label"), "examples"
        )
        n_positive, n_negative = vectors_df.agg(
            count_if("label"), count_if(~col("label"))
        ).first()
        if not n_positive or not n_negative:
            return cls((0.0,), math.log((n_positive + 1) / (n_negative + 1)))
        estimator = LogisticRegression(
            featuresCol="vector", regParam=reg_param, maxIter=max_iterations
        )
        model = estimator.fit(
            vectors_df.withColumn("label", col("label").cast("double"))
        )
        return cls(
            tuple(model.coefficients.toArray().round(4).tolist()), model.intercept
        )

    def _weights_literal(self) -> Column:
        return from_json(
            lit(json.dumps(self.weights, separators=(",", ":"))), "array<double>"
        )

    def margin(self, features: Column, start: Column | None = None) -> Column:
        """Return the log-odds of the positive class. ``start`` is an optional precomputed margin of other features."""
        weights = self._weights_literal()
        # The bucket index matches the one HashingTF assigns to an integer term.
        return aggregate(
            features,
            lit(self.intercept) if start is None else start,
            lambda acc, feature: acc
            + get(weights, pmod(F.hash(feature), len(self.weights))),
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of the positive class."""
        return 1 / (1 + exp(-self.margin(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table. Fails if the path already exists."""
        model_columns = self._weights_literal().alias("weights"), lit(
            self.intercept
        ).alias("intercept")
        spark.range(0, 1, 1, 1).select(*model_columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScorer":
        """Load a model written by :meth:`save`."""
        weights, intercept = (
            spark.read.schema("weights array<double>, intercept double")
            .parquet(path)
            .first()
        )
        return cls(tuple(weights), intercept)
