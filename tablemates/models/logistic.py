"""Logistic regression trained with MLlib and stored as a small table of feature weights."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemates.scaling.lineage import materialize

INTERCEPT = "(intercept)"
# Task completion order affects the last digits of the weights, so round them to make reruns reproducible.
WEIGHT_DECIMALS = 4


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return F.log(probability / (1 - probability))


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        reg_param: float = 1e-3,
    ) -> "LogisticModel":
        """Fit to a binary label, treating null features as 0. Fall back to the base rate if a class is missing."""
        vector = F.array(
            *(
                F.coalesce(F.col(name).cast("double"), F.lit(0.0))
                for name in feature_cols
            )
        )
        training = materialize(
            df.select(vector.alias("features"), F.col(label_col).alias("label"))
        )
        n_positive, n_negative = training.selectExpr(
            "count_if(label = 1)", "count_if(label != 1)"
        ).first()
        if not (n_positive and n_negative):
            return cls({INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))})
        model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(
            training.select(
                array_to_vector("features").alias("features"),
                F.expr("double(label = 1) AS label"),
            )
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients)),
        }
        return cls(
            {
                name: round(float(weight), WEIGHT_DECIMALS)
                for name, weight in weights.items()
            }
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LogisticModel":
        """Load a saved model from a table with one row per feature."""
        return cls(dict(table.select("feature", "weight").collect()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with ``feature`` and ``weight`` columns."""
        entries = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        return spark.range(1, numPartitions=1).select(
            F.explode(entries).alias("feature", "weight")
        )

    def probability(self) -> Column:
        """Return an expression for the predicted probability. It requires the feature columns and is never null."""
        terms = (
            F.coalesce(F.col(name).cast("double") * weight, F.lit(0.0))
            for name, weight in sorted(self.weights.items())
            if name != INTERCEPT
        )
        return sigmoid(sum(terms, F.lit(self.weights[INTERCEPT])))
