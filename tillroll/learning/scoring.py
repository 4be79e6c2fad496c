"""Shared model utilities: logistic regression scored in plain SQL, and evaluation metrics on held-out data."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import aggregate_by
from tillroll.sources.records import create_small_df, store_report

logger = logging.getLogger(__name__)

_INTERCEPT = "(intercept)"
_WEIGHTS_DDL = "feature string, weight double"
_AUC_BINS = 2000


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights keyed by feature column. They are saved as a table that can be queried with SQL."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_column: str
    ) -> "LogisticModel":
        """Train on a boolean ``label_column``. Empty or single-class data gives an intercept-only model."""
        positives, negatives = examples.selectExpr(
            f"count_if({label_column})", f"count_if(NOT {label_column})"
        ).first()
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        regression = LogisticRegression(regParam=1e-4, maxIter=40, tol=1e-5)
        model = regression.fit(
            vectors.selectExpr("features", f"double({label_column}) AS label")
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model saved by :meth:`save`."""
        weights = dict(spark.read.schema(_WEIGHTS_DDL).parquet(path).collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of features and weights."""
        create_small_df(
            spark, [(_INTERCEPT, self.intercept), *self.weights.items()], _WEIGHTS_DDL
        ).write.parquet(path)

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability, rounded to six decimals because further digits are noise."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * {feature}" for feature, weight in self.weights.items()),
        ]
        return f"round(1 / (1 + exp(-({' + '.join(terms)}))), 6)"


def evaluate_classifier(
    predictions: DataFrame, probability_column: str, label_column: str
) -> DataFrame:
    """Return one row with the row count, positive rate, mean predicted probability and ROC AUC.

    The AUC is computed over a fixed number of probability bins, which needs an aggregation but no global sort.
    """
    bins = aggregate_by(
        predictions,
        [f"int({probability_column} * {_AUC_BINS}) AS step"],
        hits=f"count_if({label_column})",
        misses=f"count_if(NOT {label_column})",
        expected=f"sum({probability_column})",
    )
    positives = negatives = 0
    probability_sum = concordant_pairs = 0.0
    for row in sorted(bins.collect()):
        concordant_pairs += row.hits * (negatives + row.misses / 2)
        positives = positives + row.hits
        negatives = negatives + row.misses
        probability_sum = probability_sum + row.expected
    row_count = positives + negatives
    rates = (
        (positives / row_count, probability_sum / row_count)
        if row_count
        else (None, None)
    )
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    ddl = "row_count bigint, true_share double, mean_probability double, area_under_roc double"
    return create_small_df(predictions.sparkSession, [(row_count, *rates, auc)], ddl)


def report_metrics(metrics: DataFrame, folder: str) -> None:
    """Save a single row of evaluation metrics alongside the model and log it."""
    logger.info(
        "Quality of the model in %s: %s",
        folder,
        store_report(metrics, "quality", folder).first().asDict(),
    )
