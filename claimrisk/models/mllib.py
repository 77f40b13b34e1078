"""Adapters for fitting and scoring MLlib estimators on training sets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.models.base import UNWEIGHTED, Learner, Model, TrainingSet
from claimrisk.operators.metrics import predict

logger = logging.getLogger(__name__)

# Safety cap: solvers normally stop at their convergence tolerance. Hitting it logs a warning.
MAX_ITERATIONS = 1_000

VECTOR_COLUMN = "_vector"
WEIGHT_COLUMN = "_weight"

# Declaring two classes saves MLlib a pass over the data and keeps single-class samples binary.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def class_weight(weights: tuple[float, float]) -> Column:
    return F.expr(f"if(label = 1, {weights[1]!r}D, {weights[0]!r}D)")


def fit_estimator(estimator: Estimator, df: DataFrame, weight: Column) -> Transformer:
    """Fit an MLlib classifier on ``label`` and ``features``, using sample weights if supported."""
    train_df = df.select(
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        array_to_vector(F.col("features")).alias(VECTOR_COLUMN),
        weight.alias(WEIGHT_COLUMN),
    )
    if hasattr(estimator, "setWeightCol"):
        estimator.setWeightCol(WEIGHT_COLUMN)
    model = estimator.setFeaturesCol(VECTOR_COLUMN).fit(train_df)
    if estimator.hasParam("tol") and getattr(model, "hasSummary", False):
        summary = model.summary() if callable(model.summary) else model.summary
        if summary.totalIterations >= estimator.getMaxIter():
            name = type(estimator).__name__
            logger.warning(
                "%s did not converge in %d iterations", name, summary.totalIterations
            )
    return model


def truncate_gbt_model(
    model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model with only the first ``num_trees`` trees. It has to be built in the JVM."""
    if num_trees >= model.getNumTrees:
        return model
    jvm = SparkSession.active()._jvm
    trees = [tree._java_obj for tree in model.trees[:num_trees]]
    ml_package = jvm.org.apache.spark.ml
    java_model = ml_package.classification.GBTClassificationModel(
        model.uid,
        model._new_java_array(trees, ml_package.regression.DecisionTreeRegressionModel),
        model._new_java_array(model.treeWeights[:num_trees], jvm.double),
        model.numFeatures,
    )
    return GBTClassificationModel(java_model).setFeaturesCol(model.getFeaturesCol())


@dataclass(frozen=True)
class MllibModel(Model):
    """An ensemble of one or more MLlib models that averages their positive-class probabilities."""

    members: Sequence[Transformer]

    def __post_init__(self) -> None:
        for member in self.members:
            member.setProbabilityCol("_probability").setRawPredictionCol(
                ""
            ).setPredictionCol("")

    def score(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name not in ("score", "prediction")]
        score_sum = (F.col("score") + vector_to_array(F.col("_probability"))[1]).alias(
            "score"
        )
        scored_df = df.select(
            F.struct(*columns).alias("_row"),
            array_to_vector(F.col("features")).alias(VECTOR_COLUMN),
            F.lit(0.0).alias("score"),
        )
        for member in self.members:
            scored_df = member.transform(scored_df).select(
                "_row", VECTOR_COLUMN, score_sum
            )
        return predict(
            scored_df.selectExpr("_row.*", f"score / {len(self.members)} AS score")
        )

    def importances(self) -> Sequence[float]:
        """Return normalized impurity-based feature importances, or zeros if no tree splits."""
        if not hasattr(type(self.members[0]), "featureImportances"):
            return super().importances()
        totals = np.sum(
            [member.featureImportances.toArray() for member in self.members], axis=0
        )
        return (totals / (totals.sum() or 1)).tolist()


@dataclass(frozen=True)
class AnyEstimator(Learner):
    """Wraps any probabilistic MLlib classifier; ``make`` builds it from the number of features."""

    make: Callable[[int], Estimator]

    def fit(self, training: TrainingSet) -> Model:
        estimator = self.make(training.width)
        return MllibModel(
            [fit_estimator(estimator, training.rows, class_weight(UNWEIGHTED))]
        )
