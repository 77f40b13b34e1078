"""Feature importances and coefficients of models trained on all labelled providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimrisk.models import catalogue, importance
from claimrisk.models.base import fit_all, training_set
from claimrisk.plans.training_data import get_labelled_vectors
from claimrisk.sources.warehouse import Warehouse
from claimrisk.vocabulary import FEATURES


def lasso_logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Select and rank fraud predictors by their standardized lasso coefficients."""
    fitted = catalogue.LASSO.train(get_labelled_vectors(Warehouse(spark, tables)))
    return importance.ranked_coefficients(spark, fitted.model, FEATURES)


def ridge_logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Report the sign and magnitude of each feature's ridge coefficient."""
    fitted = catalogue.RIDGE.train(get_labelled_vectors(Warehouse(spark, tables)))
    return importance.ranked_coefficients(spark, fitted.model, FEATURES)


def forest_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the features by their share of the final forest's impurity reduction."""
    forest = catalogue.FINAL_FOREST.train(
        get_labelled_vectors(Warehouse(spark, tables))
    )
    return importance.ranked_importances(spark, forest, FEATURES)


def compare_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Compare feature importances of boosting, forest and logistic models on a common scale."""
    learners = {
        "boosting": catalogue.TUNED_BOOSTING,
        "forest": catalogue.FINAL_FOREST,
        "logistic": catalogue.RIDGE,
    }
    with training_set(get_labelled_vectors(Warehouse(spark, tables))) as train_set:
        fits = fit_all(list(learners.values()), train_set)
    models = {name: fit.model for name, fit in zip(learners, fits)}
    return importance.aligned_importances(spark, models, FEATURES)
