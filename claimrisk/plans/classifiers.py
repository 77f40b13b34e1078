"""Train and evaluate individual classifiers on a stratified 70/30 train/test split.

Every job writes its ``scores`` for all labelled providers and a ``test_report``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.models import catalogue
from claimrisk.models.base import Learner, TrainingSet, fit_all, training_set
from claimrisk.models.composite import Standardized, oversampled_set
from claimrisk.operators.metrics import (
    PROVIDER_COST_MATRIX,
    CostMatrix,
    build_metric_report,
)
from claimrisk.operators.sampling import TEST, TRAIN
from claimrisk.plans.training_data import split_vectors
from claimrisk.sources.literals import create_literal_df
from claimrisk.sources.sinks import resolve_output_folder, write_table
from claimrisk.sources.warehouse import Warehouse


def _write_scores(
    scored: DataFrame, output: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    scores = write_table(scored, f"{output}/scores")
    write_table(
        build_metric_report(scores.filter(TEST), group_columns), f"{output}/test_report"
    )
    return scores


def holdout_scores(
    spark: SparkSession, tables: str, learner: Learner, output: str | None = None
) -> DataFrame:
    """Fit a learner on the training split and score providers in both splits."""
    vectors = split_vectors(Warehouse(spark, tables))
    scored = learner.train(vectors.filter(TRAIN)).score(vectors).drop("features")
    return _write_scores(scored, resolve_output_folder(spark, output, "scores"))


def _score_with_each(
    learners: Mapping[str, Learner],
    train_set: TrainingSet,
    rows: DataFrame,
    name_column: str,
) -> DataFrame:
    fits = fit_all(list(learners.values()), train_set)
    scored_dfs = (
        fit.model.score(rows).select(
            F.lit(name).alias(name_column),
            "provider",
            "label",
            "subset",
            "score",
            "prediction",
        )
        for name, fit in zip(learners, fits)
    )
    return reduce(DataFrame.union, scored_dfs)


def variant_scores(
    spark: SparkSession,
    tables: str,
    variants: Mapping[str, Learner],
    only: str = "true",
) -> DataFrame:
    """Fit several learners on the same training split and score providers per ``variant``.

    ``only`` is a SQL predicate that selects the providers to score.
    """
    vectors = split_vectors(Warehouse(spark, tables))
    with training_set(vectors.filter(TRAIN)) as train_set:
        return _score_with_each(variants, train_set, vectors.filter(only), "variant")


def ridge_logistic_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score providers with ridge logistic regression, unweighted and with two class weightings."""
    scored = variant_scores(spark, tables, catalogue.RIDGE_VARIANTS)
    return _write_scores(
        scored, resolve_output_folder(spark, output, "scores"), ["variant"]
    )


def lasso_logistic_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score providers with lasso logistic regression, unweighted and tuned for recall."""
    scored = variant_scores(spark, tables, catalogue.LASSO_VARIANTS)
    return _write_scores(
        scored, resolve_output_folder(spark, output, "scores"), ["variant"]
    )


def compare_rebalancing(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    trees: int = 16,
    max_depth: int = 6,
    prices: CostMatrix = PROVIDER_COST_MATRIX,
) -> DataFrame:
    """Train a random forest per class rebalancing strategy and compare test metrics and cost."""
    forests = {
        strategy: catalogue.build_rebalanced_forest(
            strategy, trees=trees, max_depth=max_depth, max_rows=None
        )
        for strategy in catalogue.REMEDIES
    }
    output = resolve_output_folder(spark, output, "scores")
    scores = write_table(variant_scores(spark, tables, forests), f"{output}/scores")
    report = build_metric_report(scores.filter(TEST), ["variant"], prices)
    return write_table(report, f"{output}/test_report")


def subsample_weighted_forest_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score providers with a forest of stumps that reweights the classes in each tree's sample."""
    return holdout_scores(spark, tables, catalogue.SUBSAMPLE_WEIGHTED_FOREST, output)


def balanced_forest_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score providers with a random forest that trains each tree on a class-balanced sample."""
    return holdout_scores(spark, tables, catalogue.BALANCED_FOREST, output)


def boosted_tree_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score providers with gradient-boosted trees, using hyperparameters tuned for F1."""
    return holdout_scores(spark, tables, catalogue.TUNED_BOOSTING, output)


def weighted_boosting_scores(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    positive_weight: float = catalogue.WEIGHTED_BOOSTING.positive_weight,
    min_leaf_weight: float = catalogue.WEIGHTED_BOOSTING.min_leaf_weight,
) -> DataFrame:
    """Score providers with boosted trees that upweight the positive class."""
    learner = replace(
        catalogue.WEIGHTED_BOOSTING,
        positive_weight=positive_weight,
        min_leaf_weight=min_leaf_weight,
    )
    return holdout_scores(spark, tables, learner, output)


def kernel_svm_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score providers with a class-weighted RBF-kernel SVM and calibrated probabilities."""
    return holdout_scores(spark, tables, catalogue.WEIGHTED_SVM, output)


def voting_ensemble(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Flag providers by majority vote of lasso regression, a weighted forest and boosted trees."""
    return holdout_scores(spark, tables, catalogue.ENSEMBLE, output).drop("score")


def oversampled_model_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train three models on data balanced by synthetic oversampling, and write ``class_counts``."""
    output = resolve_output_folder(spark, output, "scores")
    vectors = split_vectors(Warehouse(spark, tables))
    with training_set(vectors.filter(TRAIN)) as train_set:
        scaler = Standardized.learn_step(train_set)
        with oversampled_set(
            replace(train_set, rows=scaler.apply(train_set.rows))
        ) as balanced_set:
            learners = catalogue.AFTER_OVERSAMPLING
            scored = _score_with_each(
                learners, balanced_set, scaler.apply(vectors), "model_name"
            )
    class_counts = (
        {
            "label": label,
            "before": train_set.sizes[label],
            "after": balanced_set.sizes[label],
        }
        for label in (0, 1)
    )
    write_table(create_literal_df(spark, class_counts), f"{output}/class_counts")
    return _write_scores(scored, output, ["model_name"])
