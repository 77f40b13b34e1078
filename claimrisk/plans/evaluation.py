"""Compute metrics, costs and ensemble votes from the screening models' provider scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.operators import curves, metrics
from claimrisk.operators.metrics import (
    CLAIM_COST_MATRIX,
    PROVIDER_COST_MATRIX,
    CostMatrix,
)
from claimrisk.sources.scratch import materialize
from claimrisk.sources.warehouse import Warehouse

_MODEL_KEY = ["model_name"]


def _load_predictions(warehouse: Warehouse, *extra_columns: str) -> DataFrame:
    """Load each model's deduplicated, non-null provider scores and add predictions."""
    scores = warehouse.read("screening_scores").select(
        "provider", *_MODEL_KEY, "score", *extra_columns
    )
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("score", *extra_columns)
    )
    return metrics.predict(scores.filter(not_null_filter).distinct())


def _load_labelled_predictions(
    spark: SparkSession, tables: str, *extra_columns: str
) -> DataFrame:
    """Load predictions for labelled providers, including the ``label`` column."""
    warehouse = Warehouse(spark, tables)
    return _load_predictions(warehouse, *extra_columns).join(
        warehouse.labelled, "provider"
    )


def _compute_confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.confusion_counts(
        _load_labelled_predictions(spark, tables), _MODEL_KEY
    )


def confusion_cost_cells(
    spark: SparkSession, tables: str, prices: CostMatrix = PROVIDER_COST_MATRIX
) -> DataFrame:
    """Return each model's confusion matrix with per-cell proportions and costs."""
    return metrics.compute_confusion_costs(
        _compute_confusion_counts(spark, tables), _MODEL_KEY, prices
    )


def model_scorecard(
    spark: SparkSession,
    tables: str,
    baseline: str = "baseline",
    provider_prices: CostMatrix = PROVIDER_COST_MATRIX,
    claim_prices: CostMatrix = CLAIM_COST_MATRIX,
) -> DataFrame:
    """Compare the models' metrics and costs, and their savings over a baseline.

    False negatives are costed two ways: as a typical provider's billing, and as a single claim.
    """
    counts = materialize(_compute_confusion_counts(spark, tables), "confusion-counts")
    return metrics.build_scorecard(
        counts, baseline, provider=provider_prices, claim=claim_prices
    )


def per_class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with macro and weighted averages."""
    return metrics.build_class_report(
        _compute_confusion_counts(spark, tables), _MODEL_KEY
    )


def model_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return curves.roc_curve(_load_labelled_predictions(spark, tables), _MODEL_KEY)


def model_pr_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    return curves.precision_recall_curve(
        _load_labelled_predictions(spark, tables), _MODEL_KEY
    )


def model_curve_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's exact areas under the ROC and precision-recall curves."""
    return curves.compute_curve_areas(
        _load_labelled_predictions(spark, tables), _MODEL_KEY
    )


def cheapest_threshold(
    spark: SparkSession,
    tables: str,
    price_lists: Sequence[CostMatrix] = (PROVIDER_COST_MATRIX, CLAIM_COST_MATRIX),
) -> DataFrame:
    """Find the minimum-cost decision threshold for each model and cost matrix."""
    return curves.find_min_cost_thresholds(
        _load_labelled_predictions(spark, tables), _MODEL_KEY, price_lists
    )


def majority_vote(spark: SparkSession, tables: str) -> DataFrame:
    """Combine all models into one hard vote per provider."""
    return metrics.hard_vote(_load_predictions(Warehouse(spark, tables)))


def bootstrap_metric_summary(
    spark: SparkSession, tables: str, draws: int = 30, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the variability of each model's macro metrics by bootstrapping validation folds."""
    counts = metrics.confusion_counts(
        _load_labelled_predictions(spark, tables, "fold"), [*_MODEL_KEY, "fold"]
    )
    fold_scores = materialize(metrics.with_metrics(counts), "fold-scores")
    summary = metrics.summarize_resampled_metrics(
        fold_scores, _MODEL_KEY, draws=draws, seed=seed
    )
    return summary.drop("q1", "q2", "q3")
