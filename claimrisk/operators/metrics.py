"""Binary classification evaluation: confusion counts, derived metrics and costs.

The ``by`` parameter lists the grouping columns, such as model or fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.functions.ratios import ratio_or_zero
from claimrisk.operators.profiling import explode_mappings
from claimrisk.operators.sampling import bootstrap

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
MACRO_METRICS = ("macro_precision", "macro_recall", "macro_f1")

# Dollar costs of a provider investigation, one fraudulent claim, and a typical flagged
# provider's claims.
CASE_COST = 100_000
CLAIM_COST = 3_800
PROVIDER_LOSS = 589_000


@dataclass(frozen=True)
class CostMatrix:
    """Cost of each prediction outcome in whole dollars. A negative cost is money recovered."""

    tn: int = 0
    fp: int = CASE_COST
    fn: int = PROVIDER_LOSS
    tp: int = -PROVIDER_LOSS

    def total(self) -> Column:
        """Return the total cost for a row of confusion counts."""
        return sum(F.col(cell) * getattr(self, cell) for cell in CONFUSION_CELLS)

    def of_outcome(self) -> Column:
        """Return the cost of a single row, given its ``label`` and ``prediction``."""
        costs = F.lit([self.tn, self.fp, self.fn, self.tp]).cast("array<bigint>")
        return costs[2 * F.col("label") + F.col("prediction")]


PROVIDER_COST_MATRIX = CostMatrix()
CLAIM_COST_MATRIX = CostMatrix(fn=CLAIM_COST, tp=-CLAIM_COST)


def predict(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction``: 1 where ``score`` is strictly above the threshold."""
    return scores.withColumn("prediction", (F.col("score") > threshold).cast("int"))


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group from ``label`` and ``prediction``."""
    outcome = 2 * F.col("label") + F.col("prediction")
    return predictions.groupBy(*by).agg(
        *(
            F.count_if(outcome == index).alias(cell)
            for index, cell in enumerate(CONFUSION_CELLS)
        )
    )


def _f_beta(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    weighted_tp = (1 + beta**2) * tp
    return ratio_or_zero(weighted_tp, weighted_tp + beta**2 * fn + fp)


def class_metrics(label: int) -> dict[str, Column]:
    """Compute one class's precision, recall and F1 from confusion counts, or 0 if undefined."""
    class_tp, class_fp, class_fn = map(
        F.col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp")
    )
    return {
        "precision": ratio_or_zero(class_tp, class_tp + class_fp),
        "recall": ratio_or_zero(class_tp, class_tp + class_fn),
        "f1": _f_beta(class_tp, class_fp, class_fn, 1),
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, positive-class metrics and macro averages to confusion counts.

    ``balanced_accuracy`` is the ROC AUC of the hard predictions; it is null if a class is absent.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    neg_metrics = class_metrics(0)
    pos_metrics = class_metrics(1)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tn + tp, tn + fp + fn + tp),
            "precision": pos_metrics["precision"],
            "recall": pos_metrics["recall"],
            "f_half": _f_beta(tp, fp, fn, 0.5),
            "f1": pos_metrics["f1"],
            "f2": _f_beta(tp, fp, fn, 2),
            "balanced_accuracy": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp))
            / 2,
            **{
                f"macro_{name}": (neg_metrics[name] + pos_metrics[name]) / 2
                for name in pos_metrics
            },
        }
    )


def build_metric_report(
    predictions: DataFrame,
    by: Sequence[str] = (),
    prices: CostMatrix = PROVIDER_COST_MATRIX,
) -> DataFrame:
    """Compute confusion counts, derived metrics and ``total_cost`` per group."""
    return with_metrics(confusion_counts(predictions, by)).withColumn(
        "total_cost", prices.total()
    )


def build_scorecard(
    counts: DataFrame, baseline_model: str, **cost_matrices: CostMatrix
) -> DataFrame:
    """Report each model's metrics, plus its cost and saving over the baseline per cost matrix.

    ``counts`` should be a materialized table of confusion counts per ``model_name``.
    """
    costs = {name: cost_matrix.total() for name, cost_matrix in cost_matrices.items()}
    baseline_counts = counts.filter(F.col("model_name") == baseline_model)
    savings = {
        name: baseline_counts.select(cost).scalar() - cost
        for name, cost in costs.items()
    }
    return with_metrics(counts).select(
        *counts.columns,
        *("accuracy", "precision", "recall", "f_half", "f1", "f2", "balanced_accuracy"),
        *(cost.alias(f"{name}_cost") for name, cost in costs.items()),
        *(saving.alias(f"{name}_saving") for name, saving in savings.items()),
    )


def compute_confusion_costs(
    counts: DataFrame, by: Sequence[str], prices: CostMatrix = PROVIDER_COST_MATRIX
) -> DataFrame:
    """Unpivot the confusion matrix to four rows per group, each with its count, shares and cost."""
    neg_support = F.expr("tn + fp")
    pos_support = F.expr("fn + tp")
    cells = (
        {
            "cell": cell.upper(),
            "provider_count": F.col(cell),
            "share_of_all": F.try_divide(cell, neg_support + pos_support),
            "share_of_class": F.try_divide(cell, class_support),
            "cost": F.col(cell) * getattr(prices, cell),
        }
        for cell, class_support in zip(
            CONFUSION_CELLS, (neg_support, neg_support, pos_support, pos_support)
        )
    )
    return counts.select(*by, explode_mappings(*cells))


def build_class_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report precision, recall and F1 per class, with their macro and support-weighted averages."""
    neg_metrics = class_metrics(0)
    pos_metrics = class_metrics(1)
    neg_support = F.expr("tn + fp")
    pos_support = F.expr("fn + tp")
    total_support = neg_support + pos_support
    macro_avg = {
        name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            neg_metrics[name] * neg_support + pos_metrics[name] * pos_support,
            total_support,
        )
        for name in pos_metrics
    }
    return counts.select(
        *by,
        explode_mappings(
            {"row_kind": "negative", **neg_metrics, "support": neg_support},
            {"row_kind": "positive", **pos_metrics, "support": pos_support},
            {"row_kind": "macro", **macro_avg, "support": total_support},
            {"row_kind": "weighted", **weighted_avg, "support": total_support},
        ),
    )


def hard_vote(predictions: DataFrame, key: str = "provider") -> DataFrame:
    """Combine the predictions for each key by majority vote; ties resolve to 0."""
    return (
        predictions.groupBy(key)
        .agg(F.count("*").alias("votes"), F.sum("prediction").alias("positive_votes"))
        .selectExpr("*", "int(2 * positive_votes > votes) AS prediction")
    )


def summarize_resampled_metrics(
    fold_scores: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = MACRO_METRICS,
    draws: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarize each metric's mean and range across folds, and its bootstrap distribution."""

    def group_by_metric(df: DataFrame, *passthrough_columns: str):
        long_df = df.unpivot(
            [*by, "fold", *passthrough_columns], list(metrics), "metric", "value"
        )
        return long_df.groupBy(*by, "metric")

    fold_stats = group_by_metric(fold_scores).agg(
        F.count("*").alias("folds"),
        F.avg("value").alias("fold_mean"),
        F.min("value").alias("fold_min"),
        F.max("value").alias("fold_max"),
    )
    sorted_draws = F.sort_array(F.collect_list(F.struct("draw_no", "fold")))
    bootstrap_samples = bootstrap(fold_scores, by, draws, seed=seed, key="fold")
    bootstrap_stats = group_by_metric(bootstrap_samples, "draw_no").agg(
        F.array_join(sorted_draws["fold"].cast("array<string>"), ",").alias(
            "drawn_folds"
        ),
        F.avg("value").alias("boot_mean"),
        F.stddev_samp("value").alias("boot_std"),
        *(
            F.percentile("value", quartile / 4).alias(f"q{quartile}")
            for quartile in (1, 2, 3)
        ),
    )
    return fold_stats.join(bootstrap_stats, [*by, "metric"])
