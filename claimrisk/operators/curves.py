"""Exact ROC and precision-recall curves over every distinct score, without binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.operators.metrics import CostMatrix
from claimrisk.operators.profiling import explode_mappings
from claimrisk.operators.ranking import with_running_totals


def compute_threshold_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count true and false positives for ``score >= threshold`` at each distinct score.

    ``point_no`` is ordered by descending score, and point 0 has no predicted positives. ``tp`` and
    ``fp`` are cumulative, ``new_tp`` and ``new_fp`` are the increments at that threshold, and
    ``positives`` and ``negatives`` are the group's class sizes.
    """
    per_score = scored.groupBy(*by, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("new_tp"),
        F.count_if(F.col("label") == 0).alias("new_fp"),
    )
    increments = {"point_no": F.lit(1), "tp": F.col("new_tp"), "fp": F.col("new_fp")}
    points = with_running_totals(per_score, by, [F.desc("threshold")], increments)
    # Duplicate the first point of each group to create the origin (point 0).
    return points.selectExpr(
        "*", "explode(if(point_no = 1, array(true, false), array(false))) AS origin"
    ).selectExpr(
        *by,
        "if(origin, NULL, threshold) AS threshold",
        *(
            f"if(origin, 0, {name}) AS {name}"
            for name in (*increments, "new_tp", "new_fp")
        ),
        "tp_total AS positives",
        "fp_total AS negatives",
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute TPR and FPR at every threshold; a rate is null if its class is absent."""
    return compute_threshold_counts(scored, by).selectExpr(
        *by,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, positives) AS tpr",
        "try_divide(fp, negatives) AS fpr",
    )


def precision_recall_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every threshold, starting from precision 1 at recall 0."""
    return compute_threshold_counts(scored, by).selectExpr(
        *by,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "if(point_no = 0, 1, try_divide(tp, tp + fp)) AS precision",
        "if(point_no = 0, 0, try_divide(tp, positives)) AS recall",
    )


def compute_curve_areas(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC and PR AUC by the trapezoidal rule, along with class sizes and prevalence."""
    return compute_areas_from_counts(compute_threshold_counts(scored, by), by)


def compute_areas_from_counts(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the ``compute_curve_areas`` metrics from ``compute_threshold_counts`` output."""
    precision = "try_divide(tp, tp + fp)"
    prev_precision = "coalesce(try_divide(tp - new_tp, tp + fp - new_tp - new_fp), 1)"
    return (
        points.groupBy(*by, "positives", "negatives")
        .agg(
            F.expr("sum(new_fp * (tp - new_tp / 2)) AS ordered_pairs"),
            F.expr(
                f"sum(new_tp * ({precision} + {prev_precision}) / 2) AS precision_sum"
            ),
        )
        .selectExpr(
            *by,
            "positives",
            "negatives",
            "positives / (positives + negatives) AS prevalence",
            "try_divide(ordered_pairs, double(positives) * negatives) AS roc_area",
            "try_divide(precision_sum, positives) AS pr_area",
        )
    )


def find_min_cost_thresholds(
    scored: DataFrame, by: Sequence[str], cost_matrices: Sequence[CostMatrix]
) -> DataFrame:
    """Find the lowest-cost threshold per cost matrix; ties go to the fewest predicted positives."""
    counts = compute_threshold_counts(scored, by).selectExpr(
        "*", "positives - tp AS fn", "negatives - fp AS tn"
    )
    costs = (
        {
            "price_list": index,
            "miss_price": F.lit(matrix.fn).cast("bigint"),
            "cost": matrix.total(),
        }
        for index, matrix in enumerate(cost_matrices)
    )
    candidate = F.struct("threshold", "tp", "fp", "fn", "cost")
    return (
        counts.select("*", explode_mappings(*costs))
        .groupBy(*by, "price_list", "miss_price")
        .agg(F.min_by(candidate, F.struct("cost", "point_no")).alias("cheapest"))
        .select(*by, "miss_price", "cheapest.*")
    )
