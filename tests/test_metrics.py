"""Tests for metrics, costs and curves, using confusion matrices with known results."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from claimrisk.operators import curves, metrics
from claimrisk.plans import evaluation
from claimrisk.sources.warehouse import Warehouse
from tests.support import as_dict, settings

# Maps confusion counts (tn, fp, fn, tp) to accuracy, precision, recall, F1, F0.5, F2, balanced
# accuracy and the total cost under the provider and claim cost matrices.
EXPECTED_METRICS = {
    (1455, 19, 85, 64): (
        0.9359,
        0.7711,
        0.4295,
        0.5517,
        0.6653,
        0.4713,
        0.7083,
        14269000,
        1979800,
    ),
    (1443, 14, 98, 68): (
        0.9310,
        0.8293,
        0.4096,
        0.5484,
        0.6883,
        0.4558,
        0.7000,
        19070000,
        1514000,
    ),
    (1450, 21, 83, 69): (
        0.9359,
        0.7667,
        0.4539,
        0.5702,
        0.6738,
        0.4943,
        0.7198,
        10346000,
        2153200,
    ),
    (1465, 6, 108, 44): (
        0.9298,
        0.8800,
        0.2895,
        0.4356,
        0.6250,
        0.3343,
        0.6427,
        38296000,
        843200,
    ),
    (5, 0, 0, 0): (1, 0, 0, 0, 0, 0, None, 0, 0),
}


@pytest.mark.parametrize("counts", EXPECTED_METRICS)
def test_metrics_and_costs(spark, counts):
    outcomes = [
        divmod(cell, 2) for cell, count in enumerate(counts) for _ in range(count)
    ]
    predictions = spark.createDataFrame(outcomes, "label int, prediction int")
    report = metrics.build_metric_report(predictions).select(
        *metrics.CONFUSION_CELLS,
        *("accuracy", "precision", "recall", "f1", "f_half", "f2", "balanced_accuracy"),
        "total_cost",
        metrics.CLAIM_COST_MATRIX.total(),
    )
    assert tuple(report.first()) == pytest.approx(
        counts + EXPECTED_METRICS[counts], abs=1e-4
    )
    assert (
        predictions.agg(F.sum(metrics.PROVIDER_COST_MATRIX.of_outcome())).first()[0]
        == EXPECTED_METRICS[counts][7]
    )


def test_roc_auc_matches_mllib_and_is_scale_invariant(spark):
    scored = spark.range(5000).selectExpr(
        "int(id % 4 = 0) AS label",
        "pmod(hash(id), 700) / 1000 + 0.2D * int(id % 4 = 0) AS score",
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for score_expr, auc in (
            ("score", expected),
            ("score * 4", expected),
            ("0.3D", 0.5),
        ):
            areas = curves.compute_curve_areas(
                scored.withColumn("score", F.expr(score_expr))
            )
            assert areas.first().roc_area == pytest.approx(auc)


def test_scorecard_accepts_custom_cost_matrix_and_baseline(spark, small_tables):
    cost_matrix = metrics.CostMatrix(tn=0, fp=1, fn=0, tp=0)
    scorecard = evaluation.model_scorecard(
        spark, small_tables, "screen_a", provider_prices=cost_matrix
    )
    false_positives = as_dict(scorecard, "model_name", "fp")
    savings = {
        name: false_positives["screen_a"] - count
        for name, count in false_positives.items()
    }
    assert as_dict(scorecard, "model_name", "provider_saving") == savings
    no_baseline_scorecard = evaluation.model_scorecard(spark, small_tables, "absent")
    assert set(
        as_dict(no_baseline_scorecard, "model_name", "claim_saving").values()
    ) == {None}


def _macro_average(fold, metric: str) -> float:
    scores = []
    for label in (0, 1):
        actual = fold.label == label
        predicted = (fold.score > 0.5) == label
        denominators = {"precision": predicted.sum(), "recall": actual.sum()}
        denominators["f1"] = (predicted.sum() + actual.sum()) / 2
        scores.append(
            (actual & predicted).sum()
            / (denominators[metric.removeprefix("macro_")] or 1)
        )
    return np.mean(scores)


def test_bootstrap_summary_matches_reported_folds(spark, awkward_tables):
    warehouse = Warehouse(spark, awkward_tables)
    scores = (
        warehouse.read("screening_scores")
        .join(warehouse.labelled, "provider")
        .toPandas()
    )
    scores_by_model = scores.dropna().drop_duplicates().groupby("model_name")
    summary = evaluation.bootstrap_metric_summary(spark, awkward_tables).collect()
    assert len(summary) == 3 * len(scores_by_model)
    assert len({(row.model_name, row.drawn_folds) for row in summary}) == len(
        scores_by_model
    )
    for row in summary:
        folds = scores_by_model.get_group(row.model_name).groupby("fold")
        fold_metrics = {
            int(fold_id): _macro_average(fold, row.metric) for fold_id, fold in folds
        }
        sampled_folds = [int(fold_id) for fold_id in row.drawn_folds.split(",")]
        assert len(sampled_folds) == 30 and set(sampled_folds) == set(fold_metrics)
        observed = list(fold_metrics.values())
        resampled = [fold_metrics[fold_id] for fold_id in sampled_folds]
        assert row.folds == len(fold_metrics)
        assert row[3:6] == pytest.approx(
            (np.mean(observed), min(observed), max(observed))
        )
        assert row[7:] == pytest.approx((np.mean(resampled), np.std(resampled, ddof=1)))
