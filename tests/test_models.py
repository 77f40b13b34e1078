"""Tests for the learners, using small synthetic feature vectors with a known signal."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from claimrisk.models import base, logistic
from claimrisk.models.base import Learner, fit_all, training_set
from claimrisk.models.composite import (
    SignedLogTransform,
)
from claimrisk.models.logistic import LinearModel, Logistic
from claimrisk.models.mllib import class_weight, fit_estimator
from claimrisk.models.trees import Boosting, Forest, RebalancedForest
from tests.support import get_executed_plan, roc_area

FEATURE_NAMES = ("signal", "echo", "skewed", "noise", "constant")


def _table(spark, vectors, labels):
    ids = [f"P{i:04}" for i in range(len(labels))]
    columns = {
        "provider": ids,
        "label": np.asarray(labels, "int32"),
        "features": vectors.tolist(),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def _make_synthetic_sample(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate vectors and labels with about one positive in six, driven by the first feature."""
    rng = np.random.default_rng(seed)
    signal, jitter, skewed, noise = rng.normal(size=(4, count))
    constant = np.full(count, 0.1)
    vectors = np.column_stack(
        [signal, signal + jitter, np.exp(2 * skewed), noise, constant]
    )
    return vectors, (signal + 0.4 * rng.normal(size=count) > 1).astype(int)


@pytest.fixture(scope="module")
def train(spark):
    return _table(spark, *_make_synthetic_sample(400, 1))


@pytest.fixture(scope="module")
def held_out(spark):
    return _table(spark, *_make_synthetic_sample(300, 2))


def _assert_optimal(learner: Logistic, model: LinearModel, vectors, labels) -> None:
    """Assert first-order optimality: the loss gradient cancels the penalty's (sub)gradient."""
    coefficients = np.array(model.coefficients)
    class_sizes = dict(enumerate(np.bincount(labels)))
    weights = np.array(base.resolve_weights(learner.class_weights, class_sizes))
    probabilities = np.exp(
        -np.logaddexp(0, -(vectors @ coefficients + model.intercept))
    )
    residuals = learner.c * weights[labels] * (labels - probabilities)
    neg_gradient = residuals @ vectors
    if learner.penalty == "ridge":
        np.testing.assert_allclose(neg_gradient, coefficients, atol=1e-3)
    else:
        nonzero = coefficients != 0
        np.testing.assert_allclose(
            neg_gradient[nonzero], np.sign(coefficients[nonzero]), atol=1e-3
        )
        assert (np.abs(neg_gradient[~nonzero]) <= 1 + 1e-3).all()
    assert (
        abs(residuals.sum()) < 1e-3 if learner.has_intercept else model.intercept == 0
    )


def test_multi_partition_logistic_regression_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(base, "_MOST_ROWS_PER_TASK", 60)
    monkeypatch.setattr(logistic, "_MERGE_TASKS", 2)
    vectors, labels = _make_synthetic_sample(300, 4)
    with training_set(_table(spark, vectors[:, [0, 1, 3]], labels)) as training:
        assert training.rows.rdd.getNumPartitions() == 5
        model = Logistic(c=0.5, class_weights=(1, 10)).fit(training)
        reg_param = 1 / (0.5 * training.total_weight((1, 10)))
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-10
        )
        expected = fit_estimator(estimator, training.rows, class_weight((1.0, 10.0)))
    actual = [*model.coefficients, model.intercept]
    np.testing.assert_allclose(
        actual, [*expected.coefficients, expected.intercept], atol=1e-4
    )


@pytest.mark.parametrize("undersample", [True, False])
def test_rebalanced_trees_weight_classes_equally(train, undersample):
    root_only_forest = RebalancedForest(undersample, trees=3, max_depth=0).train(train)
    assert root_only_forest.score(train).first().score == pytest.approx(0.5)


def test_downsampling_preserves_minority_class_and_total_weight(train):
    with training_set(train) as training, training.at_most(200, seed=1) as sample:
        assert sample.count == 200 and sample.sizes[1] == training.sizes[1]
        assert sample.total_weight(sample.scaled((1, 10))) == pytest.approx(
            training.total_weight((1, 10))
        )


def test_rare_positives_are_detected_unless_below_min_leaf_weight(spark):
    # Each of the two features is common, and only the 20 positive rows have both.
    train_df = spark.range(300_000).selectExpr(
        "string(id) AS provider",
        "int(id < 20) AS label",
        "array(double(id < 20 OR id % 3 = 0), double(id < 20 OR id % 3 = 1)) AS features",
    )
    learners = [Boosting(1, 2, min_leaf_weight=weight) for weight in (1, 25)]
    with training_set(train_df) as training:
        fits = fit_all([*learners, Forest(3, max_depth=2)], training)
    true_positives = [
        fit.model.score(train_df.filter("label = 1")).filter("prediction = 1")
        for fit in fits
    ]
    assert [df.count() for df in true_positives] == [20, 0, 20]


def test_min_leaf_weight_limits_tree_size(train):
    for leaf_weight, expected_nodes in ((150, 3), (250, 1)):
        boosted = Boosting(trees=1, max_depth=5, min_leaf_weight=leaf_weight).train(
            train
        )
        assert boosted.model.members[0].totalNumNodes == expected_nodes


@dataclass(frozen=True)
class _RecordingLearner(Learner):
    """Records each fit's training providers and returns a model whose score identifies the fit."""

    seen: dict = field(default_factory=dict)

    def fit(self, training):
        providers = frozenset(row.provider for row in training.rows.collect())
        intercept = hash(providers) % 10**6 / 10**6
        self.seen[round(1 / (1 + np.exp(-intercept)), 9)] = providers
        return LinearModel([0.0] * training.width, intercept)


@pytest.mark.parametrize("positions", [[], [1], [0, 2, 4]])
def test_signed_log_transforms_selected_features_without_lambda(train, positions):
    expected, _ = _make_synthetic_sample(400, 1)
    skewed = expected[:, positions]
    expected[:, positions] = np.sign(skewed) * np.log1p(np.abs(skewed))
    transformed_df = (
        SignedLogTransform(positions).apply(train.repartition(2)).orderBy("provider")
    )
    assert "lambda" not in get_executed_plan(transformed_df)
    np.testing.assert_allclose(
        [row.features for row in transformed_df.collect()], expected, 1e-14
    )
