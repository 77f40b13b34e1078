"""Classifier configurations used by the jobs."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    NaiveBayes,
)

from claimrisk.errors import InputError
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.models.base import BALANCED, Learner
from claimrisk.models.composite import (
    Deskewed,
    NearestNeighbours,
    Oversampled,
    Standardized,
    Voting,
)
from claimrisk.models.exact_forest import REMEDIES, ExactForest
from claimrisk.models.logistic import Logistic
from claimrisk.models.mllib import MAX_ITERATIONS, AnyEstimator
from claimrisk.models.newton_boosting import NewtonBoosting
from claimrisk.models.svm import KernelSvm
from claimrisk.models.trees import Boosting, Forest, RebalancedForest

# The production model, tuned for precision because false positives are expensive.
FINAL_FOREST = Forest(
    trees=100, criterion="entropy", max_depth=29, class_weights=BALANCED
)

SUBSAMPLE_WEIGHTED_FOREST = RebalancedForest(undersample=False, trees=30, max_depth=1)
BALANCED_FOREST = RebalancedForest(undersample=True, trees=16, max_depth=6)

TUNED_BOOSTING = Boosting(trees=50, max_depth=3, learning_rate=0.1, row_share=0.7)
# About one provider in ten is flagged, hence the weight of 9.
WEIGHTED_BOOSTING = Boosting(
    trees=20, max_depth=3, learning_rate=0.2, positive_weight=9.0, min_leaf_weight=1.0
)

RIDGE = Standardized(Logistic("ridge"))
LASSO = Standardized(Logistic("lasso"))
RIDGE_VARIANTS = {
    "plain": RIDGE,
    "balanced": Standardized(Logistic(class_weights=BALANCED)),
    "recall_tuned": Standardized(Logistic(class_weights=(1, 10), has_intercept=False)),
}
LASSO_VARIANTS = {
    "plain": LASSO,
    "recall_tuned": Standardized(
        Logistic("lasso", c=0.25, class_weights=(1, 10), has_intercept=False)
    ),
}

WEIGHTED_SVM = Standardized(KernelSvm(class_weights=BALANCED, calibrated=True))

ENSEMBLE = Standardized(
    Voting(
        {
            "logistic": Logistic("lasso"),
            "forest": Forest(trees=100, max_depth=30, class_weights=BALANCED),
            "boosting": Boosting(
                trees=100, max_depth=9, learning_rate=0.01, row_share=0.5
            ),
        }
    )
)

# ``ENSEMBLE`` members for runs with many folds: each tree trains in a task, not a job per level.
VOTERS = {
    "logistic": LASSO,
    "forest": ExactForest(trees=100, max_depth=30, remedy=BALANCED),
    "boosting": NewtonBoosting(
        trees=100, max_depth=9, learning_rate=0.01, row_share=0.5
    ),
}

# Fitted without class weights, on standardized data already balanced by oversampling.
AFTER_OVERSAMPLING = {
    "logistic": Logistic(),
    "forest": Forest(trees=20, criterion="entropy", max_depth=28),
    "svm": KernelSvm(),
}

_FAMILIES = {
    "logistic": Logistic(),
    "forest": Forest(trees=30, max_depth=8),
    "svm": KernelSvm(),
    "boosting": Boosting(trees=20, max_depth=3, learning_rate=0.2),
    "weighted_boosting": WEIGHTED_BOOSTING,
    "nearest_neighbours": NearestNeighbours(5),
}
FAMILIES = {name: Standardized(learner) for name, learner in _FAMILIES.items()}


def build_rebalanced_forest(strategy: str | tuple[float, float], **params) -> Learner:
    """Build a forest with a class imbalance strategy from ``REMEDIES`` or two class weights."""
    match strategy:
        case "none":
            return Forest(**params)
        case "tenfold":
            return Forest(class_weights=(1, 10), **params)
        case "balanced" | (_, _):
            return Forest(class_weights=strategy, **params)
        case "balanced_subsample" | "undersample":
            return RebalancedForest(undersample=strategy == "undersample", **params)
        case "oversample":
            return Standardized(Oversampled(Forest(**params)))
    raise InputError(
        f"unknown remedy {strategy!r}; choose from {REMEDIES} or give two weights"
    )


def build_automl_catalogue() -> dict[str, Learner]:
    """Return every available classifier type, each with the same automatic preprocessing."""
    learners = {
        **_FAMILIES,
        "lasso_logistic": Logistic("lasso"),
        "weighted_logistic": Logistic(class_weights=BALANCED),
        "weighted_forest": Forest(trees=30, max_depth=8, class_weights=BALANCED),
        "decision_tree": AnyEstimator(
            lambda _: DecisionTreeClassifier(seed=DEFAULT_SEED)
        ),
        "naive_bayes": AnyEstimator(lambda _: NaiveBayes(modelType="gaussian")),
        "neural_network": AnyEstimator(
            lambda num_features: MultilayerPerceptronClassifier(
                layers=[num_features, 8, 2],
                tol=0.01,
                maxIter=MAX_ITERATIONS,
                seed=DEFAULT_SEED,
            )
        ),
    }
    return {name: Deskewed(Standardized(learner)) for name, learner in learners.items()}
