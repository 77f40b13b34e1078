"""Random forests and gradient-boosted trees, with support for imbalanced classes."""

from __future__ import annotations

import math
import time
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.concurrency import map_concurrently
from claimrisk.errors import InputError
from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.models.base import (
    BALANCED,
    UNWEIGHTED,
    ClassWeights,
    FitResult,
    Learner,
    Model,
    TrainingSet,
    cached,
    resolve_weights,
)
from claimrisk.models.composite import PreprocessedModel
from claimrisk.models.large_forest import fit_large_forest
from claimrisk.models.mllib import (
    MllibModel,
    class_weight,
    truncate_gbt_model,
    fit_estimator,
)
from claimrisk.models.splits import Binning, Impurity
from claimrisk.models.spread_forest import fit_spread_forest
from claimrisk.operators.sampling import with_bags
from claimrisk.sources.scratch import materialize

# Default training row limit for ``RebalancedForest``. MLlib holds a model in a single process, and
# the size of a deep tree scales with its training data. See ``TrainingSet.at_most``.
MAX_FIT_ROWS = 500_000

# MLlib holds every node on the driver, so it only fits forests that cannot exceed this node count.
_MOST_MLLIB_NODES = 2_000_000
# Row limit for building a whole tree or subtree in a single task, at one byte per value.
_MAX_TASK_ROWS = 1_000_000
_FOREST_BINS = 32


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest that considers sqrt(number of features) candidate features at each split.

    Forests that could exceed driver memory are built tree by tree on executors; see
    ``large_forest`` and ``spread_forest``. Trains on all rows unless ``max_rows`` caps the sample.
    """

    trees: int = 100
    criterion: str = "gini"
    max_depth: int = 30
    class_weights: ClassWeights = UNWEIGHTED
    max_rows: int | None = None
    seed: int = DEFAULT_SEED

    def fit(self, training: TrainingSet) -> Model:
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            impurity=self.criterion,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            # Avoid sending all partially built trees to every task at every level.
            cacheNodeIds=True,
            seed=self.seed,
        )
        weights = resolve_weights(self.class_weights, training.sizes)
        with training.at_most(self.max_rows, self.seed) as sample:
            if (
                2 * self.trees * min(2**self.max_depth, sample.count)
                > _MOST_MLLIB_NODES
            ):
                return self._fit_in_tasks(
                    sample, Impurity(self.criterion, sample.scaled(weights))
                )
            weight = class_weight(sample.scaled(weights))
            return MllibModel([fit_estimator(estimator, sample.rows, weight)])

    def _fit_in_tasks(self, training: TrainingSet, impurity: Impurity) -> Model:
        binning = Binning.fit(training.for_quantiles(self.seed), _FOREST_BINS)
        fit_args = training, binning, impurity, self.trees, self.max_depth, self.seed
        if training.count > _MAX_TASK_ROWS:
            return fit_spread_forest(*fit_args, _MAX_TASK_ROWS)
        return fit_large_forest(*fit_args)


@dataclass(frozen=True)
class RebalancedForest(Learner):
    """A random forest that balances the classes within each tree's bootstrap sample.

    With ``undersample``, each class is sampled to the size of the minority class (Chen, Liaw and
    Breiman 2004). Otherwise a standard bootstrap sample is used, with equal total weight per class.
    """

    undersample: bool
    trees: int = 30
    criterion: str = "gini"
    max_depth: int = 30
    max_rows: int | None = MAX_FIT_ROWS
    seed: int = DEFAULT_SEED

    def fit(self, training: TrainingSet) -> Model:
        with training.at_most(self.max_rows, self.seed) as sample:
            return self._fit_bags(sample)

    def _fit_bags(self, training: TrainingSet) -> Model:
        strata_cols = ["label"] if self.undersample else []
        num_draws = min(training.sizes.values()) if self.undersample else training.count
        if not num_draws:
            raise InputError("undersampling needs training rows of both labels")
        keys = training.rows.select("provider", "label")
        bagged = materialize(
            with_bags(keys, strata_cols, num_draws, self.trees, self.seed), "bags"
        )

        counts = [{0: 0, 1: 0} for _ in range(self.trees)]
        exploded = bagged.selectExpr("label", "explode(bags) AS bag")
        for bag, label, count in exploded.groupBy("bag", "label").count().collect():
            counts[bag][label] = count

        with cached(
            training.laid_out(training.rows.join(bagged, keys.columns))
        ) as rows:
            trees = map_concurrently(
                training.spark,
                lambda bag: self._grow(rows, bag, counts[bag]),
                range(self.trees),
            )
        return MllibModel(trees)

    def _grow(
        self, rows: DataFrame, bag: int, class_counts: dict[int, int]
    ) -> Transformer:
        """Fit one tree on a bootstrap sample, weighting rows by class weight and sample count."""
        tree = RandomForestClassifier(
            numTrees=1,
            bootstrap=False,
            impurity=self.criterion,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            seed=self.seed + bag,
        )
        sample_count = F.expr(f"size(bags) - size(array_remove(bags, {bag}))")
        weight = sample_count * class_weight(resolve_weights(BALANCED, class_counts))
        return fit_estimator(tree, rows.filter(f"array_contains(bags, {bag})"), weight)


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees with log loss, subsampling a ``row_share`` fraction of rows per tree.

    Positive rows have weight ``positive_weight`` and negative rows have weight 1. Each leaf needs a
    total weight of at least ``min_leaf_weight``. Split candidates are ``bins`` quantiles per class,
    so a value shared by a few positive providers can be a split point regardless of class
    imbalance. Depth bounds the model size, so training uses all rows unless ``max_rows`` caps the
    sample.
    """

    trees: int = 50
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    positive_weight: float = 1.0
    min_leaf_weight: float = 0.0
    max_rows: int | None = None
    seed: int = DEFAULT_SEED
    bins: int = 32

    @classmethod
    def fit_many(
        cls, learners: Sequence[Boosting], training: TrainingSet
    ) -> list[FitResult]:
        """Fit all learners, reusing the largest model for those that differ only in tree count."""
        by_tree_count = sorted(learners, key=lambda learner: learner.trees)
        largest = {replace(learner, trees=0): learner for learner in by_tree_count}
        by_sample, results = defaultdict(dict), {}
        for params, learner in largest.items():
            by_sample[learner.max_rows, learner.seed, learner.bins][params] = learner
        for group in by_sample.values():
            results |= zip(
                group, cls._fit_on_one_sample(list(group.values()), training)
            )

        def get_truncated_result(learner: Boosting) -> FitResult:
            params = replace(learner, trees=0)
            full_model, seconds = results[params]
            model = MllibModel(
                [truncate_gbt_model(full_model.model.members[0], learner.trees)]
            )
            tree_fraction = learner.trees / largest[params].trees
            return FitResult(replace(full_model, model=model), tree_fraction * seconds)

        return [get_truncated_result(learner) for learner in learners]

    @staticmethod
    def _fit_on_one_sample(
        learners: Sequence[Boosting], training: TrainingSet
    ) -> list[FitResult]:
        """Fit all learners on one shared binned sample. Each fit time includes the setup time."""
        first = learners[0]
        setup_start = time.perf_counter()
        with training.at_most(first.max_rows, first.seed) as sample:
            binning = Binning.fit(sample.for_quantiles(first.seed), first.bins)
            setup_seconds = time.perf_counter() - setup_start
            with cached(binning.apply(sample.rows)) as binned:

                def fit_timed(learner: Boosting) -> FitResult:
                    fit_start = time.perf_counter()
                    model = learner._fit_binned(
                        training, replace(sample, rows=binned), binning
                    )
                    return FitResult(
                        model, setup_seconds + time.perf_counter() - fit_start
                    )

                return map_concurrently(training.spark, fit_timed, learners)

    def fit(self, training: TrainingSet) -> PreprocessedModel:
        return self._fit_on_one_sample([self], training)[0].model

    def _fit_binned(
        self, training: TrainingSet, sample: TrainingSet, binning: Binning
    ) -> PreprocessedModel:
        weights = resolve_weights((1.0, self.positive_weight), training.sizes)
        min_weight_fraction = self.min_leaf_weight / training.total_weight(weights)
        can_split = min_weight_fraction < 0.5
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth if can_split else 0,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            minWeightFractionPerNode=min_weight_fraction if can_split else 0.0,
            seed=self.seed,
        )
        # MLlib samples maxBins**2 rows to find splits, so set it high enough to cover every row.
        estimator.setMaxBins(max(math.isqrt(sample.count), *map(len, binning.cuts)) + 1)
        model = fit_estimator(
            estimator, sample.rows, class_weight(sample.scaled(weights))
        )
        return PreprocessedModel(binning, MllibModel([model]))
