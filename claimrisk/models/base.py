"""Shared classifier components: training sets, class weights and the fit and score interfaces."""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimrisk.concurrency import map_concurrently
from claimrisk.errors import InputError
from claimrisk.functions.draws import random_fraction
from claimrisk.operators.sampling import stratified_sample
from claimrisk.sources.scratch import enable_checkpoints, materialize

BALANCED = "balanced"
UNWEIGHTED = (1.0, 1.0)

# The weights of labels 0 and 1, or ``BALANCED`` for rows / (2 x class size).
ClassWeights = tuple[float, float] | Literal["balanced"]

# Fitting makes many short passes, so partitions should be neither too small nor too large.
_FEWEST_ROWS_PER_TASK = 2_500
_MOST_ROWS_PER_TASK = 250_000
_SMALL_TASK_COUNT = 8
# A single task sorts each feature's values to find the quantiles used as tree split candidates.
_QUANTILE_ROWS = 1_000_000
_STATS_EXPRS = (
    "count_if(label = 0) AS negatives",
    "count_if(label = 1) AS positives",
    "max(size(features)) AS width",
)


def resolve_weights(
    weights: ClassWeights, class_sizes: Mapping[int, int]
) -> tuple[float, float]:
    """Return the weights of labels 0 and 1 for the given class sizes."""
    if weights == BALANCED:
        half_total = sum(class_sizes.values()) / 2
        return half_total / max(class_sizes[0], 1), half_total / max(class_sizes[1], 1)
    if len(weights) != 2 or min(weights) <= 0:
        raise InputError(f"class weights must be two positive numbers or {BALANCED!r}")
    return float(weights[0]), float(weights[1])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``provider``, ``label`` and ``features``, with their class sizes and vector width.

    For a sample, ``stands_for`` holds the sampling weights of labels 0 and 1: the number of
    providers that each row represents.
    """

    rows: DataFrame
    sizes: Mapping[int, int]
    width: int
    stands_for: tuple[float, float] = (1.0, 1.0)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def count(self) -> int:
        return sum(self.sizes.values())

    @property
    def tasks(self) -> int:
        """The number of partitions, derived only from the row count to keep fits reproducible."""
        min_partitions = min(
            _SMALL_TASK_COUNT, math.ceil(self.count / _FEWEST_ROWS_PER_TASK)
        )
        return max(min_partitions, math.ceil(self.count / _MOST_ROWS_PER_TASK))

    def total_weight(self, weights: tuple[float, float]) -> float:
        return weights[0] * self.sizes[0] + weights[1] * self.sizes[1]

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort rows deterministically, as MLlib's seeded sampling depends on it."""
        return rows.repartition(self.tasks, "provider").sortWithinPartitions("provider")

    def scaled(self, weights: tuple[float, float]) -> tuple[float, float]:
        """Scale class weights so each label has the same total weight as before sampling."""
        return weights[0] * self.stands_for[0], weights[1] * self.stands_for[1]

    def _sample_sizes(self, max_rows: int) -> dict[int, int]:
        return {
            label: min(size, max(max_rows // 2, max_rows - self.sizes[1 - label]))
            for label, size in self.sizes.items()
        }

    def for_quantiles(self, seed: int) -> DataFrame:
        """Return all rows, or a seeded sample of about a million, for per-label quantiles."""
        if self.count <= _QUANTILE_ROWS:
            return self.rows
        sample_sizes = self._sample_sizes(_QUANTILE_ROWS)
        fractions = F.lit(
            [sample_sizes[label] / max(self.sizes[label], 1) for label in (0, 1)]
        )
        random_value = random_fraction(seed, "quantiles", "provider")
        return self.rows.filter(random_value < fractions[F.col("label")])

    @contextmanager
    def at_most(self, max_rows: int | None, seed: int) -> Iterator[TrainingSet]:
        """Yield this set, or a seeded stratified sample if it exceeds ``max_rows``.

        Up to half of the ``max_rows`` sampled rows come from the minority class.
        """
        if max_rows is not None and max_rows < 2:
            raise InputError(f"a fit needs room for at least two rows, not {max_rows}")
        if max_rows is None or self.count <= max_rows:
            yield self
            return
        sample_sizes = self._sample_sizes(max_rows)
        sampling_weights = tuple(
            max(self.sizes[label], 1) / max(sample_sizes[label], 1) for label in (0, 1)
        )
        sampled_df = materialize(
            stratified_sample(self.rows, sample_sizes, seed), "sample"
        )
        with training_set(sampled_df) as sample:
            yield replace(sample, stands_for=sampling_weights)


def _select_labelled(rows: DataFrame) -> DataFrame:
    return rows.select("provider", "label", "features").filter("label IN (0, 1)")


def _training_set_from_stats(rows: DataFrame, parts: Sequence[Row]) -> TrainingSet:
    """Build a training set from the labelled rows and the ``_STATS_EXPRS`` results in ``parts``."""
    class_sizes = {
        0: sum(stats.negatives for stats in parts),
        1: sum(stats.positives for stats in parts),
    }
    if not any(class_sizes.values()):
        raise InputError("there are no labelled providers to train on")
    return TrainingSet(
        _select_labelled(rows), class_sizes, max(stats.width for stats in parts)
    )


def build_training_set(rows: DataFrame) -> TrainingSet:
    """Build a training set from the labelled rows without repartitioning or caching them."""
    return _training_set_from_stats(rows, rows.selectExpr(*_STATS_EXPRS).collect())


@contextmanager
def training_set(rows: DataFrame) -> Iterator[TrainingSet]:
    """Repartition, sort and cache the labelled rows for reuse across fits within the context."""
    enable_checkpoints(rows.sparkSession)
    training = build_training_set(rows)
    with cached(training.laid_out(training.rows)) as cached_df:
        yield replace(training, rows=cached_df)


class Fold(NamedTuple):
    """The ``held_out`` rows of one fold, and the ``training`` set built from all other folds."""

    number: int
    training: TrainingSet
    held_out: DataFrame


@contextmanager
def fold_sets(rows: DataFrame, folds: int) -> Iterator[list[Fold]]:
    """Yield a cross-validation split per ``fold``, partitioned and sorted as in ``training_set``.

    Filtering preserves row order, so splits with the same partition count share a single shuffled
    and cached DataFrame.
    """
    enable_checkpoints(rows.sparkSession)
    fold_stats = rows.groupBy("fold").agg(*map(F.expr, _STATS_EXPRS)).collect()
    with ExitStack() as stack:
        layouts, splits = {}, []
        for fold in range(folds):
            uncached = _training_set_from_stats(
                rows, [stats for stats in fold_stats if stats.fold != fold]
            )
            if uncached.tasks not in layouts:
                layouts[uncached.tasks] = stack.enter_context(
                    cached(uncached.laid_out(rows))
                )
            cached_df = layouts[uncached.tasks]
            training = replace(
                uncached, rows=_select_labelled(cached_df.filter(f"fold != {fold}"))
            )
            splits.append(Fold(fold, training, cached_df.filter(f"fold = {fold}")))
        yield splits


class Model(ABC):
    """A fitted classifier."""

    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` and a 0/1 ``prediction`` to rows with ``provider`` and ``features``."""

    def importances(self) -> Sequence[float]:
        """Return the feature importances, in feature vector order."""
        raise InputError(f"{type(self).__name__} has no feature importances")


class FitResult(NamedTuple):
    model: Model
    seconds: float


class Learner(ABC):
    """An estimator that holds a classifier's hyperparameters and fits models."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model:
        """Fit a model using only the given training set."""

    @classmethod
    def fit_many(
        cls, learners: Sequence[Learner], training: TrainingSet
    ) -> list[FitResult]:
        """Fit several learners of this type. Subclasses can override this to share data passes."""

        def fit_with_timing(learner: Learner) -> FitResult:
            start_time = time.perf_counter()
            return FitResult(learner.fit(training), time.perf_counter() - start_time)

        return map_concurrently(training.spark, fit_with_timing, learners)

    def primed(self, get_full_set: Callable[[], TrainingSet]) -> Learner:
        """Return an equivalent learner optimized for repeated fits on subsets of the full set."""
        return self

    def train(self, rows: DataFrame) -> Model:
        """Fit on a DataFrame with ``provider``, ``label`` and ``features`` columns."""
        with training_set(rows) as training:
            return self.fit(training)


def fit_all(learners: Sequence[Learner], training: TrainingSet) -> list[FitResult]:
    """Fit learners of any type concurrently and return the results in input order."""
    indices_by_type = defaultdict(list)
    for idx, learner in enumerate(learners):
        indices_by_type[type(learner)].append(idx)

    def fit_group(learner_cls: type[Learner]) -> list[tuple[int, FitResult]]:
        results = learner_cls.fit_many(
            [learners[idx] for idx in indices_by_type[learner_cls]], training
        )
        return list(zip(indices_by_type[learner_cls], results))

    batches = map_concurrently(training.spark, fit_group, indices_by_type)
    results_by_idx = dict(pair for batch in batches for pair in batch)
    return [results_by_idx[idx] for idx in range(len(learners))]
