"""Composite learners and the k-nearest-neighbours classifier.

Preprocessing steps are also learners. They are fitted on the training rows only, which prevents
data leakage from held-out rows, including during cross-validation.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.draws import DEFAULT_SEED
from claimrisk.models.base import (
    FitResult,
    Learner,
    Model,
    TrainingSet,
    cached,
    fit_all,
    training_set,
)
from claimrisk.models.splits import Binning
from claimrisk.operators.neighbours import knn_self_join, predict_by_neighbour_vote
from claimrisk.operators.oversampling import (
    build_balanced_table,
    generate_smote_samples,
)
from claimrisk.operators.scaling import Scaler
from claimrisk.sources.scratch import materialize

# With two or more folds, this leaves nearly every row enough candidates outside its own fold.
_HINTS_PER_NEIGHBOUR = 4


@dataclass(frozen=True)
class FeatureSelector:
    """Selects the features at the given vector positions."""

    positions: Sequence[int]

    def apply(self, rows: DataFrame) -> DataFrame:
        feature_exprs = ", ".join(
            f"features[{position}]" for position in self.positions
        )
        return rows.withColumn("features", F.expr(f"array({feature_exprs})"))


@dataclass(frozen=True)
class SignedLogTransform:
    """Applies a signed ``log1p`` transform to the features at the given vector positions."""

    positions: Sequence[int]

    def apply(self, rows: DataFrame) -> DataFrame:
        def build_expr(position: int) -> str:
            value = f"features[{position}]"
            return (
                f"signum({value}) * log1p(abs({value}))"
                if position in self.positions
                else value
            )

        # Build one expression per position, since a SQL lambda would be interpreted per value.
        head_size = max(self.positions, default=-1) + 1
        head = f"CAST(array({', '.join(map(build_expr, range(head_size)))}) AS array<double>)"
        tail = f"slice(features, {head_size + 1}, size(features))"
        return rows.withColumn("features", F.expr(f"concat({head}, {tail})"))


@dataclass(frozen=True)
class PreprocessedModel(Model):
    """Applies a fitted preprocessing ``step`` to the features before scoring with ``model``."""

    step: Scaler | FeatureSelector | SignedLogTransform | Binning
    model: Model

    def score(self, rows: DataFrame) -> DataFrame:
        # Steps can be nested, so each backs up its input features under a unique column name.
        backup_col = f"_features_{len(rows.columns)}"
        scored = self.model.score(
            self.step.apply(rows.withColumn(backup_col, F.col("features")))
        )
        return scored.withColumn("features", F.col(backup_col)).drop(backup_col)

    def importances(self) -> Sequence[float]:
        return self.model.importances()


@dataclass(frozen=True)
class _PreprocessedLearner(Learner):
    """Fits a preprocessing step, then ``learner``. Learners fitted together share the step."""

    learner: Learner

    @staticmethod
    @abstractmethod
    def learn_step(training: TrainingSet) -> Scaler | SignedLogTransform:
        """Fit the feature transform on the training set."""

    def fit(self, training: TrainingSet) -> PreprocessedModel:
        return self.fit_many([self], training)[0].model

    def primed(self, get_full_dataset: Callable[[], TrainingSet]) -> Learner:
        def get_preprocessed_dataset() -> TrainingSet:
            training = get_full_dataset()
            return replace(
                training, rows=self.learn_step(training).apply(training.rows)
            )

        return replace(self, learner=self.learner.primed(get_preprocessed_dataset))

    @classmethod
    def fit_many(
        cls, learners: Sequence[_PreprocessedLearner], training: TrainingSet
    ) -> list[FitResult]:
        step = cls.learn_step(training)
        with cached(step.apply(training.rows)) as rows:
            fits = fit_all(
                [wrapper.learner for wrapper in learners], replace(training, rows=rows)
            )
        return [
            FitResult(PreprocessedModel(step, model), seconds)
            for model, seconds in fits
        ]


class Standardized(_PreprocessedLearner):
    """Fits ``learner`` on z-scores of the training rows."""

    @staticmethod
    def learn_step(training: TrainingSet) -> Scaler:
        return Scaler.fit(training.rows, training.width)


class Deskewed(_PreprocessedLearner):
    """Fits ``learner`` after log-transforming the features that are heavily skewed in training."""

    @staticmethod
    def learn_step(training: TrainingSet) -> SignedLogTransform:
        skewed_features = (
            training.rows.selectExpr("posexplode(features) AS (position, value)")
            .groupBy("position")
            .agg(
                F.expr("min(value) < max(value) AND abs(skewness(value)) > 2 AS skewed")
            )
            .filter("skewed")
        )
        return SignedLogTransform(
            sorted(row.position for row in skewed_features.collect())
        )


@dataclass(frozen=True)
class FeatureSubsetLearner(Learner):
    """Fits ``learner`` on the features at the given vector positions only."""

    positions: Sequence[int]
    learner: Learner

    def fit(self, training: TrainingSet) -> Model:
        selector = FeatureSelector(self.positions)
        subset = replace(
            training, rows=selector.apply(training.rows), width=len(self.positions)
        )
        return PreprocessedModel(selector, self.learner.fit(subset))


@contextmanager
def oversampled_set(
    training: TrainingSet, neighbours: int = 5, seed: int = DEFAULT_SEED
) -> Iterator[TrainingSet]:
    """Yield the training set balanced with SMOTE samples generated from its minority class."""
    synthetic = generate_smote_samples(training.rows, neighbours, seed, training.sizes)
    rows = materialize(build_balanced_table(training.rows, synthetic), "balanced")
    with training_set(rows) as balanced:
        yield balanced


@dataclass(frozen=True)
class Oversampled(Learner):
    """Fits ``learner`` on the SMOTE-balanced training set from ``oversampled_set``."""

    learner: Learner
    neighbours: int = 5
    seed: int = DEFAULT_SEED

    def fit(self, training: TrainingSet) -> Model:
        with oversampled_set(training, self.neighbours, self.seed) as balanced:
            return self.learner.fit(balanced)


@dataclass(frozen=True)
class VotingModel(Model):
    """Scores by the fraction of positive votes and adds each member's vote as ``<name>_vote``."""

    names: Sequence[str]
    members: Sequence[Model]

    def score(self, rows: DataFrame) -> DataFrame:
        for name, member in zip(self.names, self.members):
            vote = F.col("prediction").alias(f"{name}_vote")
            rows = member.score(rows).select(*rows.columns, vote)
        vote_share = sum(F.col(f"{name}_vote") for name in self.names) / len(self.names)
        return rows.withColumns(
            {"score": vote_share, "prediction": (vote_share > 0.5).cast("int")}
        )


@dataclass(frozen=True)
class Voting(Learner):
    """Hard-voting ensemble that flags a provider when more than half of its members do."""

    members: Mapping[str, Learner]

    def fit(self, training: TrainingSet) -> Model:
        fits = fit_all(list(self.members.values()), training)
        return VotingModel(list(self.members), [fit.model for fit in fits])


@dataclass(frozen=True)
class NeighbourModel(Model):
    """Scores by the fraction of flagged providers among the nearest neighbours in ``examples``."""

    examples: DataFrame
    neighbours: int
    hints: DataFrame | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        votes = predict_by_neighbour_vote(
            rows, self.examples, self.neighbours, self.hints
        )
        scores = votes.selectExpr(
            "provider", "positive_votes / neighbours AS score", "prediction"
        )
        return rows.drop("score", "prediction").join(scores, "provider")


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Predicts the majority label of the exact nearest neighbours in the training set.

    ``primed`` precomputes ``hints``: approximate neighbours over the full dataset, without labels.
    Each fold uses them as initial candidates but still finds exact neighbours with its own scaling.
    """

    neighbours: int = 5
    hints: DataFrame | None = None

    def primed(self, get_full_dataset: Callable[[], TrainingSet]) -> Learner:
        num_hints = _HINTS_PER_NEIGHBOUR * self.neighbours
        candidates = knn_self_join(
            get_full_dataset().rows, num_hints, exact=False
        ).drop("distance")
        return replace(self, hints=materialize(candidates, "hints"))

    def fit(self, training: TrainingSet) -> Model:
        return NeighbourModel(
            materialize(training.rows, "examples"), self.neighbours, self.hints
        )
