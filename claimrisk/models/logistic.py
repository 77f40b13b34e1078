"""Ridge and lasso logistic regression by iteratively reweighted least squares.

Provider counts are nearly collinear, so MLlib's first-order solver needs hundreds of passes per
model. Here each pass aggregates gradients and Hessians over all partitions for many models at once,
and a dozen or so passes suffice. Only these small aggregates are collected to the driver.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.errors import InputError
from claimrisk.functions.vectors import dot, from_matrix, sigmoid, to_matrix
from claimrisk.models.base import (
    UNWEIGHTED,
    ClassWeights,
    FitResult,
    Learner,
    Model,
    TrainingSet,
    resolve_weights,
)
from claimrisk.operators.metrics import predict

PENALTIES = ("ridge", "lasso")

_MAX_PASSES = 200
_TOLERANCE = 1e-10
# Limits the size of the aggregates collected in each pass.
_MODELS_PER_PASS = 64
_MERGE_TASKS = 32


@dataclass(frozen=True)
class LinearModel(Model):
    coefficients: Sequence[float]
    intercept: float

    def score(self, rows: DataFrame) -> DataFrame:
        margin = dot("features", self.coefficients) + self.intercept
        return predict(rows.withColumn("score", sigmoid(margin)))

    def importances(self) -> Sequence[float]:
        return [abs(coefficient) for coefficient in self.coefficients]


def _aggregate_loss_terms(
    training: TrainingSet, trials: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted log loss, gradient and flattened Hessian per trial point in one pass.

    A trial is the coefficients followed by the intercept; ``weights`` holds its two class weights.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_params = trials.shape[1]
        sums = np.zeros((len(trials), 1 + num_params + num_params**2))
        for batch in filter(len, batches):
            inputs = np.column_stack(
                [to_matrix(batch["features"]), np.ones(len(batch))]
            )
            labels = batch["label"].to_numpy()
            for total, trial, class_weights in zip(sums, trials, weights):
                row_weights = class_weights[labels]
                margin = inputs @ trial
                softplus = np.logaddexp(0, margin)
                prob = np.exp(margin - softplus)
                weighted_inputs = (
                    inputs * np.sqrt(row_weights * prob * (1 - prob))[:, None]
                )
                total[0] += row_weights @ (softplus - labels * margin)
                total[1 : 1 + num_params] += (row_weights * (prob - labels)) @ inputs
                total[1 + num_params :] += (weighted_inputs.T @ weighted_inputs).ravel()
        yield pa.record_batch({"sums": from_matrix(sums.reshape(1, -1))})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [
            to_matrix(batch["sums"]).sum(axis=0) for batch in batches if len(batch)
        ]
        if totals:
            yield pa.record_batch(
                {"sums": from_matrix(np.sum(totals, axis=0, keepdims=True))}
            )

    schema = "sums array<double>"
    partial_sums = training.rows.select("label", "features").mapInArrow(
        sum_partition, schema
    )
    num_tasks = training.tasks
    while num_tasks > _MERGE_TASKS:
        num_tasks = math.ceil(num_tasks / _MERGE_TASKS)
        partial_sums = partial_sums.repartition(num_tasks).mapInArrow(
            merge_sums, schema
        )
    return (
        to_matrix(partial_sums.toArrow()["sums"]).sum(axis=0).reshape(len(trials), -1)
    )


def _minimize_l1_quadratic(
    hessian: np.ndarray, linear: np.ndarray, l1_penalty: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize x'Hx / 2 - linear . x + l1_penalty . |x|.

    Uses feature-sign search (Lee et al. 2007).
    """
    point, signs = start.copy(), np.sign(start)
    active = (start != 0) | (l1_penalty == 0)
    for _ in range(20 * len(start)):
        target = np.zeros_like(point)
        rhs = linear - l1_penalty * signs
        target[active] = np.linalg.solve(hessian[np.ix_(active, active)], rhs[active])
        sign_flips = np.flatnonzero((l1_penalty > 0) & (target * signs < 0))
        if len(sign_flips):
            step_sizes = point[sign_flips] / (point[sign_flips] - target[sign_flips])
            point += step_sizes.min() * (target - point)
            leaving_idx = sign_flips[step_sizes.argmin()]
            point[leaving_idx], signs[leaving_idx], active[leaving_idx] = 0, 0, False
            continue
        point = target
        neg_gradient = linear - hessian @ target
        violations = np.where(active, 0, np.abs(neg_gradient) - l1_penalty)
        if violations.max() <= _TOLERANCE:
            break
        entering_idx = violations.argmax()
        signs[entering_idx], active[entering_idx] = (
            np.sign(neg_gradient[entering_idx]),
            True,
        )
    return point


class _OptimizerState:
    """Tracks one model's best point so far and the next ``trial`` point to evaluate."""

    def __init__(self, learner: Logistic, training: TrainingSet) -> None:
        self.weights = learner.c * np.array(
            resolve_weights(learner.class_weights, training.sizes)
        )
        self.trial = np.zeros(training.width + 1)
        self.done = False
        self._free = slice(training.width + learner.has_intercept)
        penalty_mask = np.append(np.ones(training.width), 0)[self._free]
        self._ridge = penalty_mask * (learner.penalty == "ridge")
        self._lasso = penalty_mask * (learner.penalty == "lasso")
        self._best = self.trial.copy()
        self._lowest = math.inf

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from ``trial``, or halve the last step if the objective got worse."""
        num_params, free = len(self.trial), self._free
        point = self.trial[free].copy()
        objective = sums[0] + self._ridge @ point**2 / 2 + self._lasso @ np.abs(point)
        if not objective <= self._lowest:
            self.trial = (self.trial + self._best) / 2
            return
        self._best, self._lowest = self.trial.copy(), objective

        gradient = sums[1 : 1 + num_params][free] + self._ridge * point
        hessian = sums[1 + num_params :].reshape(num_params, num_params)[
            free, free
        ] + np.diag(self._ridge)
        # Diagonal jitter keeps the Hessian invertible when features are duplicated.
        hessian += np.diag(1e-10 * (1 + hessian.diagonal()))
        target = _minimize_l1_quadratic(
            hessian, hessian @ point - gradient, self._lasso, point
        )
        expected_decrease = gradient @ (point - target) + self._lasso @ (
            np.abs(point) - np.abs(target)
        )
        self.trial[free] = target
        self.done = expected_decrease <= _TOLERANCE * (1 + objective)


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimizes ``c`` times the weighted sum of log losses plus a penalty on the coefficients.

    ``ridge`` is half the squared L2 norm and ``lasso`` is the L1 norm. The intercept is not
    penalized, and class weights are not normalized: 1:10 and 100:1000 give different models.
    """

    penalty: str = "ridge"
    c: float = 1.0
    has_intercept: bool = True
    class_weights: ClassWeights = UNWEIGHTED

    def __post_init__(self) -> None:
        if self.penalty not in PENALTIES or self.c <= 0:
            raise InputError(
                f"the penalty must be one of {PENALTIES} and c must be positive"
            )

    def fit(self, training: TrainingSet) -> LinearModel:
        return self.fit_many([self], training)[0].model

    @classmethod
    def fit_many(
        cls, learners: Sequence[Logistic], training: TrainingSet
    ) -> list[FitResult]:
        """Fit all learners in shared passes and split the elapsed time evenly among them."""
        start_time = time.perf_counter()
        states = [_OptimizerState(learner, training) for learner in learners]
        for offset in range(0, len(states), _MODELS_PER_PASS):
            _run_optimizer(states[offset : offset + _MODELS_PER_PASS], training)
        seconds = (time.perf_counter() - start_time) / len(learners)
        points = (state.trial.tolist() for state in states)
        return [
            FitResult(LinearModel(tuple(point[:-1]), point[-1]), seconds)
            for point in points
        ]


def _run_optimizer(states: Sequence[_OptimizerState], training: TrainingSet) -> None:
    for _ in range(_MAX_PASSES):
        states = [state for state in states if not state.done]
        if not states:
            return
        trials = np.array([state.trial for state in states])
        weights = np.array([state.weights for state in states])
        for state, sums in zip(
            states, _aggregate_loss_terms(training, trials, weights)
        ):
            state.advance(sums)
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_PASSES} passes"
    )
