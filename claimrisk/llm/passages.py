"""Aggregate per-window evidence scores into the probability that a text has label 1.

A text is scored by its highest-scoring passage. Evidence is summed over consecutive windows with a
per-window penalty, so suspicious words score high when clustered and low when scattered. As a
result, a passage is not diluted in a long text, and length barely affects a clean text's score.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from claimrisk.llm.attention import logistic

# Soft threshold: weaker evidence may only reflect language or topic and would otherwise accumulate.
_WEAK_EVIDENCE = 1.0
_WINDOW_PENALTY = 0.17
# Penalty per unit of log(window count), since more windows make a spurious high score more likely.
_LENGTH_ALLOWANCE = 0.5

_SLOPES = (0.5, 1.0, 1.5, 2.0, 3.0)
_MIDPOINTS = [tenths / 10 for tenths in range(121)]
_NOISE_RATES = (0.001, 0.003, 0.01, 0.03)


def max_passage_score(evidence: np.ndarray) -> float:
    """Return the maximum subarray sum of the window scores, minus a length penalty.

    Window scores are halved because every word is covered by two windows.
    """
    window_scores = (
        np.logaddexp(0, 2 * (evidence - _WEAK_EVIDENCE)) / 2 - _WINDOW_PENALTY
    ) / 2
    prefix_sums = np.cumsum(window_scores)
    max_score = (prefix_sums - np.minimum.accumulate(prefix_sums - window_scores)).max()
    return max_score - _LENGTH_ALLOWANCE * np.log(len(evidence))


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of ``max_passage_score``, with ``noise`` as the probability floor."""

    slope: float
    midpoint: float
    noise: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return 1 - (1 - self.noise) * logistic(self.slope * (self.midpoint - scores))

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, positive_rate: float
    ) -> Calibration:
        """Grid-search the maximum-likelihood curve, reweighting classes to ``positive_rate``."""
        weights = (np.array([1 - positive_rate, positive_rate]) / np.bincount(labels))[
            labels
        ]

        def log_loss(candidate: Calibration) -> float:
            likelihoods = np.abs(1 - labels - candidate.probabilities(scores))
            return -(weights * np.log(np.maximum(likelihoods, _NOISE_RATES[0]))).sum()

        candidates = itertools.starmap(
            cls, itertools.product(_SLOPES, _MIDPOINTS, _NOISE_RATES)
        )
        return min(candidates, key=log_loss)
