"""A character-level BiLSTM-CRF sequence tagger (Lample et al. 2016).

Tag 0 marks text outside any span, and every other tag identifies a span type.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from claimrisk.llm.batches import Windows, sliding_windows, start_offsets
from claimrisk.llm.recurrent import (
    Adam,
    Lstm,
    Parameters,
    lookup_embeddings,
    normal,
    sum_by_group,
)

WINDOW = 160
OVERLAP = 32

# Symbol ids: lowercased ASCII with all digits mapped to "0", 128 for non-ASCII, 129 for padding.
_ASCII = [ord("0" if chr(code).isdigit() else chr(code).lower()) for code in range(128)]
_SYMBOLS = np.array([*_ASCII, 128], np.uint8)
PADDING = 129

_EMBEDDING_DIM = 8
_WINDOWS_PER_BATCH = 1536


def encode_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol id per code point."""
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip")


def _expected_counts(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute per-step tag marginals and total expected transition counts (forward-backward)."""
    unary = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions)
    alpha, beta = unary.copy(), unary.copy()
    for step in range(1, len(unary)):
        alpha[step] *= pairwise.T @ (alpha[step - 1] / alpha[step - 1].sum(axis=0))
        beta[-1 - step] *= pairwise @ (beta[-step] / beta[-step].sum(axis=0))
    joint = alpha[:-1, :, None] * pairwise[:, :, None] * beta[1:, None]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    return np.concatenate([joint.sum(axis=2), joint[-1:].sum(axis=1)]), joint.sum(
        axis=(0, 3)
    )


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequences (Viterbi 1967), with shape (windows, steps)."""
    scores = emissions.copy()
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    # Most windows are tagged 0 throughout and can skip backtracking.
    incoming = scores[:-1] + transitions[:, :1]
    no_spans = (incoming.max(axis=1) == incoming[:, 0]).all(axis=0) & (
        scores[-1].argmax(axis=0) == 0
    )
    span_windows = np.flatnonzero(~no_spans)
    paths = np.zeros((scores.shape[2], len(scores)), np.uint8)
    next_transitions = 0
    for step in reversed(range(len(scores) if len(span_windows) else 0)):
        paths[span_windows, step] = tags = (
            scores[step][:, span_windows] + next_transitions
        ).argmax(axis=0)
        next_transitions = transitions[:, tags]
    return paths


def merge_window_paths(paths: np.ndarray, windows: Windows) -> np.ndarray:
    """Merge the paths of overlapping windows into one tag per character of every text.

    Adjacent windows are spliced where their paths agree, as close to the middle of the overlap as
    possible. Each window is thus used where it has context, and the splice adds no spurious
    transition.
    """
    overlapping = np.flatnonzero(np.diff(windows.owners) == 0)
    mismatches = paths[overlapping, -OVERLAP:] != paths[overlapping + 1, :OVERLAP]
    cut_points = (
        np.abs(np.arange(OVERLAP) - OVERLAP // 2) + OVERLAP * mismatches
    ).argmin(axis=1)
    starts = np.zeros_like(windows.lengths)
    ends = windows.lengths.copy()
    starts[overlapping + 1], ends[overlapping] = (
        cut_points,
        WINDOW - OVERLAP + cut_points,
    )
    steps = np.arange(WINDOW)
    return paths[(starts[:, None] <= steps) & (steps < ends[:, None])]


@dataclass(frozen=True)
class Tagger:
    parameters: Parameters

    @classmethod
    def untrained(cls, rng: np.random.Generator, tags: int, hidden: int) -> Tagger:
        return cls(
            {
                "symbols": normal(rng, 0.5, _EMBEDDING_DIM, PADDING + 1),
                "lstm": Lstm.initial(rng, _EMBEDDING_DIM, hidden),
                "emission": normal(rng, 0.1, tags, 2 * hidden),
                "bias": 3 * np.eye(tags, 1, dtype=np.float32),
                "transitions": 3 * np.eye(tags, dtype=np.float32) - 3,
            }
        )

    def emissions(
        self, symbols: np.ndarray, lstm: Lstm
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission scores per step, tag and window, along with the LSTM outputs."""
        outputs = lstm.forward(lookup_embeddings(self.parameters["symbols"], symbols))
        return self.parameters["emission"] @ outputs + self.parameters["bias"], outputs

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> Parameters:
        """Compute the gradients of the negative log-likelihood, averaged over windows.

        Both inputs have shape (steps, windows).
        """
        transitions = self.parameters["transitions"]
        num_windows = tags.shape[1]
        lstm = Lstm(self.parameters["lstm"], learning=True)
        emissions, outputs = self.emissions(symbols, lstm)
        marginals, d_transitions = _expected_counts(
            emissions.astype(float), transitions.astype(float)
        )
        np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
        one_hot_tags = tags[:, None] == np.arange(len(transitions))[:, None]
        d_emissions = ((marginals - one_hot_tags) / num_windows).astype(outputs.dtype)
        d_inputs, d_lstm = lstm.backward(self.parameters["emission"].T @ d_emissions)
        return {
            "symbols": sum_by_group(d_inputs.swapaxes(0, 1), symbols, PADDING + 1),
            "lstm": d_lstm,
            "emission": (d_emissions @ outputs.swapaxes(1, 2)).sum(axis=0),
            "bias": d_emissions.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions / num_windows,
        }

    def train(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        optimizer = Adam(self.parameters, rate=0.02, steps=steps, clip=5.0)
        for _ in range(steps):
            optimizer.step(self.gradients(*next_batch()))

    def _decode(self, symbols: np.ndarray) -> np.ndarray:
        emissions, _ = self.emissions(symbols, Lstm(self.parameters["lstm"]))
        return viterbi_decode(emissions, self.parameters["transitions"])

    def runs(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, tag, start, end) for each contiguous span of one nonzero tag."""
        lengths = np.fromiter(map(len, texts), np.int64)
        symbols = encode_symbols("".join(texts))
        windows = sliding_windows(lengths, WINDOW, OVERLAP)
        batches = windows.groups(_WINDOWS_PER_BATCH)
        paths = np.concatenate(
            [self._decode(batch.gather(symbols, PADDING)) for batch in batches]
        )
        tags = merge_window_paths(paths, windows)
        offsets = start_offsets(lengths)
        boundaries = np.union1d(
            np.flatnonzero(tags[1:] != tags[:-1]) + 1, [*offsets, len(tags)]
        )
        is_span = tags[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_span]
        ends = boundaries[1:][is_span]
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        columns = (
            text_idx,
            tags[starts],
            starts - offsets[text_idx],
            ends - offsets[text_idx],
        )
        return zip(*(column.tolist() for column in columns))
