"""Test hand-written gradients against finite differences and decoders against brute force."""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimrisk.llm import tagger
from claimrisk.llm.attention import AttentionNetwork, build_word_windows
from claimrisk.llm.batches import (
    sliding_windows,
    normalize_letters,
    iter_text_batches,
    split_words,
)
from claimrisk.llm.lexicon import Lexicon
from claimrisk.llm.passages import Calibration, max_passage_score
from claimrisk.llm.recurrent import Lstm
from tests.llm.texts import prose


def _assert_gradients(parameters: dict, loss_fn, grad_fn, rng) -> None:
    for name, value in parameters.items():
        parameters[name] = value + rng.normal(0, 0.3, value.shape)
    for name, gradient in grad_fn().items():
        assert gradient.any(), name
        step = 1e-6 * rng.normal(size=gradient.shape) * (gradient != 0)
        parameters[name] += step
        loss_plus = loss_fn()
        parameters[name] -= 2 * step
        assert (loss_plus - loss_fn()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def _path_scores(emissions: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    n_steps, n_tags = emissions.shape
    return {
        path: emissions[range(n_steps), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(n_tags), repeat=n_steps)
    }


def test_tagger_gradients_match_finite_differences_of_crf_loss():
    rng = np.random.default_rng(1)
    model = tagger.Tagger.untrained(rng, tags=3, hidden=4)
    symbols = rng.integers(0, 130, (5, 2))
    tags = rng.integers(0, 3, (5, 2))

    def compute_loss() -> float:
        emissions, _ = model.emissions(symbols, Lstm(model.parameters["lstm"]))
        batch_scores = [
            _path_scores(emissions[..., n], model.parameters["transitions"])
            for n in (0, 1)
        ]
        pairs = zip(batch_scores, map(tuple, tags.T))
        return np.mean(
            [
                np.logaddexp.reduce([*scores.values()]) - scores[path]
                for scores, path in pairs
            ]
        )

    _assert_gradients(
        model.parameters, compute_loss, lambda: model.gradients(symbols, tags), rng
    )


def test_classifier_gradients_match_finite_differences_of_log_loss():
    rng, labels = np.random.default_rng(2), np.arange(60) % 2
    texts = [prose(n, 2 * n) + " zorgle" * label for n, label in enumerate(labels)]
    words = split_words(pa.array(texts))
    lexicon = Lexicon.learn(words, labels, 50)
    network = AttentionNetwork.untrained(rng, lexicon, hidden=3)
    entries = lexicon.entries(words.distinct)
    windows = build_word_windows(words.counts)
    inputs, labels = (
        windows.gather(words.codes, len(entries.words)),
        labels[windows.owners],
    )
    assert lexicon.words[0].as_py() == "zorgle"

    def compute_loss() -> float:
        logits = np.concatenate(network.evidence(entries, words.codes, words.counts))
        return np.logaddexp(0, (1 - 2 * labels) * logits).mean()

    grad_fn = functools.partial(network.gradients, entries, inputs, labels)
    _assert_gradients(network.parameters, compute_loss, grad_fn, rng)


def _reference_gru(weights: np.ndarray, inputs: list[np.ndarray]) -> list[np.ndarray]:
    states = [np.zeros(len(weights) // 4)]
    for vector in inputs:
        reset, update, input_proj, hidden_proj = np.split(
            weights @ [*states[-1], 1, *vector], 4
        )
        reset, update = (1 / (1 + np.exp(-2 * x)) for x in (reset, update))
        states.append(
            update * states[-1]
            + (1 - update) * np.tanh(input_proj + reset * hidden_proj)
        )
    return states[1:]


@pytest.mark.parametrize("count", [1, 4, 7, 8, 9, 75])
def test_classifier_logits_and_passage_score_match_reference(count):
    rng = np.random.default_rng(count)
    words = split_words(pa.array([prose(count, count)]))
    lexicon = Lexicon(
        words.distinct, pa.array([], pa.uint64()), np.ones(len(words.distinct)), []
    )
    shapes = {
        "words": (6, len(words.distinct) + 1),
        "grams": (6, 0),
        "gru": (2, 12, 16),
    }
    shapes["heads"] = (2, 6)
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    embeddings = [
        np.append(weights["words"][:, code], np.zeros(6)) for code in words.codes
    ]

    expected_logits = []
    for start in range(-4, count, 4):
        unpadded = embeddings[max(start, 0) : start + 8]
        window = (unpadded + [np.zeros(12)] * 8)[:8]
        backward = _reference_gru(weights["gru"][1], window[::-1])[::-1]
        outputs = np.hstack([_reference_gru(weights["gru"][0], window), backward])
        attention_scores, values = weights["heads"] @ outputs[: len(unpadded)].T
        expected_logits.append(np.average(values, weights=np.exp(attention_scores)))
    (logits,) = AttentionNetwork(weights).evidence(
        lexicon.entries(words.distinct), *words[1:]
    )
    assert logits == pytest.approx(expected_logits)
    gains = np.log1p(np.exp(2 * logits - 2)) / 4 - 0.085
    passages = itertools.combinations(range(len(gains) + 1), 2)
    max_score = max(gains[start:end].sum() for start, end in passages)
    assert max_passage_score(logits) == pytest.approx(
        max_score - np.log(len(gains)) / 2
    )


def test_calibration_recovers_true_parameters():
    rng = np.random.default_rng(4)
    true_calibration = Calibration(slope=1.5, midpoint=6.0, noise=0.01)
    scores = rng.uniform(-2, 10, 20_000)
    labels = (rng.random(len(scores)) < true_calibration.probabilities(scores)).astype(
        int
    )
    sample_mask = (labels == 0) | (rng.random(len(labels)) < 0.2)
    fitted = Calibration.fit(scores[sample_mask], labels[sample_mask], labels.mean())
    assert (fitted.slope, fitted.noise) == (1.5, 0.01) and abs(
        fitted.midpoint - 6
    ) < 0.15


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(3)
    emissions = rng.normal(size=(5, 3, 60))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0, :30] += 3
    batch_scores = [
        _path_scores(emissions[..., window], transitions) for window in range(60)
    ]
    expected = [list(max(scores, key=scores.get)) for scores in batch_scores]
    assert tagger.viterbi_decode(emissions, transitions).tolist() == expected


@given(st.lists(st.integers(0, 700), min_size=1, max_size=5))
def test_window_split_and_merge_round_trip(lengths):
    tags = (np.arange(sum(lengths)) % 251).astype(np.uint8)
    windows = sliding_windows(np.array(lengths), tagger.WINDOW, tagger.OVERLAP)
    assert np.array_equal(
        tagger.merge_window_paths(windows.gather(tags, 0).T, windows), tags
    )


def test_windows_are_merged_outside_conflicting_span():
    stride = tagger.WINDOW - tagger.OVERLAP
    windows = sliding_windows(
        np.array([stride + tagger.WINDOW]), tagger.WINDOW, tagger.OVERLAP
    )
    paths = np.zeros((2, tagger.WINDOW), np.uint8)
    paths[1, 12:50] = 1
    assert np.flatnonzero(tagger.merge_window_paths(paths, windows)).tolist() == [
        stride + offset for offset in range(12, 50)
    ]


@given(st.lists(st.text("aÉ1 .\n", max_size=8), min_size=1, max_size=6))
def test_normalization_is_independent_of_batching(texts):
    expected = [
        normalize_letters(batch)[0].as_py()
        for batch in iter_text_batches(pa.array(texts), size=1)
    ]
    assert normalize_letters(pa.array(texts)).to_pylist() == expected
    assert not any("  " in text or "É" in text or "1" in text for text in expected)
