"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.errors import InputError
from claimrisk.llm import convolution, periodic_runs
from claimrisk.llm.batches import split_words
from claimrisk.llm.periodic_runs import find_periodic_runs, find_word_runs
from tests.llm.texts import bag, corpus, words_of


def reference_find_runs(
    words: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run by checking each period at each position."""
    vocab = {}
    codes = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(codes[:-period] == codes[period:], prepend=0, append=0)
        )
        for start, end in edges.reshape(-1, 2).tolist():
            if end + period - start >= max(min_length, 2 * period):
                runs.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words: list[bytes], runs: list[tuple]) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped).decode()


def _search_runs(texts: list[str], min_length: int = 12) -> list[list[tuple]]:
    runs_by_text = [[] for _ in texts]
    for text_index, *run in find_word_runs(
        split_words(pa.array(texts)), min_length
    ).T.tolist():
        runs_by_text[text_index].append(tuple(run))
    return runs_by_text


def _make_nested_repeats(seed: int) -> str:
    rng, words = random.Random(seed), []
    while len(words) < 600:
        words += rng.choices("abc", k=rng.randint(1, 5))
        words += words[-rng.randint(1, len(words)) :] * rng.randint(0, 2)
    return " ".join(words)


@pytest.mark.parametrize(("prime", "generator"), convolution._NTT_FIELDS)
def test_ntt_squared_differences_match_direct_computation(prime, generator):
    assert pow(generator, (prime - 1) // 2, prime) == prime - 1
    values = np.random.default_rng(1).integers(0, 2**31, (37, 3), np.uint64)
    blocks = values[:5].astype(object)
    windows = values[5:].astype(object)
    expected = [
        ((windows[i : i + 5] - blocks) ** 2).sum(axis=0) % prime for i in range(28)
    ]
    actual = convolution.squared_differences(values[:5], values[5:], prime, generator)
    assert actual.tolist() == [list(row) for row in expected]


def test_sum_divisible_by_only_one_prime_is_not_a_match():
    prime, generator = convolution._NTT_FIELDS[0]
    root = pow(generator, (prime - 1) // 4, prime)
    block = np.array([[1], [min(root, prime - root)]])
    assert sum(int(value) ** 2 for value in block.ravel()) % prime == 0
    shifts, _ = convolution.occurrences(block, np.vstack([[[0], [0]], block]))
    assert shifts.tolist() == [2]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=4), st.integers(2, 20))
def test_runs_match_reference(sequences, min_length):
    expected = [
        reference_find_runs(list(sequence), min_length) for sequence in sequences
    ]
    assert (
        _search_runs([" ".join(sequence) for sequence in sequences], min_length)
        == expected
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_nested_runs_match_reference_despite_hash_collisions(monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(periodic_runs, "_HASH_BASE", 0)
    texts = [_make_nested_repeats(seed // 2) for seed in range(40)]
    assert _search_runs(texts) == [reference_find_runs(text.split()) for text in texts]


def test_detects_runs_at_any_offset_and_requires_two_full_periods():
    for period in (*range(6, 70), 127, 128, 129, 1023, 1024):
        pattern = [f"w{i}" for i in range(period)]
        prefixes = [[f"x{i}" for i in range(length)] for length in range(9)]
        actual = _search_runs([" ".join(prefix + pattern * 2) for prefix in prefixes])
        assert actual == [[(len(prefix), 2 * period, period)] for prefix in prefixes]
        assert _search_runs([" ".join(pattern + pattern[:-1])]) == [[]]


def test_run_detection_uses_convolution(monkeypatch):
    monkeypatch.setattr(periodic_runs, "occurrences", lambda *_: np.zeros((2, 0), int))
    assert _search_runs(["a b " * 20]) == [[]]


def test_long_interrupted_word_repetition_yields_two_runs():
    text = "a " * 60_000 + "b" + " a" * 60_000
    assert _search_runs([text]) == [[(0, 60_000, 1), (60_001, 60_000, 1)]]


def test_collapses_run_to_first_period(spark):
    text = "Sure:\tI am " + "very sorry and\n" * 4 + "very glad. No no no"
    row = find_periodic_runs(corpus(spark, [(1, text)])).first()
    assert [tuple(run) for run in row.runs] == [(3, 13, 3)]
    assert row.collapsed == "Sure: I am very sorry and glad. No no no"


def test_preserves_input_columns_for_edge_case_rows(spark, odd, empty):
    docs_df = odd.union(
        corpus(spark, [(10, _make_nested_repeats(1)), (10, "é x " * 12)], clashing=True)
    )
    docs_df = docs_df.withColumnRenamed("tree", "found")
    result_df = find_periodic_runs(docs_df.withColumn("runs", docs_df.lang))
    assert bag(result_df.drop("runs", "collapsed")) == bag(docs_df)
    for row in result_df.collect():
        expected_runs = reference_find_runs(words_of(row.text))
        assert [tuple(run) for run in row.runs] == expected_runs
        assert row.collapsed == reference_collapse_runs(
            words_of(row.text), expected_runs
        )
    assert find_periodic_runs(empty).isEmpty()
    assert find_periodic_runs(corpus(spark, [(1, None)])).first()[-2:] == ([], "")
    with pytest.raises(InputError):
        find_periodic_runs(odd, shortest=1)
