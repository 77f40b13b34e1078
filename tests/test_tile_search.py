"""Tests that single-precision prefiltering keeps all nearest neighbours on edge-case vectors."""

import numpy as np
import pytest

from claimrisk.operators import tile_search
from claimrisk.operators.tile_search import TopKMatches, Tile


def _assert_exact_neighbours(
    matches: TopKMatches, queries: np.ndarray, points: np.ndarray
) -> None:
    distances = np.sqrt(np.square(queries[:, None] - points).sum(axis=2))
    nearest = np.argsort(distances, kind="stable")[:, : matches.k]
    _, actual_indices, actual_distances = matches.best()
    assert np.array_equal(actual_indices, nearest.ravel())
    assert np.array_equal(
        actual_distances, np.take_along_axis(distances, nearest, axis=1).ravel()
    )


@pytest.mark.parametrize("width", [3, 15, 20, 49])
@pytest.mark.parametrize(
    ("scale", "apart", "outlier"),
    [
        (1, 0, 0),
        (1e-30, 0, 0),
        (1e30, 0, 0),
        (1, 1e3, 0),
        (1, 1e7, 0),
        (1, 0, 1e21),
        (0, 0, 0),
    ],
)
def test_tight_bounds_preserve_exact_neighbours_at_any_scale(
    width, scale, apart, outlier
):
    rng = np.random.default_rng(1)
    vectors = scale * rng.normal(size=(660, width)) + apart * rng.integers(
        0, 3, (660, 1)
    )
    vectors[-1] += outlier
    queries, points = vectors[:60], vectors[60:]
    tile = Tile(points)
    matches = tile.search(queries, np.full(60, np.inf), 5)
    _assert_exact_neighbours(matches, queries, points)
    _assert_exact_neighbours(tile.search(queries, matches.bounds, 5), queries, points)


def test_few_pairs_are_compared_in_double_precision(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(8_050, 20)) * 0.9 ** np.arange(20)
    queries, points = vectors[:50], vectors[50:]
    initial_matches = Tile(points).search(queries, np.full(50, np.inf), 5)
    initial_matches.best()
    tile = Tile(points)
    pair_counts = []
    original_squared_gaps = tile_search._squared_gaps

    def spy_squared_gaps(sketches, others):
        pair_counts.append(len(sketches) * len(others))
        return original_squared_gaps(sketches, others)

    monkeypatch.setattr(tile_search, "_squared_gaps", spy_squared_gaps)
    _assert_exact_neighbours(
        tile.search(queries, initial_matches.bounds, 5), queries, points
    )
    assert sum(pair_counts) < 0.1 * tile.bounded
