"""Exact k-nearest-neighbour search over one tile of points, run by each task of a k-NN join.

A vector's sketch is its projection onto the tile's leading principal axes plus its residual norm.
The distance between two sketches is a lower bound on the distance between their vectors, so
bounding boxes and then individual sketches prune most pairs with no false negatives. Exact
distances are computed only for the rest. Negating one sketch's residual gives an upper bound, which
sets the initial search radius. Queries with many candidates left are refined on twice as many axes.

Nearly all pairs are pruned by the first comparison, so it runs in float32 with a margin for
rounding error. Refined sketches and exact distances use float64.
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from claimrisk.functions.vectors import squared_norms

AXES = 15

_LEAF_POINTS = 256
_ENTRIES_PER_CHUNK = 2**17
_PAIRS_PER_BATCH = 2**19
# Above this many candidates in a leaf, an extra matrix row is cheaper than per-pair distances.
_FEW_PAIRS = 3
_MAX_CACHED_BATCHES = 6
# A squared upper bound within this factor of its lower bound prunes nearly as well as the distance.
_TIGHT_BOUND_RATIO = 1.1
# Well above a sketch's relative rounding error; can only widen a search.
DISTANCE_TOLERANCE = 1e-10
# The float32 equivalent, where the error in a squared distance is under 3e-6 of both squared norms.
_FLOAT32_REL_TOLERANCE = 1e-5
# Well above the error from float32 underflow.
_FLOAT32_ABS_TOLERANCE = 1e-30

# Shape (2, n): query indices in the first row, point indices in the second.
Pairs = np.ndarray
_NO_PAIRS = np.zeros((2, 0), np.int64)


class TopKMatches:
    """Accumulates the ``k`` nearest matches per query, breaking ties by lowest neighbour ID.

    ``bounds`` holds each query's search radius, which shrinks as matches are added.
    """

    def __init__(self, bounds: np.ndarray, k: int) -> None:
        self.bounds = np.array(bounds, float)
        self.k = k
        self._added = 0
        self._parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def offer(
        self, query_ids: np.ndarray, neighbour_ids: np.ndarray, distances: np.ndarray
    ) -> None:
        in_radius = distances <= self.bounds[query_ids] * (1 + DISTANCE_TOLERANCE)
        self._parts.append(
            (query_ids[in_radius], neighbour_ids[in_radius], distances[in_radius])
        )
        self._added += np.count_nonzero(in_radius)
        if self._added > self.k * len(self.bounds):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k query IDs, neighbour IDs and distances, and tighten ``bounds``.

        Matches are deduplicated and sorted by query, then by distance.
        """
        if len(self._parts) == 1:
            return self._parts[0]
        query_ids, neighbour_ids, distances = map(np.concatenate, zip(*self._parts))
        order = np.lexsort(
            (_downcast_indices(neighbour_ids), distances, _downcast_indices(query_ids))
        )
        order = order[
            np.diff([query_ids[order], neighbour_ids[order]], prepend=-1).any(axis=0)
        ]
        ranks = _rank_within_groups(query_ids[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.bounds[query_ids[kth]] = distances[kth]
        self._parts, self._added = [
            (query_ids[top_k], neighbour_ids[top_k], distances[top_k])
        ], 0
        return self._parts[0]


class _KDTreeNode(NamedTuple):
    """A k-d tree node, split into ``halves`` at ``border`` along the highest-variance ``axis``."""

    points: np.ndarray
    axis: int
    border: float
    halves: tuple[_KDTreeNode, ...]

    @classmethod
    def around(cls, sketches: np.ndarray, points: np.ndarray) -> _KDTreeNode:
        if len(points) <= _LEAF_POINTS:
            return cls(points, 0, np.inf, ())
        axis = int(sketches[points].var(axis=0).argmax())
        splits = np.array_split(
            points[np.argsort(sketches[points, axis], kind="stable")], 2
        )
        children = tuple(cls.around(sketches, split) for split in splits)
        return cls(points, axis, sketches[splits[0][-1], axis], children)

    def leaves(self) -> Iterator[_KDTreeNode]:
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child.leaves()


class _SketchFilter:
    """Prefilters query-point pairs by comparing float32 sketches scaled to [-1, 1]."""

    def __init__(self, queries: np.ndarray, points: np.ndarray) -> None:
        max_abs = (
            np.abs(array).max(initial=0, where=np.isfinite(array))
            for array in (queries, points)
        )
        self._unit = max(max_abs) or 1.0
        queries, self._points = queries / self._unit, points / self._unit
        self._rows = _as_rows(queries, _FLOAT32_REL_TOLERANCE).astype(np.float32)
        self._columns = queries.T.astype(np.float32, order="C")
        self._margins = (
            _FLOAT32_REL_TOLERANCE * squared_norms(queries) + _FLOAT32_ABS_TOLERANCE
        )

    def reaching(self, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return indices of queries whose search radius may overlap the points' bounding box."""
        coords = self._points[points].T.astype(np.float32, order="C")
        deltas = np.maximum(self._columns, coords.min(axis=1, keepdims=True))
        np.minimum(deltas, coords.max(axis=1, keepdims=True), out=deltas)
        deltas -= self._columns
        limits = (1 + _FLOAT32_REL_TOLERANCE) * (
            bounds / self._unit
        ) ** 2 + self._margins
        return np.flatnonzero(np.square(deltas, out=deltas).sum(axis=0) <= limits)

    def floors(self, rows: np.ndarray, points: np.ndarray, bounds: np.ndarray) -> tuple:
        """Return query rows with a candidate in range, and squared lower bounds to all points."""
        columns = _as_columns(self._points[points], _FLOAT32_REL_TOLERANCE).astype(
            np.float32
        )
        lower_bounds = columns.T @ self._rows.take(rows, axis=0).T
        active = np.flatnonzero(
            lower_bounds.min(axis=0)
            <= (bounds[rows] / self._unit) ** 2 + _FLOAT32_ABS_TOLERANCE
        )
        return (
            rows[active],
            (lower_bounds.T[active].astype(float) - _FLOAT32_ABS_TOLERANCE)
            * self._unit**2,
        )


class Tile:
    """A nearest-neighbour index over a non-empty set of points, each identified by its row index.

    ``bounded`` counts sketch comparisons, ``sharpened`` counts those repeated on more axes, and
    ``measured`` counts exact distance computations.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self._centre = np.median(vectors, axis=0)
        # Fit the axes on unit vectors so that a single outlier cannot dominate one of them.
        directions = vectors - self._centre
        directions /= np.maximum(
            np.sqrt(squared_norms(directions)), np.finfo(float).tiny
        )[:, None]
        self._axes = (
            np.linalg.eigh(directions.T @ directions).eigenvectors[:, ::-1].copy()
        )
        self._sharper = self._sketch(vectors, 2 * AXES)
        self._sketches = _reduce_dimensions(self._sharper, min(AXES, vectors.shape[1]))
        self._root = _KDTreeNode.around(self._sketches, np.arange(len(vectors)))
        self.bounded = self.sharpened = self.measured = 0

    def _sketch(self, vectors: np.ndarray, num_axes: int = AXES) -> np.ndarray:
        return _reduce_dimensions((vectors - self._centre) @ self._axes, num_axes)

    def _floors(self, sketches: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return lower bounds on the squared distances from sketched vectors (rows) to points."""
        self.bounded += len(sketches) * len(points)
        return _squared_gaps(sketches, self._sketches[points])

    def _guesses(self, queries: np.ndarray, rows: np.ndarray, k: int) -> Pairs:
        """Pair each query in ``rows`` with the ``k`` nearest sketches in its k-d tree node."""
        if not len(rows):
            return _NO_PAIRS
        sketches = self._sketch(queries)
        stack = [(self._root, rows)]
        pairs = [_NO_PAIRS]
        while stack:
            node, rows = stack.pop()
            if len(rows) and len(node.points) > 2 * max(k, _LEAF_POINTS):
                is_left = sketches[rows, node.axis] <= node.border
                stack += zip(node.halves, (rows[is_left], rows[~is_left]))
                continue
            for chunk in _chunk_rows(rows, len(node.points)):
                lower_bounds = self._floors(sketches[chunk], node.points)
                closest = np.argpartition(lower_bounds, min(k, len(node.points)) - 1)[
                    :, :k
                ]
                pairs.append(
                    [np.repeat(chunk, closest.shape[1]), node.points[closest].ravel()]
                )
        return np.concatenate(pairs, axis=1)

    def _first_bounds(self, queries: np.ndarray, bounds: np.ndarray, k: int) -> Pairs:
        """Replace infinite ``bounds`` in place with upper bounds from ``k`` initial candidates.

        Return the pairs that need an exact distance; there are none if all bounds are tight.
        """
        candidates = self._guesses(queries, np.flatnonzero(np.isinf(bounds)), k)
        if len(self.vectors) < k:
            return candidates
        loose_pairs = [_NO_PAIRS]
        for chunk in _chunk_rows(candidates.T.reshape(-1, k, 2), k * AXES):
            rows = chunk[:, 0, 0]
            point_sketches = self._sketches[chunk[:, :, 1]]
            query_sketches = self._sketch(queries[rows])[:, None]
            lower_bounds = np.square(query_sketches - point_sketches).sum(axis=2)
            margins = DISTANCE_TOLERANCE * (
                np.square(query_sketches) + np.square(point_sketches)
            ).sum(axis=2)
            upper_bounds = (
                lower_bounds
                + 4 * query_sketches[:, :, -1] * point_sketches[:, :, -1]
                + margins
            ).max(axis=1)
            bounds[rows] = np.sqrt(upper_bounds)
            loose_pairs.append(
                chunk[upper_bounds > _TIGHT_BOUND_RATIO * lower_bounds.max(axis=1)]
                .reshape(-1, 2)
                .T
            )
        return np.concatenate(loose_pairs, axis=1)

    def _close_pairs(self, queries: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield query rows, points and squared lower bounds for pairs that may be in range.

        ``bounds`` may shrink during iteration.
        """
        refined_sketches = self._sketch(queries, 2 * AXES)
        prefilter = _SketchFilter(
            _reduce_dimensions(refined_sketches, min(AXES, queries.shape[1])),
            self._sketches,
        )
        for leaf in self._root.leaves():
            for rows in _chunk_rows(
                prefilter.reaching(leaf.points, bounds), len(leaf.points)
            ):
                self.bounded += len(rows) * len(leaf.points)
                active_rows, lower_bounds = prefilter.floors(rows, leaf.points, bounds)
                if not len(active_rows):
                    continue
                candidate_counts = (lower_bounds <= bounds[active_rows, None] ** 2).sum(
                    axis=1, dtype=np.int16
                )
                needs_refinement = candidate_counts > _FEW_PAIRS
                if len(rows_to_refine := active_rows[needs_refinement]):
                    lower_bounds[needs_refinement] = _squared_gaps(
                        refined_sketches[rows_to_refine], self._sharper[leaf.points]
                    )
                    self.sharpened += len(rows_to_refine) * len(leaf.points)
                in_radius = np.flatnonzero(
                    lower_bounds <= bounds[active_rows, None] ** 2
                )
                row, column = np.divmod(in_radius, len(leaf.points))
                yield active_rows[row], leaf.points[column], lower_bounds.take(
                    in_radius
                )

    def _candidates(
        self, queries: np.ndarray, found: TopKMatches, k: int
    ) -> Iterator[Pairs]:
        """Yield batches of candidate pairs, most promising first.

        The caller must pass each batch's matches to ``found.offer`` before requesting the next.
        """
        yield self._first_bounds(queries, found.bounds, k)
        found.best()
        for rows, points, lower_bounds in _concat_into_batches(
            self._close_pairs(queries, found.bounds)
        ):
            # One sort key is much faster than two, and approximate order is enough to prioritise.
            order = np.argsort(rows + np.log1p(lower_bounds.clip(0)) / 1024)
            pairs = np.array([rows[order], points[order]])
            lower_bounds = lower_bounds[order]
            is_top_k = _rank_within_groups(pairs[0]) < k
            yield pairs[:, is_top_k]
            found.best()
            yield pairs[:, ~is_top_k & (lower_bounds <= found.bounds[pairs[0]] ** 2)]

    def _measure(
        self, queries: np.ndarray, batches: Iterable[Pairs]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query rows, points and exact distances, skipping recently computed pairs."""
        recent_batches = deque(maxlen=_MAX_CACHED_BATCHES)
        for rows, points in batches:
            keys = np.sort(rows * len(self.vectors) + points)
            keys = keys[np.diff(keys, prepend=-1) > 0]
            for seen_keys in recent_batches:
                keys = keys[seen_keys[np.searchsorted(seen_keys, keys)] != keys]
            recent_batches.append(np.append(keys, np.iinfo(np.int64).max))
            self.measured += len(keys)
            for chunk in _chunk_rows(keys, queries.shape[1]):
                rows, points = np.divmod(chunk, len(self.vectors))
                differences = queries[rows] - self.vectors[points]
                yield rows, points, np.sqrt(np.square(differences).sum(axis=1))

    def search(self, queries: np.ndarray, bounds: np.ndarray, k: int) -> TopKMatches:
        """Find each query's ``k`` nearest points within its radius, which may be infinite."""
        found = TopKMatches(bounds, k)
        for matches in self._measure(queries, self._candidates(queries, found, k)):
            found.offer(*matches)
        return found

    def among_themselves(self, k: int) -> TopKMatches:
        """Find each point's ``k`` nearest other points, using each distance in both directions."""
        found = TopKMatches(np.full(len(self.vectors), np.inf), k)
        batches = self._candidates(self.vectors, found, k + 1)
        unordered_pairs = (
            np.sort(pairs[:, pairs[0] != pairs[1]], axis=0) for pairs in batches
        )
        for left_ids, right_ids, distances in self._measure(
            self.vectors, unordered_pairs
        ):
            found.offer(left_ids, right_ids, distances)
            found.offer(right_ids, left_ids, distances)
        return found

    def exchange(
        self, other: Tile, other_matches: TopKMatches, local_matches: TopKMatches
    ) -> None:
        """Update both tiles' matches with cross-tile neighbours, sharing the computed distances."""
        forward_batches = self._candidates(
            other.vectors, other_matches, other_matches.k
        )
        reverse_batches = other._candidates(
            self.vectors, local_matches, local_matches.k
        )
        batches = itertools.chain(
            forward_batches, (pairs[::-1] for pairs in reverse_batches)
        )
        for rows, points, distances in self._measure(other.vectors, batches):
            other_matches.offer(rows, points, distances)
            local_matches.offer(points, rows, distances)


def _reduce_dimensions(rotated: np.ndarray, num_axes: int) -> np.ndarray:
    """Keep the first ``num_axes`` coordinates and append the residual norm."""
    return np.column_stack(
        [rotated[:, :num_axes], np.sqrt(squared_norms(rotated[:, num_axes:]))]
    )


def _as_rows(sketches: np.ndarray, tolerance: float) -> np.ndarray:
    """Build a matrix whose product with ``_as_columns`` gives pairwise squared distances.

    Each is reduced by ``tolerance`` times the sum of the pair's squared norms.
    """
    norms = (1 - tolerance) * squared_norms(sketches)
    return np.column_stack([sketches, norms, np.ones(len(norms))])


def _as_columns(sketches: np.ndarray, tolerance: float) -> np.ndarray:
    norms = (1 - tolerance) * squared_norms(sketches)
    return np.vstack([-2 * sketches.T, np.ones(len(norms)), norms])


def _squared_gaps(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared distances from sketches (rows) to others, never overestimated by rounding."""
    return _as_rows(sketches, DISTANCE_TOLERANCE) @ _as_columns(
        others, DISTANCE_TOLERANCE
    )


def _chunk_rows(rows: np.ndarray, entries_per_row: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, _ENTRIES_PER_CHUNK // entries_per_row)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _downcast_indices(numbers: np.ndarray) -> np.ndarray:
    """Cast indices to the smallest dtype that fits. NumPy sorts up to 16 bits in linear time."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _concat_into_batches(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[Iterable[np.ndarray]]:
    """Concatenate consecutive parts, column by column, into batches of bounded size."""
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        if (count := count + len(part[0])) >= _PAIRS_PER_BATCH:
            yield map(np.concatenate, zip(*buffer))
            buffer, count = [], 0
    if buffer:
        yield map(np.concatenate, zip(*buffer))
