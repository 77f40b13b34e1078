"""Array-based representation of fitted trees, and a model that evaluates them on executors."""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.vectors import to_matrix
from claimrisk.models.base import Model
from claimrisk.operators.metrics import predict

LEAF = -1

_PATHS_PER_BATCH = 2**18


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


class TreeLevel(NamedTuple):
    """The nodes at one depth. The next level holds two children per split node, in parent order.

    Rows whose ``feature`` value is at most ``threshold`` go left. Leaves have ``feature == LEAF``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def descend(
        self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple:
        """Return the indices into ``rows`` of rows at split nodes, and their next-level nodes."""
        active = np.flatnonzero((self.feature != LEAF).take(nodes))
        rows = rows.take(active)
        nodes = nodes.take(active)
        values = vectors.take(rows * vectors.shape[1] + self.feature.take(nodes))
        left_children = 2 * np.cumsum(self.feature != LEAF) - 2
        return active, left_children.take(nodes) + (values > self.threshold.take(nodes))


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees as arrays indexed by node. A right child is ``left + 1``; a leaf points to itself."""

    roots: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def of_levels(cls, levels: Sequence[TreeLevel]) -> TreeEnsemble:
        return cls._linked(
            len(levels[0].value), TreeLevel(*map(np.concatenate, zip(*levels)))
        )

    @classmethod
    def _linked(cls, num_trees: int, nodes: TreeLevel) -> TreeEnsemble:
        (feature, threshold, gain, value), is_split = nodes, nodes.feature != LEAF
        left = np.where(
            is_split, num_trees + 2 * np.cumsum(is_split) - 2, np.arange(len(feature))
        )
        threshold = np.where(is_split, threshold, np.inf)
        return cls(np.arange(num_trees), left, feature, threshold, gain, value)

    def levels(self) -> Iterator[TreeLevel]:
        """Yield the levels of an ensemble built by ``of_levels``."""
        start, stop = 0, len(self.roots)
        while start < stop:
            level = TreeLevel(
                *(getattr(self, name)[start:stop] for name in TreeLevel._fields)
            )
            start, stop = stop, stop + 2 * np.count_nonzero(level.feature != LEAF)
            yield level

    def packed(self) -> bytes:
        """Serialize an ensemble built by ``of_levels`` with lossless compression.

        Child pointers are omitted because the node order implies them.
        """
        nodes = {name: getattr(self, name) for name in TreeLevel._fields}
        np.savez_compressed(buffer := io.BytesIO(), roots=self.roots, **nodes)
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> TreeEnsemble:
        with np.load(io.BytesIO(data)) as arrays:
            return cls._linked(
                len(arrays["roots"]), TreeLevel(*map(arrays.get, TreeLevel._fields))
            )

    @classmethod
    def joined(cls, parts: Iterable[TreeEnsemble]) -> TreeEnsemble:
        reindexed, offset = [], 0
        for part in parts:
            reindexed.append(
                replace(part, roots=part.roots + offset, left=part.left + offset)
            )
            offset += len(part.left)
        return cls(
            *map(np.concatenate, zip(*(vars(part).values() for part in reindexed)))
        )

    def descent(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (trees, vectors) matrix of node indices per depth until all reach a leaf."""
        nodes = np.repeat(self.roots[:, None], len(vectors), axis=1)
        values = vectors.ravel()
        row_offsets = np.arange(len(vectors)) * vectors.shape[1]
        yield nodes
        while (features := self.feature.take(nodes)).max(initial=LEAF) != LEAF:
            goes_right = values.take(row_offsets + features) > self.threshold.take(
                nodes
            )
            nodes = self.left.take(nodes) + goes_right
            yield nodes

    def values(self, vectors: np.ndarray) -> np.ndarray:
        """Return the predicted leaf values as a (trees, vectors) matrix."""
        return self.value.take(deque(self.descent(vectors), maxlen=1)[0])


@dataclass(frozen=True)
class TreeModel(Model):
    """Averages the trees' leaf values or, if ``prior`` is set, adds them to it as log-odds."""

    trees: TreeEnsemble
    width: int
    prior: float | None = None

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        batch_size = max(1, _PATHS_PER_BATCH // len(self.trees.roots))
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        # Sum in tree order so that a row's score does not depend on how rows are batched.
        totals = np.concatenate(
            [self.trees.values(batch).cumsum(axis=0)[-1] for batch in batches]
        )
        if self.prior is None:
            return totals / len(self.trees.roots)
        return sigmoid(totals + self.prior)

    def score(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("double")
        def tree_scores(features: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(to_matrix(features)))

        return predict(df.withColumn("score", tree_scores("features")))

    def importances(self) -> Sequence[float]:
        """Return normalized gain-based feature importances, or zeros if no tree splits."""
        is_split = self.trees.feature != LEAF
        gains = np.bincount(
            self.trees.feature[is_split], self.trees.gain[is_split], self.width
        )
        return (gains / (gains.sum() or 1)).tolist()
