"""Split finding for decision trees, by exact search or per-class quantile binning."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.vectors import from_matrix, to_matrix
from claimrisk.models.nodes import LEAF, TreeLevel

CRITERIA = ("gini", "entropy")

# Treat gains this close to the maximum as tied, so rounding error does not decide the split.
GAIN_TOLERANCE = 1e-9

# A row's node index, value rank and count id are packed into one sort key of at most 64 bits.
_KEY_BITS = 21
# Both class counts are packed into one 64-bit integer so they can be summed together.
_COUNT_BITS = 32


def midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of each pair, or the lower value if no double lies between them."""
    middle = lower / 2 + upper / 2
    return np.where((lower <= middle) & (middle < upper), middle, lower)


def find_split_candidates(
    values: np.ndarray, labels: np.ndarray, bins: int | None
) -> np.ndarray:
    """Return thresholds that divide each class's values into ``bins`` equal-frequency bins.

    All possible thresholds are returned if ``bins`` is None or at least the number of distinct
    values. The minority class gets as many bins as the majority class. Each class's minimum and
    maximum, and any value that fills half a bin of either class, get a threshold on both sides.
    """
    distinct = np.unique(values)
    if bins is None or len(distinct) <= bins:
        return midpoints(distinct[:-1], distinct[1:])
    indices = []
    probs = np.linspace(0, 1, 4 * bins + 1)
    for label in np.unique(labels):
        ranks = distinct.searchsorted(
            np.quantile(values[labels == label], probs, method="lower")
        )
        isolated = np.append(ranks[1:][np.diff(ranks) == 0], ranks[[0, -1]])
        indices += [ranks[::4], isolated, isolated - 1]
    indices = np.unique(np.concatenate(indices).clip(0, len(distinct) - 2))
    return midpoints(distinct[indices], distinct[indices + 1])


@dataclass(frozen=True)
class Binning:
    """Maps each feature value to its bin index: the number of that feature's ``cuts`` below it."""

    cuts: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, sample_df: DataFrame, bins: int) -> Binning:
        """Run ``find_split_candidates`` on all rows of a bounded sample, one feature per task."""

        def pack_by_feature(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Pack each batch into one row per feature, which is far cheaper to shuffle."""
            for batch in filter(len, batches):
                labels = batch["label"].to_numpy().astype(np.int8).tobytes()
                columns = [
                    column.tobytes() for column in to_matrix(batch["features"]).T
                ]
                positions = np.arange(len(columns), dtype=np.int32)
                yield pa.record_batch(
                    {
                        "position": positions,
                        "value": columns,
                        "label": [labels] * len(columns),
                    }
                )

        def find_feature_cuts(table: pa.Table) -> pa.Table:
            values, labels = (
                b"".join(table[name].to_pylist()) for name in ("value", "label")
            )
            cuts = find_split_candidates(
                np.frombuffer(values), np.frombuffer(labels, np.int8), bins
            )
            return pa.table(
                {"position": table["position"][:1], "cuts": from_matrix(cuts[None])}
            )

        features_df = sample_df.select("label", F.col("features").cast("array<double>"))
        packed = features_df.mapInArrow(
            pack_by_feature, "position int, value binary, label binary"
        )
        schema = "position int, cuts array<double>"
        cuts_df = packed.groupBy("position").applyInArrow(find_feature_cuts, schema)
        return cls([row.cuts for row in sorted(cuts_df.collect())])

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([*map(np.searchsorted, self.cuts, vectors.T)])

    def apply(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("array<double>")
        def bin_numbers(features: pa.Array) -> pa.Array:
            return from_matrix(self.numbers(to_matrix(features)).astype(float))

        return df.withColumn("features", bin_numbers("features"))


@dataclass(frozen=True)
class Impurity:
    """Gini impurity or entropy (in bits), with class ``weights`` for labels 0 and 1."""

    criterion: str
    weights: tuple[float, float]

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise InputError(
                f"unknown criterion {self.criterion!r}; choose from {CRITERIA}"
            )

    def weight[Counts: (np.ndarray, Column)](self, counts: Sequence[Counts]) -> Counts:
        return self.weights[0] * counts[0] + self.weights[1] * counts[1]

    def share[Counts: (np.ndarray, Column)](self, counts: Sequence[Counts]) -> Counts:
        """Return the weighted positive-class fraction of each node. Nodes must be non-empty."""
        return self.weights[1] * counts[1] / self.weight(counts)

    def _of[Counts: (np.ndarray, Column)](self, counts: Sequence[Counts]) -> Counts:
        prob = self.share(counts)
        if self.criterion == "gini":
            return 2 * prob * (1 - prob)
        log2 = F.log2 if isinstance(prob, Column) else np.log2
        epsilon = 1e-300
        return -prob * log2(prob + epsilon) - (1 - prob) * log2(1 - prob + epsilon)

    def gain[Counts: (np.ndarray, Column)](
        self, parent: Sequence[Counts], left: Sequence[Counts]
    ) -> Counts:
        """Return a split's impurity decrease, from the parent's and left child's class counts."""
        right = parent[0] - left[0], parent[1] - left[1]
        child_impurity = self.weight(left) * self._of(left) + self.weight(
            right
        ) * self._of(right)
        return self._of(parent) - child_impurity / self.weight(parent)


class ExactTreeBuilder:
    """Builds classification trees in memory, evaluating every split of each candidate feature."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray) -> None:
        if len(labels) > 2**_KEY_BITS:
            raise InputError(f"one task can grow a tree on at most {2**_KEY_BITS} rows")
        self._vectors, self._labels = vectors, labels
        distinct, ranks = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        sizes = [*map(len, distinct)]
        self._values = np.concatenate(distinct)
        self._firsts = np.cumsum(sizes) - sizes
        self._ranks = np.concatenate(ranks).astype(np.min_scalar_type(max(sizes)))
        self._rank_bits = max(sizes).bit_length()

    def _best_splits(
        self,
        assignments: tuple[np.ndarray, np.ndarray],
        encoded: tuple[np.ndarray, np.ndarray],
        candidates: np.ndarray,
        impurity: Impurity,
    ) -> tuple[np.ndarray, ...]:
        """Return the splittable nodes, with the feature, threshold and gain of their best splits.

        ``assignments`` holds row indices and their nodes. ``encoded`` holds the dictionary-encoded
        class counts: the few distinct packed counts, and each row's index into them.
        """
        (rows, nodes), (counts, count_ids), width = (
            assignments,
            encoded,
            candidates.shape[1],
        )
        id_bits = len(counts).bit_length()
        rank_bits = self._rank_bits
        # 32-bit keys are usually wide enough and sort more than twice as fast.
        key_dtype = np.uint32 if width << rank_bits + id_bits <= 2**32 else np.uint64
        ranks = self._ranks.take(
            (candidates * len(count_ids)).take(nodes, axis=1) + rows
        )
        keys = np.left_shift(ranks, id_bits, dtype=key_dtype)
        keys |= (nodes << rank_bits + id_bits | count_ids.take(rows)).astype(key_dtype)
        keys.sort()
        cumsum = counts[keys & (2**id_bits - 1)].cumsum(axis=1)
        keys >>= id_bits
        nodes = (keys[0] >> rank_bits).astype(np.int64)
        is_boundary = np.zeros(keys.shape, bool)
        is_boundary[:, :-1] = (keys[:, 1:] != keys[:, :-1]) & (nodes[1:] == nodes[:-1])
        candidate_idx, pos = np.divmod(
            boundaries := np.flatnonzero(is_boundary), len(rows)
        )
        parents = nodes[pos]
        offsets = np.append(0, cumsum[0])[nodes.searchsorted(range(width + 1))]
        totals, left = (
            (packed & (2**_COUNT_BITS - 1), packed >> _COUNT_BITS)
            for packed in (
                np.diff(offsets)[parents],
                cumsum.take(boundaries) - offsets[parents],
            )
        )
        gains = impurity.gain(totals, left)
        max_gains = np.full(candidates.shape[1], -np.inf)
        np.maximum.at(max_gains, parents, gains)
        tied = np.flatnonzero(gains >= max_gains[parents] - GAIN_TOLERANCE)
        best = tied[np.unique(parents[tied], return_index=True)[1]]
        features = candidates[candidate_idx[best], parents[best]]
        ranks = (
            keys.take(boundaries[best] + [[0], [1]]) & (2**rank_bits - 1)
        ).astype(np.int64)
        adjacent_values = self._values[self._firsts[features] + ranks]
        return (
            parents[best],
            features,
            midpoints(*adjacent_values),
            np.maximum(gains[best], 0),
        )

    def levels(
        self,
        sample_counts: np.ndarray,
        impurity: Impurity,
        max_depth: int,
        get_features: Callable[[int], np.ndarray],
    ) -> Iterator[tuple[TreeLevel, np.ndarray]]:
        """Build a tree, yielding each level with the class counts of its nodes.

        ``sample_counts`` is the number of times each row was sampled. ``get_features(n)`` returns
        a column of candidate features for each of ``n`` nodes. Ties in gain go to the earlier
        candidate, then the lower threshold. Gains are multiplied by the node's weight.
        """
        counts = np.array([sample_counts * (self._labels == label) for label in (0, 1)])
        rows, width = np.flatnonzero(sample_counts), 1
        nodes = np.zeros_like(rows)
        encoded = np.unique(counts[0] | counts[1] << _COUNT_BITS, return_inverse=True)
        for depth in range(max_depth + 1):
            totals = np.array(
                [np.bincount(nodes, weights[rows], width) for weights in counts]
            )
            level = TreeLevel(
                np.full(width, LEAF), *np.zeros((2, width)), impurity.share(totals)
            )
            is_impure = totals.all(axis=0)[nodes]
            if depth < max_depth and is_impure.any():
                assignments = rows[is_impure], nodes[is_impure]
                ids, *best = self._best_splits(
                    assignments, encoded, get_features(width), impurity
                )
                level.feature[ids], level.threshold[ids], level.gain[ids] = best
            yield level._replace(gain=level.gain * impurity.weight(totals)), totals
            active, nodes = level.descend(self._vectors, rows, nodes)
            rows, width = rows[active], 2 * np.count_nonzero(level.feature != LEAF)
            if not width:
                return
