"""Random forests with too many nodes for MLlib.

MLlib stores every node as an object on the driver and runs a job for each group of nodes to split.
Here each task builds whole trees from histograms of binned rows, and the trees stay compressed
until a task uses them for scoring. Only forests of a few megabytes are collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.vectors import from_matrix, to_matrix
from claimrisk.models.base import Model, TrainingSet
from claimrisk.models.growing import TrainingSample, packed_trees, build_tree_table
from claimrisk.models.nodes import LEAF, TreeLevel, TreeEnsemble
from claimrisk.models.splits import Binning, Impurity
from claimrisk.operators.joins import fits_broadcast
from claimrisk.operators.metrics import predict
from claimrisk.sources.scratch import materialize

# Gains below this are floating-point noise.
_MIN_GAIN = 1e-14
# Forests above this serialized size are shuffled to the scoring tasks instead of broadcast.
_MOST_SENT_BYTES = 8 * 2**20
# Each tree is deserialized once per chunk of this many batches.
_BATCHES_PER_CHUNK = 8
# Number of binned rows that stay in the CPU cache while all their candidate features are read.
_ROWS_AT_ONCE = 2_048


def prune_levels(levels: Sequence[TreeLevel]) -> Iterator[TreeLevel]:
    """Collapse each subtree whose leaves all predict the same label into a leaf, as MLlib does."""
    splits_by_level = [np.flatnonzero(level.feature != LEAF) for level in levels]
    for level, splits, children in reversed(
        [*zip(levels, splits_by_level, levels[1:])]
    ):
        predictions = np.where(children.feature == LEAF, children.value > 0.5, np.nan)
        level.feature[splits[predictions[::2] == predictions[1::2]]] = LEAF
    is_reachable = np.ones(1, bool)
    for level, splits in zip(levels, splits_by_level):
        is_leaf = level.feature == LEAF
        yield TreeLevel(
            *(arr[is_reachable] for arr in level._replace(value=level.value * is_leaf))
        )
        is_reachable = np.repeat(~is_leaf[splits], 2)


class HistogramSplitter:
    """Finds splits from per-label histograms of binned features."""

    def __init__(self, binning: Binning, impurity: Impurity) -> None:
        self._impurity = impurity
        self.bins = max(map(len, binning.cuts)) + 1
        self._cuts = np.array(
            [[*edges, *[0.0] * (self.bins - len(edges))] for edges in binning.cuts]
        )

    def level(
        self, sizes: np.ndarray, candidates: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> TreeLevel:
        """Build a tree level, splitting each node at the best bin among its ``candidates``.

        ``sizes`` holds each node's label counts. A candidate pairs one feature per node with a
        histogram that has one row per label and the bins of all nodes concatenated.
        """
        num_nodes = sizes.shape[1]
        level = TreeLevel(
            np.full(num_nodes, LEAF),
            *np.zeros((2, num_nodes)),
            self._impurity.share(sizes),
        )
        for features, counts in candidates:
            self._improve(level, sizes, features, counts)
        return level

    def unbinned(self, level: TreeLevel, sizes: np.ndarray) -> TreeLevel:
        """Return the level with bins converted to thresholds and gains scaled by node weight."""
        thresholds = self._cuts[level.feature, level.threshold.astype(np.int64)]
        gains = (level.gain * self._impurity.weight(sizes)).astype(np.float32)
        return TreeLevel(level.feature.astype(np.int32), thresholds, gains, level.value)

    def _improve(
        self,
        level: TreeLevel,
        sizes: np.ndarray,
        features: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Update each node's split in place if its candidate in ``features`` has a higher gain."""
        nonempty_bins = np.flatnonzero(counts[0] + counts[1])
        node_idx, bins = np.divmod(nonempty_bins, self.bins)
        offsets = sizes.cumsum(axis=1) - sizes
        left_sizes = counts.take(nonempty_bins, axis=1).cumsum(axis=1) - offsets.take(
            node_idx, axis=1
        )
        split_idx = np.flatnonzero(np.diff(node_idx) == 0)
        node_idx = node_idx.take(split_idx)
        bins = bins.take(split_idx)
        gains = self._impurity.gain(
            sizes.take(node_idx, axis=1), left_sizes.take(split_idx, axis=1)
        )
        best_gains = level.gain + _MIN_GAIN
        np.maximum.at(best_gains, node_idx, gains)
        best_idx = np.flatnonzero(gains == best_gains.take(node_idx))
        nodes, first_idx = np.unique(node_idx.take(best_idx), return_index=True)
        level.feature[nodes], level.gain[nodes] = features[nodes], best_gains[nodes]
        level.threshold[nodes] = bins[best_idx[first_idx]]


class BinnedTreeBuilder(HistogramSplitter):
    """Builds classification trees on a sample whose vectors hold bin indices from ``binning``."""

    def __init__(
        self, sample: TrainingSample, binning: Binning, impurity: Impurity
    ) -> None:
        super().__init__(binning, impurity)
        self._sample = sample

    def _tried_bins(
        self, rows: np.ndarray, nodes: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return each row's bins for its node's candidate features, shaped (candidates, rows)."""
        vectors = self._sample.vectors
        bins = np.empty((len(features), len(rows)), vectors.dtype)
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            chunk = slice(start, start + _ROWS_AT_ONCE)
            flat_idx = (
                features.take(nodes[chunk], axis=1) + rows[chunk] * vectors.shape[1]
            )
            bins[:, chunk] = vectors.ravel()[flat_idx]
        return bins

    def tree(
        self,
        row_weights: np.ndarray,
        max_depth: int,
        max_features: int,
        rng: np.random.Generator,
    ) -> TreeEnsemble:
        """Build a tree on weighted rows, sampling ``max_features`` candidate features per node.

        Only leaves have a value. Gains are scaled by node weight.
        """
        vectors, rows = self._sample.vectors, np.flatnonzero(row_weights)
        labels, row_weights = self._sample.labels[rows].astype(np.int64), row_weights[
            rows
        ].astype(float)
        nodes, num_nodes, levels = np.zeros_like(rows), 1, []
        while num_nodes:
            cells = labels * num_nodes + nodes
            sizes = np.bincount(cells, row_weights, 2 * num_nodes).reshape(2, num_nodes)
            features = np.zeros((0, num_nodes), np.int64)
            if len(levels) < max_depth:
                features = (
                    rng.random((num_nodes, vectors.shape[1]))
                    .argsort()
                    .T[:max_features]
                    .copy()
                )
            cells *= self.bins
            flat_idx = (
                cells + bins for bins in self._tried_bins(rows, nodes, features)
            )
            counts = (
                np.bincount(idx, row_weights, 2 * num_nodes * self.bins)
                for idx in flat_idx
            )
            level = self.level(
                sizes, zip(features, (hist.reshape(2, -1) for hist in counts))
            )
            levels.append(self.unbinned(level, sizes))
            active_idx, nodes = level.descend(vectors, rows, nodes)
            rows, labels, row_weights = (
                arr.take(active_idx) for arr in (rows, labels, row_weights)
            )
            num_nodes = 2 * np.count_nonzero(level.feature != LEAF)
        return TreeEnsemble.of_levels([*prune_levels(levels)])


def _average_tree_scores(
    serialized_trees: Sequence[bytes], columns: Sequence[pa.Array]
) -> list[pa.Array]:
    """Return the mean tree scores for each vector column, deserializing one tree at a time."""
    matrices = [to_matrix(column) for column in columns]
    totals = [np.zeros(len(matrix)) for matrix in matrices]
    for tree in map(TreeEnsemble.unpacked, serialized_trees):
        for total, matrix in zip(totals, matrices):
            total += tree.values(matrix)[0]
    return [pa.array(total / len(serialized_trees)) for total in totals]


def _score_with_broadcast(
    rows: DataFrame, serialized_trees: Sequence[bytes]
) -> DataFrame:
    @F.arrow_udf("double")
    def score_batches(features: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in itertools.batched(features, _BATCHES_PER_CHUNK):
            yield from _average_tree_scores(serialized_trees, columns)

    return rows.withColumn("score", score_batches("features"))


def _score_with_shuffle(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """Replicate the trees to every partition, sorted first so rows can be scored as a stream."""
    num_tasks = rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.withColumn("score", F.lit(None).cast("double"))
    output_cols = rows.columns

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_records = []

        def consume_trees(batch: pa.RecordBatch) -> pa.RecordBatch:
            tree_records.extend(
                tuple(tree.values()) for tree in batch["_tree"].drop_null().to_pylist()
            )
            return batch.slice(len(batch) - batch["_tree"].null_count).select(
                output_cols
            )

        for chunk in itertools.batched(
            filter(len, map(consume_trees, batches)), _BATCHES_PER_CHUNK
        ):
            serialized_trees = [tree for *_, tree in sorted(tree_records)]
            for batch, scores in zip(
                chunk,
                _average_tree_scores(serialized_trees, [b["features"] for b in chunk]),
            ):
                yield batch.set_column(output_cols.index("score"), "score", scores)

    replicated = trees.selectExpr(
        "struct(part, place, tree) AS _tree",
        f"explode(sequence(0, {num_tasks - 1})) AS _task",
    )
    keyed_rows = rows.withColumn("_task", F.pmod(F.hash("provider"), F.lit(num_tasks)))
    partitioned = keyed_rows.unionByName(
        replicated, allowMissingColumns=True
    ).repartitionById(num_tasks, "_task")
    trees_first = partitioned.sortWithinPartitions(F.isnull("_tree"))
    return trees_first.mapInArrow(
        score_partition, partitioned.select(output_cols).schema
    )


@dataclass(frozen=True)
class LargeForestModel(Model):
    """Averages the leaf values of ``trees``, a materialized ``build_tree_table`` result."""

    trees: DataFrame
    width: int

    def score(self, rows: DataFrame) -> DataFrame:
        if fits_broadcast(self.trees, _MOST_SENT_BYTES):
            return predict(_score_with_broadcast(rows, packed_trees(self.trees)))
        return predict(_score_with_shuffle(rows, self.trees))

    def importances(self) -> Sequence[float]:
        """Average each feature's normalized impurity decrease over trees; all 0 if none splits."""
        num_features = self.width

        @F.arrow_udf("array<double>")
        def compute_importances(serialized_trees: pa.Array) -> pa.Array:
            importances = np.zeros((len(serialized_trees), num_features))
            for row, tree in zip(
                importances, map(TreeEnsemble.unpacked, serialized_trees.to_pylist())
            ):
                is_split = tree.feature != LEAF
                gains = np.bincount(
                    tree.feature[is_split], tree.gain[is_split], num_features
                )
                row += gains / (gains.sum() or 1)
            return from_matrix(importances)

        per_tree = sorted(
            self.trees.select("part", "place", compute_importances("tree")).collect()
        )
        importances = sum((values for *_, values in per_tree), np.zeros(num_features))
        return (importances / (importances.sum() or 1)).tolist()


def fit_large_forest(
    sample: TrainingSet,
    binning: Binning,
    impurity: Impurity,
    trees: int,
    max_depth: int,
    seed: int,
) -> LargeForestModel:
    """Train each tree on its own bootstrap sample, with sqrt(feature count) candidates per node."""
    max_features = math.ceil(math.sqrt(sample.width))
    bin_dtype = np.min_scalar_type(max(map(len, binning.cuts)))

    def train_trees(binned: TrainingSample, tree_ids: range) -> Iterator[TreeEnsemble]:
        builder = BinnedTreeBuilder(binned, binning, impurity)
        num_rows = len(binned.labels)
        for tree_id in tree_ids:
            rng = np.random.default_rng([seed % 2**64, tree_id])
            row_weights = np.bincount(
                rng.integers(num_rows, size=num_rows), minlength=num_rows
            )
            yield builder.tree(row_weights, max_depth, max_features, rng)

    table = build_tree_table(
        sample, trees, train_trees, lambda rows: binning.numbers(rows).astype(bin_dtype)
    )
    return LargeForestModel(materialize(table, "trees"), sample.width)
