"""Train a single classification tree on a full table using exact split finding.

Large nodes are split level by level across the cluster, using cumulative label counts for each
feature. Once a node fits in one task, that task builds its entire subtree (Panda et al. 2009).
Both phases use the same split rule, so the tree does not depend on the cutoff between them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.errors import InputError
from claimrisk.functions.vectors import to_matrix
from claimrisk.models.base import BALANCED, ClassWeights, resolve_weights
from claimrisk.models.nodes import LEAF
from claimrisk.models.splits import (
    GAIN_TOLERANCE,
    ExactTreeBuilder,
    Impurity,
    midpoints,
)
from claimrisk.operators.joins import broadcast_if_small
from claimrisk.operators.sampling import count_by_class
from claimrisk.sources.scratch import materialize

_NODE_SCHEMA = "node bigint, size_0 bigint, size_1 bigint, position int, threshold double, gain double"
_MAX_DEPTH = 62

# Row count per (cell, feature value), where cell = 2 * node + label.
_COUNTS_DTYPE = np.dtype([("cell", "int64"), ("value", "float64"), ("size", "int64")])
_ROWS_PER_RANGE = 500_000
_SAMPLES_PER_RANGE = 100
_BATCHES_PER_CHUNK = 8


def _count_labels(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.expr(f"count_if(label = {n}) AS size_{n}") for n in (0, 1))
    )


def _compute_range_bounds(
    rows: DataFrame, num_rows: int, num_features: int
) -> list[np.ndarray]:
    """Estimate equal-frequency range bounds per feature. The bounds do not affect the tree."""
    if (num_ranges := math.ceil(num_rows / _ROWS_PER_RANGE)) < 2:
        return [np.zeros(0)] * num_features
    sample = rows.select("features").sample(
        min(_SAMPLES_PER_RANGE * num_ranges / num_rows, 1.0), seed=0
    )
    ordered = np.sort(to_matrix(sample.toArrow()["features"]), axis=0)
    return [
        *map(
            np.unique, ordered[np.arange(1, num_ranges) * len(ordered) // num_ranges].T
        )
    ]


def _count_by_value(
    cells: np.ndarray, cell_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Count rows per (cell, value) and return ``_COUNTS_DTYPE`` records sorted by value."""
    distinct, ranks = np.unique(values, return_inverse=True)
    keys, sizes = np.unique(ranks * len(cells) + cell_idx, return_counts=True)
    counts, (ranks, cell_idx) = np.empty(len(keys), _COUNTS_DTYPE), np.divmod(
        keys, len(cells)
    )
    counts["cell"], counts["value"], counts["size"] = (
        cells[cell_idx],
        distinct[ranks],
        sizes,
    )
    return counts


def _collapse_counts(*parts: np.ndarray) -> np.ndarray:
    """Sum value-sorted counts into one record per cell, keeping the cell's minimum value."""
    counts = np.concatenate(parts)
    _, first_idx, cell_idx = np.unique(
        counts["cell"], return_index=True, return_inverse=True
    )
    totals = counts[first_idx]
    totals["size"] = np.bincount(cell_idx, counts["size"])
    return totals


def _partition_counts(counts: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Serialize each range's counts, along with per-cell totals for the ranges below and above."""
    parts = np.split(counts, counts["value"].searchsorted(bounds, "right"))
    empty = counts[:0]
    below = itertools.accumulate(parts[:-1], _collapse_counts, initial=empty)
    above = itertools.accumulate(
        parts[:0:-1], lambda acc, part: _collapse_counts(part, acc), initial=empty
    )
    return [
        np.concatenate(segments).tobytes()
        for segments in zip(below, parts, [*above][::-1])
    ]


def _find_best_splits(
    counts: np.ndarray, bounds: np.ndarray, range_id: int, impurity: Impurity
) -> dict[str, np.ndarray]:
    """Return each node's highest-gain splits, including ties, whose left value is in the range."""
    counts = counts[np.lexsort((counts["value"], counts["cell"] >> 1))]
    nodes, starts, node_idx = np.unique(
        counts["cell"] >> 1, return_index=True, return_inverse=True
    )
    values = counts["value"]
    sizes = counts["size"] * (counts["cell"] & 1 == [[0], [1]])
    is_candidate = (
        (values[:-1] != values[1:]) & ~np.isnan(values[:-1]) & (np.diff(node_idx) == 0)
    )
    split_idx = np.flatnonzero(
        is_candidate & (bounds.searchsorted(values[:-1]) == range_id)
    )
    node_idx = node_idx[split_idx]
    totals = np.add.reduceat(sizes, starts, axis=1)
    left_sizes = (
        sizes.cumsum(axis=1)[:, split_idx]
        - (totals.cumsum(axis=1) - totals)[:, node_idx]
    )
    gains = impurity.gain(totals[:, node_idx], left_sizes)
    best_gains = np.full(len(nodes), -np.inf)
    np.maximum.at(best_gains, node_idx, gains)
    is_best = gains >= best_gains[node_idx] - GAIN_TOLERANCE
    thresholds = midpoints(values[split_idx[is_best]], values[split_idx[is_best] + 1])
    return {
        "node": nodes[node_idx[is_best]],
        "threshold": thresholds,
        "gain": gains[is_best],
    }


def _best_splits(
    rows: DataFrame, bounds: Sequence[np.ndarray], impurity: Impurity
) -> DataFrame:
    """Return the best split's position, threshold and gain per node with a non-constant feature.

    The search is partitioned by feature and value range, so one shuffle covers a whole tree level.
    """

    def count_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(filter(len, batches), _BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            cells = 2 * table["node"].to_numpy() + table["label"].to_numpy()
            cells, cell_idx = np.unique(cells, return_inverse=True)
            for position, values in enumerate(to_matrix(table["features"]).T):
                parts = _partition_counts(
                    _count_by_value(cells, cell_idx, values), bounds[position]
                )
                keys = {
                    "position": [position] * len(parts),
                    "stretch": range(len(parts)),
                }
                yield pa.record_batch(keys | {"counts": parts})

    def find_range_splits(parts: pa.Table) -> pa.Table:
        (position, *_), (range_id, *_), serialized_counts = parts.to_pydict().values()
        counts = np.frombuffer(b"".join(serialized_counts), _COUNTS_DTYPE)
        splits = _find_best_splits(counts, bounds[position], range_id, impurity)
        return pa.table(
            splits | {"position": np.full(len(splits["node"]), position, np.int32)}
        )

    best_gain = F.max("gain").over(Window.partitionBy("node"))
    return (
        rows.mapInArrow(
            count_by_range, "position bigint, stretch bigint, counts binary"
        )
        .groupBy("position", "stretch")
        .applyInArrow(
            find_range_splits,
            "node bigint, threshold double, gain double, position int",
        )
        .groupBy("node", "gain")
        .agg(F.min(F.struct("position", "threshold")).alias("cut"))
        .withColumn("is_tied", F.col("gain") >= best_gain - GAIN_TOLERANCE)
        .filter("is_tied")
        .groupBy("node")
        .agg(
            F.expr(
                "min(struct(cut.position, cut.threshold, greatest(gain, 0) AS gain)) AS best"
            )
        )
        .select("node", "best.*")
    )


def _build_subtree(rows: pa.Table, impurity: Impurity, max_depth: int) -> pa.Table:
    vectors = to_matrix(rows["features"])
    root_id = rows["node"][0].as_py()
    level_tables = []
    levels = ExactTreeBuilder(vectors, rows["label"].to_numpy()).levels(
        np.ones(len(rows), np.int64),
        impurity,
        max_depth + 1 - root_id.bit_length(),
        lambda num_nodes: np.indices((vectors.shape[1], num_nodes))[0],
    )
    node_ids = np.array([root_id])
    for level, sizes in levels:
        is_leaf = level.feature == LEAF
        columns = {
            "node": node_ids,
            **{
                f"size_{label}": size.astype(np.int64)
                for label, size in enumerate(sizes)
            },
            "position": pa.array(level.feature, pa.int32(), mask=is_leaf),
            "threshold": pa.array(level.threshold, mask=is_leaf),
            "gain": pa.array(level.gain / impurity.weight(sizes), mask=is_leaf),
        }
        level_tables.append(pa.table(columns))
        node_ids = (2 * node_ids[~is_leaf, None] + [0, 1]).ravel()
    return pa.concat_tables(level_tables)


@dataclass(frozen=True)
class ExactTree:
    """A tree that splits every impure node with a non-constant feature, down to ``max_depth``.

    A non-root node with at most ``task_rows`` rows has its subtree built in a single task.
    """

    criterion: str = "entropy"
    max_depth: int = 29
    class_weights: ClassWeights = BALANCED
    task_rows: int = 20_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= _MAX_DEPTH:
            raise InputError(f"node numbers allow a depth from 0 to {_MAX_DEPTH}")

    def _grow(
        self, rows: DataFrame, bounds: list[np.ndarray], impurity: Impurity
    ) -> DataFrame:
        node_dfs = []
        subtree_inputs = []
        max_depth = self.max_depth
        for depth in range(max_depth + 1):
            large_nodes = _count_labels(rows, "node").filter(
                f"node = 1 OR size_0 + size_1 > {self.task_rows}"
            )
            large_nodes = materialize(large_nodes, "large-nodes")
            if large_nodes.isEmpty():
                subtree_inputs.append(rows)
                break
            subtree_inputs.append(rows.join(large_nodes, "node", "left_anti"))
            impure_nodes = large_nodes.filter(
                f"size_0 > 0 AND size_1 > 0 AND {depth} < {max_depth}"
            )
            splits = _best_splits(
                rows.join(impure_nodes, "node", "left_semi"), bounds, impurity
            )
            splits = materialize(splits, "splits")
            node_dfs.append(large_nodes.join(splits, "node", "left"))
            child_rows = rows.join(broadcast_if_small(splits), "node").selectExpr(
                "2 * node + int(features[position] > threshold) AS node",
                "label",
                "features",
            )
            rows = materialize(child_rows, "node-rows")
        small_nodes = reduce(DataFrame.union, subtree_inputs).groupBy("node")
        node_dfs.append(
            small_nodes.applyInArrow(
                lambda group: _build_subtree(group, impurity, max_depth), _NODE_SCHEMA
            )
        )
        return reduce(DataFrame.unionByName, node_dfs)

    def nodes(self, rows: DataFrame, feature_names: Sequence[str]) -> DataFrame:
        """Train the tree on the ``label`` and ``features`` columns and return one row per node.

        The root is ``node`` 1. Node k routes rows with ``feature`` <= ``threshold`` to 2k and the
        rest to 2k + 1; both columns and ``gain`` are null for leaves. Ties in gain are broken by
        feature name, then by lowest threshold. ``score`` is the weighted fraction of label 1 in
        the node. Empty input returns an empty DataFrame.
        """
        class_counts = count_by_class(rows)
        impurity = Impurity(
            self.criterion, resolve_weights(self.class_weights, class_counts)
        )
        sorted_features = ", ".join(
            f"features[{feature_names.index(name)}]" for name in sorted(feature_names)
        )
        root_rows = rows.filter("label IN (0, 1)").selectExpr(
            "1L AS node", "label", f"array({sorted_features}) AS features"
        )
        sizes = F.col("size_0"), F.col("size_1")
        bounds = _compute_range_bounds(
            root_rows, sum(class_counts.values()), len(feature_names)
        )
        return self._grow(root_rows, bounds, impurity).select(
            "node",
            (F.length(F.bin("node")) - 1).alias("depth"),
            F.get(F.lit(sorted(feature_names)), F.col("position")).alias("feature"),
            *("threshold", "gain"),
            (sizes[0] + sizes[1]).alias("provider_count"),
            sizes[1].alias("flagged_providers"),
            impurity.share(sizes).alias("score"),
        )


def extract_screening_rules(nodes: DataFrame) -> DataFrame:
    """Return each leaf of the materialized ``nodes`` with its decision path as ``rule``."""
    leaves = nodes.filter("feature IS NULL").drop("feature", "threshold", "gain")
    ancestors = leaves.selectExpr("*", "explode(sequence(0, depth)) AS up").selectExpr(
        "*",
        "shiftright(node, up + 1) AS parent",
        "shiftright(node, up) % 2 = 0 AS is_left",
    )
    splits = nodes.selectExpr("node AS parent", "feature", "threshold")
    condition = F.expr(
        "feature || if(is_left, ' <= ', ' > ') || threshold AS condition"
    )
    path = F.sort_array(F.collect_list(F.struct("parent", condition)))["condition"]
    rule = F.coalesce(F.nullif(F.array_join(path, " AND "), F.lit("")), F.lit("true"))
    return (
        ancestors.join(splits, "parent", "left")
        .groupBy(leaves.columns)
        .agg(rule.alias("rule"))
    )
