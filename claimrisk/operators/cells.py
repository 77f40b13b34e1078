"""Partition vectors into Voronoi cells around a few pivots, and route queries to those cells.

Distances to the pivots determine which cells can contain a point near a query (Lu et al. 2012).
Skewed cells are salted on both sides: points are hashed into blocks and queries into lanes, so each
task processes (cell, block, lane) tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimrisk.functions.draws import DEFAULT_SEED, random_fraction
from claimrisk.functions.vectors import squared_distances, squared_norms, to_matrix
from claimrisk.operators.ranking import top_rows
from claimrisk.operators.tile_search import DISTANCE_TOLERANCE
from claimrisk.sources.scratch import materialize

_MAX_MATRIX_ENTRIES = 2_000_000
_SAMPLE_PER_CELL = 16
_KMEANS_ITERATIONS = 4


def in_chunks(
    batches: Iterator[pa.RecordBatch], columns: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of their distance matrix against ``columns`` vectors."""
    step = max(1, _MAX_MATRIX_ENTRIES // columns)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


class Cells(NamedTuple):
    """Each cell's pivot, point count and radius (distance from the pivot to its farthest point)."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def closest(self, vectors: np.ndarray, num_probes: int, k: int) -> np.ndarray:
        """Mask each vector's ``num_probes`` nearest cells, adding more to cover ``k`` points."""
        order = np.argsort(squared_distances(vectors, self.pivots), axis=1)
        preceding_counts = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        is_selected = (preceding_counts < k) | (np.arange(len(self.sizes)) < num_probes)
        mask = np.empty(order.shape, dtype=bool)
        np.put_along_axis(mask, order, is_selected, axis=1)
        return mask

    def to_borders(
        self, vectors: np.ndarray, cell_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Lower-bound each vector's distance to the hyperplanes between its cell and the others."""
        distances = squared_distances(vectors, self.pivots)
        cell_ids = distances.argmin(axis=1) if cell_ids is None else cell_ids
        pivot = self.pivots[cell_ids]
        scale = (squared_norms(vectors) + squared_norms(pivot))[
            :, None
        ] + squared_norms(self.pivots)
        tolerance = DISTANCE_TOLERANCE * scale + np.finfo(float).tiny
        margins = (
            distances
            - np.take_along_axis(distances, cell_ids[:, None], axis=1)
            - tolerance
        )
        # Rounding may put a vector just across a boundary. Conservatively treat it as well across.
        pivot_distances = squared_distances(pivot, self.pivots) + np.copysign(
            tolerance, margins
        )
        with np.errstate(divide="ignore"):
            return margins / (2 * np.sqrt(np.maximum(pivot_distances, 0)))

    def within(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of cells that may contain a point within each vector's distance bound."""
        bounds = (1 + DISTANCE_TOLERANCE) * bounds[:, None]
        tol = DISTANCE_TOLERANCE * (
            squared_norms(vectors)[:, None] + squared_norms(self.pivots)
        )
        overlaps = (
            squared_distances(vectors, self.pivots) - tol <= (bounds + self.radii) ** 2
        )
        return overlaps & (self.to_borders(vectors) <= bounds)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit up to ``num_pivots`` centroids with a few k-means steps. Exact results are unaffected."""
    pivots = sample[:num_pivots]
    parts = np.array_split(
        sample, math.ceil(len(sample) * num_pivots / _MAX_MATRIX_ENTRIES)
    )
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [squared_distances(part, pivots).argmin(axis=1) for part in parts]
        )
        _, cell_ids, sizes = np.unique(nearest, return_inverse=True, return_counts=True)
        pivots = np.column_stack(
            [np.bincount(cell_ids, values) / sizes for values in sample.T]
        )
    return pivots


def _limit_duplicate_points(points: DataFrame, max_duplicates: int) -> DataFrame:
    """Keep the ``max_duplicates`` lowest provider ids for each distinct feature vector.

    A count by hash alone detects whether any vector can exceed the limit.
    """
    features_hash = F.xxhash64("features")
    if (
        points.groupBy(features_hash)
        .count()
        .filter(F.col("count") > max_duplicates)
        .isEmpty()
    ):
        return points
    return top_rows(points, [features_hash, "features"], ["provider"], max_duplicates)


def mask_to_index_lists(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true entries in each row of a boolean matrix."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


@dataclass(frozen=True)
class CellIndex:
    """Materialized ``points`` with their ``cell``, ``block`` and per-cell block count, ``blocks``.

    ``shared`` broadcasts ``Cells`` as a plain tuple, which executors can read without this package.
    """

    points: DataFrame
    shared: Broadcast[tuple]
    tile_rows: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        num_points: int,
        num_cells: int,
        max_duplicates: int,
        tile_rows: int,
    ) -> CellIndex:
        """Build the index, keeping only the ``max_duplicates`` lowest ids per distinct vector."""
        sc = points.sparkSession.sparkContext
        random_col = random_fraction(DEFAULT_SEED, "pivots", "provider").alias("draw")
        sample_fraction = _SAMPLE_PER_CELL * (num_cells + 2) / num_points
        sample = points.select(random_col, "features").filter(
            F.col("draw") < sample_fraction
        )
        sample = to_matrix(sample.toArrow().sort_by("draw")["features"])
        pivots = sc.broadcast(_fit_pivots(sample, num_cells))

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in in_chunks(batches, len(pivots.value)):
                vectors = to_matrix(chunk["features"])
                cell_ids = squared_distances(vectors, pivots.value).argmin(axis=1)
                distances = np.sqrt(squared_norms(vectors - pivots.value[cell_ids]))
                chunk = chunk.append_column("cell", pa.array(cell_ids, pa.int32()))
                yield chunk.append_column("reach", pa.array(distances))

        capped_df = _limit_duplicate_points(points, max_duplicates).select(
            "provider", "features"
        )
        schema = "provider string, features array<double>, cell int, reach double"
        assigned_df = materialize(capped_df.mapInArrow(assign_cells, schema), "cells")
        sizes, radii = np.zeros((2, len(pivots.value)))
        cell_stats = assigned_df.groupBy("cell").agg(F.count("*"), F.max("reach"))
        for cell, size, radius in cell_stats.collect():
            sizes[cell], radii[cell] = size, radius
        num_blocks = F.lit(np.ceil(sizes / tile_rows).astype(np.int32))[F.col("cell")]
        indexed_df = assigned_df.select(
            "provider", "features", "cell", num_blocks.alias("blocks")
        )
        indexed_df = indexed_df.withColumn(
            "block", F.expr("int(pmod(xxhash64(provider), blocks))")
        )
        return cls(indexed_df, sc.broadcast((pivots.value, sizes, radii)), tile_rows)

    def route(
        self,
        rows: DataFrame,
        select_cells: Callable[[Cells, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Materialize the rows with the non-empty ``cells`` that ``select_cells`` picks for each."""
        cells_broadcast = self.shared

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = Cells(*cells_broadcast.value)
            for chunk in in_chunks(batches, len(cells.sizes)):
                mask = select_cells(cells, chunk) & (cells.sizes > 0)
                yield chunk.append_column("cells", mask_to_index_lists(mask))

        schema = f"{rows.schema.toNullable().toDDL()}, cells array<int>"
        return materialize(rows.mapInArrow(add_cells, schema), "routes")

    def meet(
        self,
        routes: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        only: str = "true",
    ) -> DataFrame:
        """Cogroup the routed queries with the indexed points and apply ``func`` to each tile.

        Each query is replicated to every ``block`` of every ``cell`` it is routed to, then filtered
        by the SQL predicate ``only``.
        """
        probes = routes.withColumn("cell", F.explode("cells")).drop("cells")
        lanes = probes.groupBy("cell").agg(
            F.ceil(F.count("*") / self.tile_rows).alias("lanes")
        )
        # The layout has only one row per cell, so it is small enough to broadcast.
        layout = F.broadcast(
            lanes.join(self.points.select("cell", "blocks").distinct(), "cell")
        )

        def to_tiles(df: DataFrame, block: str, lane: str) -> DataFrame:
            columns = (f"{name} AS {name}" for name in df.columns if name != "block")
            return df.join(layout, "cell").selectExpr(
                *columns, f"{block} block", f"{lane} lane"
            )

        def group_tiles(df: DataFrame) -> GroupedData:
            return df.groupBy("cell", "block", "lane")

        lane_expr = "pmod(xxhash64(provider), lanes)"
        queries = to_tiles(probes, "explode(sequence(0, blocks - 1))", lane_expr)
        points = to_tiles(
            self.points.drop("blocks"), "block", "explode(sequence(0, lanes - 1))"
        )
        return (
            group_tiles(queries.filter(only))
            .cogroup(group_tiles(points))
            .applyInArrow(func, schema)
        )
