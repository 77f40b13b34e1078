"""Euclidean nearest-neighbour joins that avoid comparing all pairs.

Each query first gets an upper bound on its neighbour distance, from its closest cells or from
hints. It then probes only the cells within that bound (see ``cells``), where bounds on a few
principal axes prune nearly all points (see ``tile_search``). Pruning never drops a true neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.vectors import to_matrix
from claimrisk.operators.cells import CellIndex, Cells, in_chunks
from claimrisk.operators.joins import lookup_join
from claimrisk.operators.ranking import top_rows
from claimrisk.operators.tile_search import DISTANCE_TOLERANCE, TopKMatches, Tile
from claimrisk.sources.literals import empty_table
from claimrisk.sources.scratch import materialize

TILE_ROWS = 20_000

# Limit the data that is collected and broadcast: a few points per cell and, in a self-join, one
# value per pair of cells.
_MAX_CELLS, _MAX_PAIRED_CELLS = 16_384, 2_048
_MATCH_SCHEMA = "provider string, neighbour string, distance double"
_ARROW_MATCH_SCHEMA = pa.schema(
    {"provider": "string", "neighbour": "string", "distance": "double"}
)
_NO_CELLS = "CAST(array() AS array<int>)"


@dataclass(frozen=True)
class SearchMetrics:
    """Accumulators that count the pairs evaluated at each stage of the tile search."""

    bounded: Accumulator[int]
    sharpened: Accumulator[int]
    measured: Accumulator[int]

    @classmethod
    def counting(cls, spark: SparkSession) -> SearchMetrics:
        return cls(*(spark.sparkContext.accumulator(0) for _ in fields(cls)))

    def add(self, tile: Tile) -> None:
        self.bounded.add(tile.bounded)
        self.sharpened.add(tile.sharpened)
        self.measured.add(tile.measured)


def _build_match_table(
    top_k: TopKMatches, queries: pa.Table, points: pa.Table
) -> pa.Table:
    query_indices, point_indices, distances = top_k.best()
    ids = queries["provider"].take(query_indices), points["provider"].take(
        point_indices
    )
    return pa.table([*ids, distances], schema=_ARROW_MATCH_SCHEMA)


def _best(matches: DataFrame, k: int) -> DataFrame:
    ranked_matches = top_rows(matches, ["provider"], ["distance", "neighbour"], k)
    return ranked_matches.select("provider", "place", "neighbour", "distance")


def _with_bounds(df: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add ``bound``: the distance to each row's ``k``-th match, or infinity if it has fewer."""
    distances = F.sort_array(F.collect_list("distance"))
    bounds = matches.groupBy("provider").agg(F.get(distances, k - 1).alias("bound"))
    return df.join(bounds, "provider", "left").fillna(math.inf, "bound")


def _probe_cells(
    index: CellIndex, routed_queries: DataFrame, k: int, metrics: SearchMetrics | None
) -> DataFrame:
    """Find each query's top ``k`` matches in every block of the cells it is routed to."""

    def search_block(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not len(queries) or not len(points):
            return _ARROW_MATCH_SCHEMA.empty_table()
        points = points.sort_by("provider")
        tile = Tile(to_matrix(points["features"]))
        top_k = tile.search(
            to_matrix(queries["features"]), queries["bound"].to_numpy(), k
        )
        if metrics:
            metrics.add(tile)
        return _build_match_table(top_k, queries, points)

    return index.meet(
        routed_queries.select("provider", "features", "bound", "cells"),
        search_block,
        _MATCH_SCHEMA,
    )


def _match_hints(
    queries: DataFrame, points: DataFrame, hints: DataFrame, k: int
) -> DataFrame:
    """Compute the distances to each query's first ``k`` hinted neighbours present in ``points``."""
    # Hints cover all folds, so filter out most of them before the shuffle to join with the points.
    query_hints = hints.join(queries, "provider", "left_semi")
    valid_hints = lookup_join(
        query_hints,
        points.selectExpr("provider AS neighbour"),
        "neighbour",
        "left_semi",
    )
    ranked_hints = valid_hints.groupBy("provider", "neighbour").agg(
        F.min("place").alias("hinted")
    )
    top_hints = top_rows(ranked_hints, ["provider"], ["hinted", "neighbour"], k).join(
        queries, "provider"
    )
    pairs = lookup_join(top_hints, points.toDF("neighbour", "towards"), "neighbour")
    squared_diffs = (
        "zip_with(features, towards, (own, other) -> (own - other) * (own - other))"
    )
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    return pairs.selectExpr("provider", distance)


def _choose_cell_count(
    num_points: int, exact: bool, max_cells: int = _MAX_CELLS
) -> int:
    """Choose the number of index cells.

    Exact search uses larger cells because probing a cell costs more than comparing pairs in a tile.
    """
    return min(math.ceil(math.sqrt(num_points) / (8 if exact else 2)), max_cells)


def _mark_cells_to_probe(cells: Cells, queries: pa.RecordBatch) -> np.ndarray:
    probe_mask = cells.within(
        to_matrix(queries["features"]), queries["bound"].to_numpy()
    )
    query_indices = np.repeat(
        np.arange(len(queries)), queries["visited"].value_lengths()
    )
    probe_mask[query_indices, queries["visited"].flatten().to_numpy()] = False
    return probe_mask


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    exact: bool = True,
    tile_rows: int = TILE_ROWS,
    hints: DataFrame | None = None,
    metrics: SearchMetrics | None = None,
) -> DataFrame:
    """Return the ``k`` nearest points for each query, or all points if there are fewer.

    Both inputs have a unique ``provider`` and its ``features``. The result has ``provider``,
    ``place`` (1-based rank), ``neighbour`` and the exact ``distance``; ties go to the lower id. If
    ``exact`` is false, a few neighbours may be farther than the true nearest ones.

    ``hints`` is the result of an earlier search over more points or differently scaled features. It
    lets an exact search skip its first pass. Wrong or missing hints affect only the run time.
    """
    queries, points = (df.select("provider", "features") for df in (queries, points))
    num_points = points.count()
    if not num_points:
        return _best(empty_table(queries.sparkSession, _MATCH_SCHEMA), k)
    index = CellIndex.build(
        points, num_points, _choose_cell_count(num_points, exact), k, tile_rows
    )
    if exact and hints is not None:
        bounded_queries = _with_bounds(
            queries, _match_hints(queries, points, hints, k), k
        )
        routed_queries = index.route(
            bounded_queries.withColumn("visited", F.expr(_NO_CELLS)),
            _mark_cells_to_probe,
        )
        return _best(_probe_cells(index, routed_queries, k, metrics), k)

    num_probes = 1 if exact else max(4, math.ceil(math.log2(num_points) / 2))
    routed_queries = index.route(
        queries,
        lambda cells, batch: cells.closest(to_matrix(batch["features"]), num_probes, k),
    )
    initial_matches = _best(
        _probe_cells(
            index, routed_queries.withColumn("bound", F.lit(math.inf)), k, metrics
        ),
        k,
    )
    if not exact:
        return initial_matches
    initial_matches = materialize(initial_matches.drop("place"), "nearby")
    bounded_queries = _with_bounds(
        routed_queries.withColumnRenamed("cells", "visited"), initial_matches, k
    )
    return _best(
        initial_matches.union(
            _probe_cells(
                index, index.route(bounded_queries, _mark_cells_to_probe), k, metrics
            )
        ),
        k,
    )


def _match_within_blocks(
    index: CellIndex, k: int, metrics: SearchMetrics | None
) -> DataFrame:
    """Find each point's top ``k`` matches within its own block.

    A single task finds all of a point's matches, so it also assigns their ranks.
    """

    def search_block(points: pa.Table) -> pa.Table:
        points = points.sort_by("provider")
        tile = Tile(to_matrix(points["features"]))
        top_k = tile.among_themselves(k)
        if metrics:
            metrics.add(tile)
        query_indices = top_k.best()[0]
        ranks = pa.array(
            np.arange(1, len(query_indices) + 1)
            - query_indices.searchsorted(query_indices),
            pa.int32(),
        )
        return _build_match_table(top_k, points, points).add_column(1, "place", ranks)

    schema = "provider string, place int, neighbour string, distance double"
    return index.points.groupBy("cell", "block").applyInArrow(search_block, schema)


def _compute_overlap_depths(index: CellIndex) -> np.ndarray:
    """Compute how far the search bounds of each cell (row) extend into every other cell (column).

    Pairs of cells with no overlap have a depth of ``-inf``.
    """
    broadcast_cells = index.shared
    num_cells = len(Cells(*index.shared.value).sizes)

    def compute_partition_depths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = Cells(*broadcast_cells.value)
        max_depths = np.full((num_cells, num_cells), -np.inf)
        for chunk in in_chunks(batches, num_cells):
            vectors = to_matrix(chunk["features"])
            bounds = chunk["bound"].to_numpy()
            source_cells = chunk["cell"].to_numpy()
            depths = (1 + DISTANCE_TOLERANCE) * bounds[:, None] - cells.to_borders(
                vectors, source_cells
            )
            np.maximum.at(
                max_depths,
                source_cells,
                np.where(cells.within(vectors, bounds), depths, -np.inf),
            )
        pair_indices = np.flatnonzero(max_depths > -np.inf)
        yield pa.record_batch(
            {"pair": pair_indices, "depth": max_depths.ravel()[pair_indices]}
        )

    overlaps = index.points.mapInArrow(
        compute_partition_depths, "pair bigint, depth double"
    )
    overlaps = overlaps.groupBy("pair").agg(F.max("depth").alias("depth")).toArrow()
    depths = np.full((num_cells, num_cells), -np.inf)
    depths.flat[overlaps["pair"].to_numpy()] = overlaps["depth"].to_numpy()
    return depths


def _match_across_blocks(
    index: CellIndex, k: int, metrics: SearchMetrics | None
) -> DataFrame:
    """Find cross-block matches for points with a ``bound``, comparing each block pair only once.

    For each pair of cells, the one with the greater overlap depth is the source. Its points are
    routed to the target cell if their bounds overlap it, or if they are close enough to the
    boundary that they may fall within a target point's bound.
    """
    broadcast_depths = index.points.sparkSession.sparkContext.broadcast(
        _compute_overlap_depths(index)
    )

    def select_target_cells(cells: Cells, batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["features"])
        source_cells = batch["home"].to_numpy()
        outward_depths = broadcast_depths.value[source_cells]
        inward_depths = broadcast_depths.value[:, source_cells].T
        cell_ids = np.arange(len(cells.sizes))
        is_source = (outward_depths > inward_depths) | (
            outward_depths == inward_depths
        ) & (source_cells[:, None] < cell_ids)
        is_near_boundary = (inward_depths > -np.inf) & (
            cells.to_borders(vectors, source_cells) <= inward_depths
        )
        overlaps_target = cells.within(vectors, batch["bound"].to_numpy())
        return is_source & (overlaps_target | is_near_boundary) | (
            source_cells[:, None] == cell_ids
        )

    def search_block_pair(source_points: pa.Table, target_points: pa.Table) -> pa.Table:
        if not len(source_points) or not len(target_points):
            return _ARROW_MATCH_SCHEMA.empty_table()
        source_points, target_points = source_points.sort_by(
            "provider"
        ), target_points.sort_by("provider")
        source_top_k, target_top_k = (
            TopKMatches(points["bound"].to_numpy(), k)
            for points in (source_points, target_points)
        )
        source_tile, target_tile = (
            Tile(to_matrix(points["features"]))
            for points in (source_points, target_points)
        )
        target_tile.exchange(source_tile, source_top_k, target_top_k)
        if metrics:
            metrics.add(source_tile)
            metrics.add(target_tile)
        return pa.concat_tables(
            [
                _build_match_table(source_top_k, source_points, target_points),
                _build_match_table(target_top_k, target_points, source_points),
            ]
        )

    queries = index.points.selectExpr(
        "provider", "features", "bound", "cell home", "block home_block"
    )
    block_filter = "cell != home OR block > home_block"
    return index.meet(
        index.route(queries, select_target_cells),
        search_block_pair,
        _MATCH_SCHEMA,
        block_filter,
    )


def _match_duplicate_points(
    points: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """Find matches for points excluded from the index for having more than ``k`` duplicates."""
    ids = F.sort_array(F.collect_list("provider")).alias("ids")
    duplicate_groups = (
        indexed_points.groupBy("features").agg(ids).filter(F.size("ids") > k)
    )
    unindexed_points = lookup_join(points, duplicate_groups, "features").filter(
        F.col("provider") > F.col("ids")[k]
    )
    return unindexed_points.selectExpr("provider", f"explode(slice(ids, 1, {k}))", "0D")


def knn_self_join(
    points: DataFrame,
    k: int,
    exact: bool = True,
    tile_rows: int = TILE_ROWS,
    metrics: SearchMetrics | None = None,
) -> DataFrame:
    """Return each point's ``k`` nearest other points, with the ``nearest_neighbours`` schema.

    The join is symmetric: each pair is evaluated once and its distance is used for both points. If
    ``exact`` is false, points are compared only within their own block and may get fewer or farther
    neighbours.
    """
    points = points.select("provider", "features")
    num_points = points.count()
    if num_points < 2:
        return _best(empty_table(points.sparkSession, _MATCH_SCHEMA), k)
    num_cells = _choose_cell_count(num_points, True, _MAX_PAIRED_CELLS)
    index = CellIndex.build(points, num_points, num_cells, k + 1, tile_rows)
    matches = _match_within_blocks(index, k, metrics)
    if not exact:
        return matches
    matches = materialize(matches.drop("place"), "nearby")
    bounded_index = replace(
        index, points=materialize(_with_bounds(index.points, matches, k), "bounded")
    )
    matches = matches.union(_match_across_blocks(bounded_index, k, metrics))
    if Cells(*index.shared.value).sizes.sum() < num_points:
        matches = matches.union(_match_duplicate_points(points, index.points, k))
    return _best(matches, k)


def with_neighbour_labels(
    neighbours: DataFrame, labelled_points: DataFrame
) -> DataFrame:
    """Add each neighbour's label as ``neighbour_label``."""
    labels = labelled_points.selectExpr(
        "provider AS neighbour", "label AS neighbour_label"
    )
    return neighbours.join(labels, "neighbour").select(
        "provider", "place", "neighbour", "neighbour_label", "distance"
    )


def predict_by_neighbour_vote(
    queries: DataFrame,
    labelled_points: DataFrame,
    k: int = 5,
    hints: DataFrame | None = None,
) -> DataFrame:
    """Classify each query by majority vote of its exact ``k`` nearest labelled providers."""
    return (
        with_neighbour_labels(
            nearest_neighbours(queries, labelled_points, k, hints=hints),
            labelled_points,
        )
        .groupBy("provider")
        .agg(
            F.expr("int(count(*)) AS neighbours"),
            F.expr("int(sum(neighbour_label)) AS positive_votes"),
            F.expr("int(2 * sum(neighbour_label) > count(*)) AS prediction"),
            F.max("distance").alias("farthest_distance"),
        )
    )
