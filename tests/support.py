"""Test helpers for comparing results and overriding Spark configuration."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from claimrisk.schema import TABLE_SCHEMAS


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding cannot change the order."""
    names = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    sort_keys = [name for name in names if not pa.types.is_nested(table[name].type)]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_schema(actual) == get_schema(expected), set(get_schema(actual)) ^ set(
        get_schema(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row)
            mismatches = [cell for cell in cells if not _values_match(*cell[1:])]
            assert (
                not mismatches
            ), f"row {actual_row[:3]} has (column, actual, expected) {mismatches}"


def as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {row[key_col]: row[value_col] for row in df.collect()}


def roc_area(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute ROC AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (differences > 0).mean() + (differences == 0).mean() / 2


def fit_reference_tree(
    features, labels, feature_names, class_weights, criterion="entropy", max_depth=29
) -> pa.Table:
    """Fit a classification tree by exhaustive split search and return its nodes."""
    nodes, pending = [], [(1, np.arange(len(labels)))]

    def compute_weighted_impurity(indices: np.ndarray) -> float:
        """Return the impurity of the selected rows multiplied by their total weight."""
        totals = (np.bincount(labels[indices], minlength=2) * class_weights).tolist()
        proportions = [total / sum(totals) for total in totals if total]
        if criterion == "gini":
            return sum(totals) * sum(p * (1 - p) for p in proportions)
        return -sum(totals) * sum(p * math.log2(p) for p in proportions)

    while pending:
        node_id, indices = pending.pop()
        class_counts, depth, splits = (
            np.bincount(labels[indices], minlength=2),
            node_id.bit_length() - 1,
            [],
        )
        node_weight = class_counts @ class_weights
        parent_impurity = compute_weighted_impurity(indices)
        candidate_features = (
            feature_names if class_counts.all() and depth < max_depth else ()
        )
        for name, column in zip(candidate_features, features[indices].T):
            for low, high in itertools.pairwise(np.unique(column)):
                child_impurity = compute_weighted_impurity(
                    indices[column <= low]
                ) + compute_weighted_impurity(indices[column > low])
                splits.append(
                    (
                        name,
                        (low + high) / 2,
                        (parent_impurity - child_impurity) / node_weight,
                    )
                )
        max_gain = max((gain for _, _, gain in splits), default=0)
        best_split = min(
            (split for split in splits if split[2] >= max_gain - 1e-9),
            default=(None,) * 3,
        )
        nodes.append(
            (
                node_id,
                depth,
                *best_split,
                len(indices),
                class_counts[1],
                class_counts[1] * class_weights[1] / node_weight,
            )
        )
        if splits:
            is_left = (
                features[indices, feature_names.index(best_split[0])] <= best_split[1]
            )
            pending += [
                (2 * node_id, indices[is_left]),
                (2 * node_id + 1, indices[~is_left]),
            ]
    types = {
        "node": "int64",
        "depth": "int32",
        "feature": "string",
        "threshold": "double",
    }
    types |= {"gain": "double", "provider_count": "int64", "flagged_providers": "int64"}
    return pa.table(
        [*map(list, zip(*nodes))], schema=pa.schema(types | {"score": "double"})
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


@contextmanager
def started_jobs(request, run: Callable) -> Iterator[dict[Callable, Future]]:
    """Submit ``run(job)`` for the ``job`` parameter of each selected test in the module.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    pool = ThreadPoolExecutor(6)
    try:
        yield {job: pool.submit(run, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
