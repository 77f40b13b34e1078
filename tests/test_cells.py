"""Tests that CellIndex drops excess duplicate points and skips sorting when there are none."""

import pytest

from claimrisk.operators import cells
from claimrisk.operators.cells import CellIndex


def _get_indexed_provider_ids(spark, num_zero_vectors: int) -> list[int]:
    feature_expr = f"if(id < {num_zero_vectors}, 0D, double(id))"
    points_df = spark.range(40).selectExpr(
        "printf('%02d', id) provider", f"array({feature_expr}) features"
    )
    index = CellIndex.build(points_df, 40, 2, 3, 100)
    return sorted(int(row.provider) for row in index.points.collect())


def test_index_skips_sort_without_excess_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        cells, "top_rows", lambda *_: pytest.fail("whole vectors were sorted")
    )
    assert _get_indexed_provider_ids(spark, 3) == list(range(40))


def test_index_drops_single_excess_duplicate(spark):
    assert _get_indexed_provider_ids(spark, 4) == [0, 1, 2, *range(4, 40)]
