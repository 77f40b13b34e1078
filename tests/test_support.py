"""Tests for assert_same_rows, the comparison helper that most tests rely on."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

ROWS = {"id": [1, 1, 2], "value": [0.5, 0.5, None]}


def test_ignores_row_order_and_rounding_error():
    assert_same_rows(
        pa.table({"id": [2, 1, 1], "value": [None, 0.5 + 1e-13, 0.5]}), pa.table(ROWS)
    )


@pytest.mark.parametrize(
    "other",
    [
        ROWS | {"value": [0.5, 0.500001, None]},
        ROWS | {"value": [0.5, 0.5, 0.0]},
        ROWS | {"value": [0.5, 0.5, float("nan")]},
        ROWS | {"id": pa.array([1, 1, 2], pa.int32())},
        {"id": [1, 2], "value": [0.5, None]},
        {"id": [1, 2, 2], "value": [0.5, None, None]},
        {"value": ROWS["value"], "id": ROWS["id"]},
    ],
)
def test_detects_mismatched_values_types_duplicates_and_column_order(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(other), pa.table(ROWS))
