"""Feature vectors as ``array<double>`` columns, and as NumPy matrices on executors."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_vector(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal without loss of precision."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def dot(vector: Column | str, weights: Iterable[float]) -> Column:
    """Compute the dot product of a vector column and constant weights."""
    products = F.zip_with(
        vector, constant_vector(weights), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-margin))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix multiplication.

    Floating-point error grows with the vector norms.
    """
    distances = left @ (-2 * right.T)
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)
