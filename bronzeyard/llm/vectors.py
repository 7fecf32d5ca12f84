"""Helpers for vectors stored in array columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from bronzeyard.llm.batches import spread


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite. Never returns null."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(True)


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width`` (default: the max length)."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = lengths.max(initial=0) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    row_idx, col_idx = spread(lengths)
    in_bounds = col_idx < width
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between points (rows) and centres (columns)."""
    squared_norms = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * (points @ centres.T), 0)
