"""Embedding validation, hashing and normalisation helpers for the similarity operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    forall,
    lit,
    when,
    xxhash64,
)

from spendcells.llm.sampling import as_matrix


def valid_vector_or_null(col_name: str = "embedding") -> Column:
    """Return the vector, or null if it is empty, all zeros, or has a null or non-finite component."""
    is_finite = forall(
        col_name, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return when(is_finite & exists(col_name, lambda value: value != 0), col(col_name))


def vector_digest(col_name: str = "vector") -> Column:
    """Return a 128-bit hash of the vector, used as the key for grouping duplicates."""
    return concat_ws(":", *[F.hex(xxhash64(lit(seed), col_name)) for seed in (1, 2)])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first rescaling by a power of two to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a column of valid vectors to a float64 matrix of unit rows, zero-padding short vectors."""
    return normalize_rows(as_matrix(vectors, dimension))


def true_column_indices(mask: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true values in each row of a boolean matrix."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(mask.nonzero()[1], pa.int32()))
