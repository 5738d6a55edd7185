"""Size-bounded sampling for fitting models and indexes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def as_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix with one row per array, zero-padding short arrays."""
    matrix = np.zeros((len(arrays), width))
    mask = np.arange(width) < pc.list_value_length(arrays).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(arrays).to_numpy()
    return matrix


def bounded_sample(
    df: DataFrame, column: str, sample_hash: Column, max_rows: int, width: int
) -> np.ndarray:
    """Collect ``column`` as a matrix for up to ``max_rows`` rows with the smallest 64-bit ``sample_hash``, in hash order.

    The hash filter runs on the executors, so only about ``max_rows`` rows are sent to the driver.
    """
    fraction = min(max_rows / max(df.count(), 1), 1.0)
    sampled = df.select(column, sample_hash.alias("_draw")).where(
        col("_draw") <= (fraction - 0.5) * 2.0**64
    )
    return as_matrix(sampled.toArrow().sort_by("_draw")[column][:max_rows], width)
