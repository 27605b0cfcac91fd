"""Apply a NumPy function to Arrow batches of feature columns."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a single `array<double>` column."""
    return F.expr(f"array({', '.join(f'double(`{column}`)' for column in columns)})")


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix with one row per array."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Apply `func` to each batch as a rows x `columns` matrix and return an array column."""

    @F.arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        result = func(to_matrix(batch))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return apply(to_double_array(columns))
