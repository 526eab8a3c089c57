"""Vectors in Arrow batches as NumPy matrices, and the test for usable ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this are not whole numbers any more in double precision.
LARGEST = float(2**53)


def usable(vector: Column, scale: float, largest: float = LARGEST) -> Column:
    """Whether a vector exists and all of its components, times ``scale``, are numbers of at most ``largest``."""
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) > largest))
    return vector.isNotNull() & F.coalesce(sound, F.lit(False))


def of_common_length(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length (of equally common ones the least), and that length."""
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    size = length["length"] if length else 0
    return rows.where(F.size(column) == size), size


def whole_numbers(column: pa.Array, scale: float, length: int) -> np.ndarray:
    """floor(scale * component) of a batch's vectors, one row each."""
    numbers = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.floor(numbers * scale).astype(np.int64).reshape(-1, length)
