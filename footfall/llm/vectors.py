"""Vectors of a table as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers beyond it are cut to it, so that sums of two still fit 64 bits.
MOST = 2.0**61


def finite_vectors(table: DataFrame, vector_col: str, *others: Column) -> DataFrame:
    """The vectors as column ``vector`` of doubles after ``others``; those that are null or hold a null or non-finite entry go."""
    rows = table.select(*others, F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def widest(vectors: DataFrame) -> int:
    """Length of the longest vector."""
    return vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; missing entries of shorter ones are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def whole(values: np.ndarray) -> np.ndarray:
    """Values rounded down to 64-bit integers."""
    return np.floor(values).clip(-MOST, MOST).astype(np.int64)
