"""Embedding vectors as whole numbers, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vector: str, scale: int, offset: int = 0) -> Column:
    """Every component x as the long floor(scale * x) + offset."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("long") + F.lit(offset).cast("long"))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """One row per vector; components that a shorter vector lacks are 0."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = np.zeros((len(lists), width), dtype=np.int64)
    if len(lists):
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows
