"""Checks, samples and arrays of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding") -> Column:
    """True for vectors with a direction: not null or empty, all components finite, not all zero."""
    return F.expr(
        f"coalesce(size({column}) > 0 and forall({column}, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
        f" and exists({column}, v -> v != 0), false)"
    )


def common_length(vectors: DataFrame, column: str = "embedding") -> int:
    """The most frequent length of the usable vectors (the larger of equally frequent ones), 0 without any."""
    sizes = vectors.where(usable(column)).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow list column as a double-precision matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """Directions of at most ``rows`` vectors, chosen by hash so that the choice is fixed."""
    chosen = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(rows).toArrow()
    return directions(matrix(chosen.column(0))) if chosen.num_rows else np.zeros((0, 1))
