"""Shared steps of the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str, dims: int) -> Column:
    """Whether a vector column has ``dims`` components, all finite and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == dims) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usual_dims(df: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors; 0 if there are none."""
    return df.where(F.size(vector) > 0).agg(F.mode(F.size(vector), True)).first()[0] or 0


def matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """A list column as a matrix in double precision."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), dims)


def bounded_sample(df: DataFrame, vector: str, dims: int, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, picked by hash so that reruns pick the same."""
    picked = df.select(vector).orderBy(F.xxhash64(vector)).limit(rows).toArrow()
    return matrix(picked[vector], dims) if len(picked) else np.zeros((0, dims))
