"""Vectors that searches and comparisons can use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether an array column is a vector with a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def dimensions(df: DataFrame, vector: str) -> int:
    """Length of the vectors in ``df``, 0 if there are none. Differing lengths fail the job."""
    shortest, longest = df.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} components")
    return shortest or 0
