"""Shared parts of the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows, at most by expectation, that axes are fitted on; every row is then indexed and compared.
FIT_ROWS = 20_000


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of double precision."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(whole), -1) if len(whole) else flat.reshape(0, 0)


def fitting_sample(vectors: DataFrame, rows: int, column: str = "embedding") -> np.ndarray:
    """About ``FIT_ROWS`` of the ``rows`` vectors, chosen by a hash of their content."""
    share = min(1.0, FIT_ROWS / max(rows, 1))
    chosen = vectors.filter(F.pmod(F.xxhash64(column), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    return as_matrix(chosen.select(column).toArrow().column(0))
