"""Read columns of vectors out of Arrow data, and tell which vectors can be used."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there, not zero, and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row of doubles per vector; all have the same length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """Up to ``rows`` distinct vectors, chosen by a hash of their values."""
    chosen: pd.DataFrame = vectors.select("embedding").distinct().orderBy(
        F.xxhash64("embedding"), "embedding").limit(rows).toPandas()
    return np.array(chosen["embedding"].tolist(), np.float64) if len(chosen) else np.zeros((0, 1))
