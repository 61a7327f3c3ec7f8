"""Reading embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: all components finite, not all zero."""
    number = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_size(column: pa.ChunkedArray | pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each number of components, the rows that have it and their vectors as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    found = {}
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        part = column if len(rows) == len(column) else column.take(pa.array(rows))
        found[size] = rows, part.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
    return found
