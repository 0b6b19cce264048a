"""Vectors scaled to whole numbers, so that sums and distances are exact and equal on every machine.

Components must stay below ``LARGEST`` in size after scaling: squared distances of up to
64 of them then fit a double exactly, and sums fit 64 bits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 22


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor numbers that are not finite."""
    known = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, known), F.lit(False))


def whole_numbers(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    scaled = np.floor(scale * values)
    if scaled.size and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"a component times {scale} is {LARGEST} or more; use a smaller scale")
    return scaled.astype(np.int64)


def list_column(values: pa.Array, length: int) -> pa.Array:
    """Cut an Arrow array into lists of ``length`` values, the last one shorter."""
    starts = [*range(0, len(values), length), len(values)]
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)
