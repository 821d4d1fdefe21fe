"""Embedding columns: which rows can be used, and their vectors as one matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Neither null nor empty, and without null, NaN or infinite components."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def complete_vectors(rows: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """``(key, vector)`` of the rows with a complete vector, and how many
    components it has.  Vectors can only be compared with others of one length:
    where lengths differ, rows of the most frequent one stay (the longer of two
    equally frequent ones)."""
    usable = rows.select(key, vector).where(is_complete(F.col(vector)))
    sizes = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    return (usable.where(F.size(vector) == sizes["size"]), sizes["size"]) if sizes else (usable, 0)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """One row of doubles per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
