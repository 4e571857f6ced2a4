"""Embedding columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def by_length(rows: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    """(length, rows with an ``embedding`` of that length), from the least length up."""
    for length, own in rows.groupby(rows["embedding"].map(len)):
        yield int(length), own


def matrix(vectors: Sequence) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix in double precision."""
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
