"""One surviving row per key, chosen by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per distinct ``keys`` (null is a value), the row first in ascending ``order``.

    Written as ``min(struct(order..., rest...))`` per key rather than a ranking
    window: it is an aggregate, so each task pre-reduces its rows before the
    shuffle and a hot key costs one row per task instead of one huge sort group.
    Struct comparison is field by field with nulls first, which is exactly the
    ascending, nulls-first survivor order.
    """
    rest = [c for c in df.columns if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col("_best." + c).alias(c) for c in df.columns])
