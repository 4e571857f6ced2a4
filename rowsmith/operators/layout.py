"""Output layout: a fixed number of partitions, or one without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, n: int) -> DataFrame:
    """Shuffle rows round-robin into exactly ``n`` partitions."""
    return df.repartition(n)


def merge_to_one(df: DataFrame) -> DataFrame:
    """Merge all partitions into one without a shuffle (a single output file).

    The last stage then runs as one task, so use it only where one file is the goal.
    """
    return df.coalesce(1)
