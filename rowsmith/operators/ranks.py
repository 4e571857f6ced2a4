"""Positions in the order of a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.operators.joins import skew_join
from rowsmith.workspace import written


def with_smaller_count(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``, the number of rows with a strictly smaller value of ``column``; rows with null are left out.

    Rows are reduced to a count per value. Ranges of values are summed in their own tasks,
    and each range starts from the total of those before it, so no task orders the whole
    table. Pass a written table or another that is cheap to read twice.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    # Written, so that the ranges are the same in both passes.
    ranged = written(counts.repartitionByRange(column).withColumn("_range", F.spark_partition_id()), "value_ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranged.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    below = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_n").over(below), F.lit(0))
    smaller = ranged.join(F.broadcast(starts), "_range").select(column, (F.col("_before") + within).alias(name))
    return skew_join(rows, written(smaller, "smaller_counts"), column)
