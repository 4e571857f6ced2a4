"""Values that hold until the next one, over long timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_nearest(
    rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str], prefix: str, later: bool = False, period: str = "month"
) -> DataFrame:
    """Add, for each of ``values``, its latest earlier value that isn't null, as ``prefix`` + name.

    Earlier means before the row within its ``key``, by the ``order`` columns, the first of
    which is a timestamp. With ``later`` it is the next value instead. Rows that are equal in
    ``key`` and ``order`` come in any order.

    A key may hold a large share of all rows, so its timeline is cut into periods: each
    period's last values come first, one row a period, and are handed on as the values that
    the next period starts with. No task sorts more than a key's rows of one period.
    """
    unit = F.date_trunc(period, F.col(order[0]).cast("timestamp"))
    parts = rows.withColumn("_period", unit)
    pick = F.min_by if later else F.max_by
    last = [pick(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(v) for v in values]
    by_period = Window.partitionBy(key).orderBy(F.desc("_period") if later else F.asc("_period"))
    ends = parts.groupBy(key, "_period").agg(*last).withColumns({v: F.last(v, True).over(by_period) for v in values})
    starts = ends.withColumn("_period", F.lead("_period").over(by_period)).where(F.col("_period").isNotNull()).withColumn("_start", F.lit(True))
    both = parts.withColumn("_start", F.lit(False)).unionByName(starts, allowMissingColumns=True)
    along = [F.desc(c) if later else F.asc(c) for c in order]
    before = Window.partitionBy(key, "_period").orderBy(F.desc("_start"), *along).rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumns({f"{prefix}{v}": F.last(v, True).over(before) for v in values}).where(~F.col("_start")).drop("_start", "_period")
