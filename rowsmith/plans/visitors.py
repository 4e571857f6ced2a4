"""Distinct customers of any range of days, estimated from small daily summaries.

Distinct counts of days can't be added up, since customers return. A sketch of each day's
customers can be merged with others, so a summary table of one row a day answers any
period without another look at the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import txn_date
from rowsmith.functions.text import field
from rowsmith.operators.lines import split_lines
from rowsmith.plans.sql_fragments import date_of
from rowsmith.sources.tables import read_lines
from rowsmith.workspace import written

SKETCH_SIZE = 14  # 2^14 registers: a standard error of 0.8% in at most 16 KB a day


def daily_summaries(lines: DataFrame) -> DataFrame:
    """(day, n_lines, customers): per date of sale, its lines and a sketch of the customers on them."""
    split = split_lines(lines, keep_trailing=True).where(F.col("nfields") >= 4)
    dated = split.select(txn_date(field("fields", 1)).alias("day"), field("fields", 2).alias("custid")).where("day IS NOT NULL AND custid <> ''")
    return dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_lines"), F.hll_sketch_agg("custid", SKETCH_SIZE).alias("customers"))


def distinct_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """(first_day, last_day, n_lines, est_customers) for each of ``periods`` (first_day, last_day), both days included.

    Repeated periods give one row; a period without lines has zeros.
    """
    asked = periods.distinct()
    days = asked.where("first_day <= last_day").select("*", F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.sum("n_lines").alias("n_lines"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("est_customers")
    )
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_lines", "est_customers")]
    return asked.join(merged, ["first_day", "last_day"], "left").select("first_day", "last_day", *counts)


def distinct_customers_by_period(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Lines and distinct customers of the ``days`` days up to every date of sale."""
    summaries = written(daily_summaries(read_lines(spark, tables_dir, "txn_lines")), "daily_customers")
    periods = summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    return distinct_in_periods(summaries, periods)


# ---- DuckDB expected-result SQL: exact counts for the estimates ----

DISTINCT_CUSTOMERS_BY_PERIOD_SQL = (
    f"WITH t AS (SELECT {date_of('f[2]')} AS d, f[3] AS c FROM (SELECT string_split(line, ',') AS f FROM txn_lines) WHERE len(f) >= 4 AND f[3] <> ''), "
    "p AS (SELECT DISTINCT d - 29 AS a, d AS b FROM t WHERE d IS NOT NULL) "
    "SELECT a, b, count(*), count(DISTINCT c) FROM p JOIN t ON d BETWEEN a AND b GROUP BY 1, 2"
)
