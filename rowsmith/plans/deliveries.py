"""Loading transaction files into a lasting table as they are delivered.

A store folder holds ``table`` (transactions by month, each with the file that brought
it), ``quarantine`` (invalid lines) and ``loaded`` (the files that are done). A load only
appends, and it writes ``loaded`` last. If one breaks off, the next takes the same files
again and adds what is missing, since nothing that is there already is written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.joins import broadcast_if_small
from rowsmith.plans.sql_fragments import QUOTED_FIELDS, date_of
from rowsmith.plans.transactions import checked_txns, first_txns, write_by_month
from rowsmith.sources.tables import read_lines
from rowsmith.workspace import fresh_dir, written

TXN_SCHEMA = "file string, txnid bigint, txndate date, custid string, amount decimal(10,2), category string, product string, city string, state string, spendby string, month string"
LINE_SCHEMA = "file string, line_no bigint, line string"


def _so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier loads wrote to ``path``; no rows before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_new_files(lines: DataFrame, store: str) -> None:
    """Load those files of ``lines`` (file, line_no, line) that the ``store`` folder hasn't seen.

    Files are delivered in the order of their names, and a transaction comes from its first
    valid line. Months without new transactions stay untouched. One load runs at a time.
    """
    spark = lines.sparkSession
    table, quarantine, loaded = f"{store}/table", f"{store}/quarantine", f"{store}/loaded"
    new_files = written(lines.select("file").distinct().join(_so_far(spark, loaded, "file string"), "file", "left_anti"), "new_files")
    if new_files.isEmpty():
        return
    checked = checked_txns(lines.join(broadcast_if_small(new_files), "file", "left_semi"))

    invalid = checked.where(~F.col("valid")).select("file", "line_no", "line")
    known = _so_far(spark, quarantine, LINE_SCHEMA).select("file", "line_no")
    invalid.join(known, ["file", "line_no"], "left_anti").write.mode("append").parquet(quarantine)

    firsts = written(first_txns(checked).select("file", "row.*"), "first_txns")
    # Ids mostly rise with time, so their range lets the scan skip most of the older months.
    low, high = firsts.agg(F.min("txnid"), F.max("txnid")).first()
    known = _so_far(spark, table, TXN_SCHEMA).where(F.col("txnid").between(low, high)).select("txnid")
    fresh = firsts.join(known, "txnid", "left_anti").select(*firsts.columns)
    write_by_month(fresh, table, "append")

    new_files.write.mode("append").parquet(loaded)


def delivered(spark: SparkSession, store: str) -> DataFrame:
    """How many new transactions of which month each loaded file brought."""
    table = _so_far(spark, f"{store}/table", TXN_SCHEMA)
    return table.groupBy("file", F.trunc("txndate", "month").alias("month")).agg(F.count(F.lit(1)).alias("n_new"))


def txn_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the transaction files into a new store and report what each file brought."""
    store = fresh_dir(spark, "txn_store")
    load_new_files(read_lines(spark, tables_dir, "txn_lines"), store)
    return delivered(spark, store)


# ---- DuckDB expected-result SQL ----

TXN_INCREMENTAL_LOAD_SQL = (
    f"WITH t AS (SELECT file, line_no, f, {date_of('f[2]')} AS d "
    f"FROM (SELECT file, line_no, {QUOTED_FIELDS} AS f FROM txn_lines) WHERE len(f) = 9), "
    "v AS (SELECT *, row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY file, line_no) AS r FROM t WHERE d IS NOT NULL "
    "AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]{1,8}([.][0-9]{1,2})?')) "
    "SELECT file, date_trunc('month', d)::DATE AS month, count(*) AS n_new FROM v WHERE r = 1 GROUP BY 1, 2"
)
