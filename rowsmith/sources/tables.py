"""The landed tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables that hold raw text lines as (file, line_no, line).
LINE_TABLES = ("txn_lines", "incident_lines", "insurance_lines", "cust_state_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a line table ``(file, line_no, line)`` in the splits that its files give.

    How finely files are split is a session setting (``spark.sql.files.maxPartitionBytes``).
    """
    return read_table(spark, tables_dir, name)
