"""Intermediate tables written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowsmith.workspace import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and the planner knows the table's size when it picks a join.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
