"""CSV readers for the three schema styles the jobs use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv_all_strings(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless CSV with every column read as text under the given names.

    Values are kept as they are; within quotes they may hold separators, backslashes,
    line breaks and quotes (written twice). An empty field is null.
    """
    schema = StructType([StructField(n, StringType()) for n in names])
    return spark.read.csv(path, schema=schema, sep=sep, header=False, escape='"', multiLine=True)


def _with_numbers(texts: DataFrame, inferred: DataFrame) -> DataFrame:
    """``texts`` with the columns that ``inferred`` found to be numeric as int or double, by position."""
    kinds = ["int" if kind == "int" else "double" if kind in ("bigint", "double") or kind.startswith("decimal") else None for _, kind in inferred.dtypes]
    named = [(F.col(f"`{n}`"), n, kind) for n, kind in zip(texts.columns, kinds)]
    return texts.select(*[F.trim(c).cast(kind).alias(n) if kind else c for c, n, kind in named])


def read_csv_inferred(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless CSV whose columns are int, double or text as the data allow, named in order.

    Whole numbers beyond 32 bits are double; what looks like a date or a boolean stays
    text as written. Inference costs an extra pass over the input; give a schema in
    production where one is known.
    """
    inferred = spark.read.csv(path, sep=sep, header=False, inferSchema=True, escape='"', multiLine=True)
    return _with_numbers(read_csv_all_strings(spark, path, names, sep), inferred)


def read_csv_with_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV whose first line names the columns (spaces allowed); values and types as in ``read_csv_inferred``."""
    inferred = spark.read.csv(path, sep=sep, header=True, inferSchema=True, escape='"', multiLine=True)
    schema = StructType([StructField(n, StringType()) for n in inferred.columns])
    return _with_numbers(spark.read.csv(path, schema=schema, sep=sep, header=True, escape='"', multiLine=True), inferred)
