"""Operators on raw line tables ``(file, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import split_all_fields, split_fields
from rowsmith.operators.joins import broadcast_if_small


def split_lines(lines: DataFrame, sep: str = ",", line: str = "line", keep_trailing: bool = False) -> DataFrame:
    """Add ``fields`` (the line split at every ``sep``) and ``nfields``.

    Trailing empty fields are dropped unless ``keep_trailing``.

    The split is produced by a one-element ``explode`` so it is computed once per
    line: filters on the fields stay above the generator instead of being
    inlined into the scan with a fresh split for every use of a field.
    """
    fields = split_all_fields(line, sep) if keep_trailing else split_fields(line, sep)
    split = lines.select("*", F.explode(F.array(fields)).alias("fields"))
    return split.withColumn("nfields", F.size("fields"))


def strip_file_headers(lines: DataFrame) -> DataFrame:
    """Drop every line that contains its own file's line 1 (the header) as a substring.

    Repeated header lines inside a file go too. The header table has one row per
    file; it is broadcast when its texts are small enough.
    """
    headers = lines.where(F.col("line_no") == 1).select("file", F.col("line").alias("_header"))
    headers = broadcast_if_small(headers)
    joined = lines.join(headers, "file", "left")
    keep = F.col("_header").isNull() | ~F.col("line").contains(F.col("_header"))
    return joined.where(keep).select(*lines.columns)
