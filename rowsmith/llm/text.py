"""Text expressions shared by the corpus operators; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_count(text: Column) -> Column:
    """Number of runs of non-space characters; 0 for null. One character stands for each word."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.length(F.regexp_replace(trimmed, f"[^{SPACE_CLASS}]+[{SPACE_CLASS}]*", "x")).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other letter as it is.

    ``lower`` has a fast path for pure ASCII, where both mean the same.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
