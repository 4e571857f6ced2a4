"""Word tokens of free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import split_fields


def tokenize(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the line split at every single space, trailing empties dropped.

    Tokens are kept exactly (case, punctuation, tabs); two adjacent spaces give an
    empty token and an empty line gives one. ``pos`` is the 0-based index.
    """
    return lines.select(*keep, F.posexplode(split_fields(line, " ")).alias("pos", "word"))
