"""Scalar functions callable by name from Spark SQL.

They are SQL-bodied temporary functions, so Catalyst inlines them into the plan
and they run as native expressions (no Python workers, whole-stage codegen kept).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowsmith.functions.numbers import DECIMAL_PATTERN, EXACT_DECIMAL

_DEFINITIONS = {
    # Text after the last '/' of a date text (the whole text without a '/').
    "getyear": "(d STRING) RETURNS STRING RETURN substring_index(d, '/', -1)",
    # Text before the first '/' of a date text; null without a '/'.
    "getmonth": "(d STRING) RETURNS STRING RETURN CASE WHEN instr(d, '/') > 0 THEN substring_index(d, '/', 1) END",
    # Exact value of a decimal-number text (surrounding white space ignored), else null.
    "decimal_text": (
        f"(s STRING) RETURNS {EXACT_DECIMAL} RETURN CASE WHEN s RLIKE '{DECIMAL_PATTERN}' "
        f"THEN try_cast(regexp_extract(s, '{DECIMAL_PATTERN}', 1) AS {EXACT_DECIMAL}) END"
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the session's SQL functions; returns their names."""
    for name, body in _DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body.replace(chr(92), chr(92) * 2)}")
    return list(_DEFINITIONS)
