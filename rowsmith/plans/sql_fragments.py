"""Shared pieces of the DuckDB expected-result SQL that the tests run against the queries.

Each query module composes its expected-result SQL from these at import time, so the
splitting and number rules read the same in every statement.
"""

# A line's fields: split at every comma, trailing empty fields dropped.
FIELDS = "CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ','), ',') END"
# A line's fields, trimmed: split at the commas outside double quotes, without the quotes.
QUOTED_FIELDS = "list_transform(string_split(array_to_string(list_transform(string_split(line, '\"'), lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(1)) ELSE p END), ''), chr(1)), lambda f: trim(f, ' '))"
# Decimal-number text (surrounding white space ignored).
DECIMAL_RE = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
WHOLE_RE = r"^\s*([+-]?[0-9]+)\s*$"


def is_decimal(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '{DECIMAL_RE}'), false)"


def decimal_of(x: str) -> str:
    return f"(CASE WHEN {is_decimal(x)} THEN CAST(regexp_extract({x}, '{DECIMAL_RE}', 1) AS DECIMAL(28,10)) END)"


def whole_of(x: str) -> str:
    return f"(CASE WHEN coalesce(regexp_matches({x}, '{WHOLE_RE}'), false) THEN TRY_CAST(regexp_extract({x}, '{WHOLE_RE}', 1) AS INTEGER) END)"


def money(x: str) -> str:
    return f"CAST(round({x}, 2) AS DECIMAL(20,2))"


def date_of(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN TRY_STRPTIME({x}, '%m-%d-%Y')::DATE "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_STRPTIME({x}, '%Y-%m-%d')::DATE END)"
    )
