"""Number recognition for text fields.

Landed fields hold numbers as text with padding, blanks and junk ('040.33', ' 45',
'n/a', '12,50'). A field is a *decimal number* when, ignoring surrounding white
space, it is an optional sign followed by digits with at most one decimal point;
a *whole number* has no decimal point. Recognition is a regular expression so the
rule is the same on every engine, and conversion uses ``try_cast`` so ANSI mode
never fails a job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.text import _col

DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"
WHOLE_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
# Exact type used for sums of money; the final figure is rounded to cents.
EXACT_DECIMAL = "decimal(28,10)"
MONEY = "decimal(20,2)"


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number (null text gives false)."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(c: Column | str, dtype: str = EXACT_DECIMAL) -> Column:
    """The exact value of a decimal-number text; null for anything else."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast(dtype))


def is_whole_text(c: Column | str) -> Column:
    """True when the text is a whole decimal number."""
    return F.coalesce(_col(c).rlike(WHOLE_PATTERN), F.lit(False))


def whole_int(c: Column | str) -> Column:
    """A whole-number text as INT; null when not whole or outside 32-bit range."""
    c = _col(c)
    return F.when(is_whole_text(c), F.regexp_extract(c, WHOLE_PATTERN, 1).try_cast("int"))


def float_value(c: Column | str, allow_nan: bool = False) -> Column:
    """A decimal-number text as a 32-bit float (correctly rounded).

    With ``allow_nan`` the literal ``NaN`` also reads, as NaN.
    """
    c = _col(c)
    value = F.when(is_decimal_text(c), F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("float"))
    if allow_nan:
        value = F.when(F.trim(c) == "NaN", F.lit(float("nan")).cast("float")).otherwise(value)
    return value


def round_money(c: Column | str) -> Column:
    """Round an exact decimal half up to cents, as DECIMAL(20,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def float_text(c: Column | str) -> Column:
    """A 32-bit float as its shortest round-trip decimal text, with at least one fraction digit.

    Spark prints floats the JVM way: positional ('40.33', '100.0') between 1e-3
    and 1e7, scientific ('1.2345678E7') outside. Scientific text is rewritten
    positionally through an exact decimal cast of the same digits.
    """
    text = _col(c).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,12)").cast("string"), "0+$", "")
    positional = F.regexp_replace(digits, r"\.$", ".0")
    return F.when(text.contains("E"), positional).otherwise(text)
