"""Column expressions against plain-Python statements of the same rules on generated text."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsmith.functions.numbers import decimal_value, whole_int
from rowsmith.functions.text import MASK_FROM, MASK_TO, mask_url, split_fields

ALPHABET = st.sampled_from(list("ab,, 1.0-+\t\"é") + ["", "NaN", "ß"])
LINES = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=150)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def split_rule(line, sep):
    """Cut at every separator, then drop empty fields from the end; an empty line is one empty field."""
    if line == "":
        return [""]
    fields = line.split(sep)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def decimal_rule(text):
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*", text, flags=re.ASCII)
    return Decimal(m.group(1)) if m else None


def whole_rule(text):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text, flags=re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def frame(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")


@SETTINGS
@given(LINES)
def test_split_matches_rule(spark, lines):
    rows = frame(spark, lines).select("i", split_fields("v").alias("c"), split_fields("v", " ").alias("s")).collect()
    for r in rows:
        assert r.c == split_rule(lines[r.i], ",")
        assert r.s == split_rule(lines[r.i], " ")


@SETTINGS
@given(LINES)
def test_numbers_match_rule(spark, lines):
    rows = frame(spark, lines).select("i", decimal_value("v").alias("d"), whole_int("v").alias("w")).collect()
    for r in rows:
        assert r.d == decimal_rule(lines[r.i])
        assert r.w == whole_rule(lines[r.i])


@SETTINGS
@given(LINES)
def test_mask_matches_rule(spark, lines):
    table = str.maketrans(MASK_FROM, MASK_TO)
    rows = frame(spark, lines).select("i", mask_url("v").alias("m"), F.length(mask_url("v")).alias("n")).collect()
    for r in rows:
        assert r.m == lines[r.i].translate(table) and r.n == len(lines[r.i])
