"""Column expressions on small rows built here, including odd ones."""

import json
import math

import pytest
from pyspark.sql import functions as F

from rowsmith.functions.dates import is_us_date, txn_date
from rowsmith.functions.numbers import decimal_value, float_value, whole_int
from rowsmith.functions.sql import register_sql_functions
from rowsmith.functions.text import mask_url, month_token, split_all_fields, split_fields, state_network_tag, year_token
from rowsmith.plans.cells import txn_message


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_split_drops_trailing_empty_fields(spark):
    df = one_col(spark, ["a,b,,", ",a", "a,,b", ",,", "", None])
    assert col_values(df, split_fields("v")) == [["a", "b"], ["", "a"], ["a", "", "b"], [], [""], None]


def test_split_keeps_trailing_fields_when_asked(spark):
    assert col_values(one_col(spark, ["a,b,,"]), split_all_fields("v")) == [["a", "b", "", ""]]


def test_split_other_separators(spark):
    df = one_col(spark, ["a|b||", "a  b ", "x::y::"])
    assert col_values(df.limit(1), split_fields("v", "|")) == [["a", "b"]]
    assert col_values(df.where("v = 'a  b '"), split_fields("v", " ")) == [["a", "", "b"]]
    assert col_values(df.where("v = 'x::y::'"), split_fields("v", "::")) == [["x", "y"]]


def test_quoted_comma_is_not_special_to_the_splitter(spark, scratch):
    line = '4,"G,H",I,20,Actor'
    assert col_values(one_col(spark, [line]), F.size(split_fields("v"))) == [6]
    path = f"{scratch}/q.csv"
    with open(path, "w") as fh:
        fh.write(line + "\n")
    assert len(spark.read.csv(path).columns) == 5


@pytest.mark.parametrize(
    "text,masked",
    [
        ("abcdefghijklmnopqrstuvwxyz", "abcdefghijkommokjihgfedcba"),
        ("0123456789", "l*@!/><;&*"),
        ("http://www.plan10.org", "hggk://ddd.koam*l.oig"),
        ("AZ", "AZ"),
        ("", ""),
        (None, None),
    ],
)
def test_mask(spark, text, masked):
    assert col_values(one_col(spark, [text]), mask_url("v")) == [masked]


def test_date_tokens(spark):
    df = one_col(spark, ["7/9/15", "07/09/2015", "nodate", "7/9/", ""])
    assert col_values(df, year_token("v")) == ["15", "2015", "nodate", "", ""]
    assert col_values(df, month_token("v")) == ["7", "07", None, "7", None]


def test_date_tokens_callable_from_sql(spark):
    register_sql_functions(spark)
    one_col(spark, ["7/9/15", "nodate"]).createOrReplaceTempView("dates")
    rows = spark.sql("SELECT getyear(v) AS y, getmonth(v) AS m FROM dates").collect()
    assert [tuple(r) for r in rows] == [("15", "7"), ("nodate", None)]


def test_decimal_text(spark):
    df = one_col(spark, ["040.33", " 45", "n/a", "12,50", "", "-5", "1e3", ".5", "7.", None, "\t3.25 "])
    got = [None if v is None else float(v) for v in col_values(df, decimal_value("v"))]
    assert got == [40.33, 45.0, None, None, None, -5.0, None, 0.5, 7.0, None, 3.25]


def test_whole_numbers(spark):
    df = one_col(spark, ["40.5", " 45", "99999999999", "abc", "-3", None])
    assert col_values(df, whole_int("v")) == [None, 45, None, None, -3, None]


def test_float_values_with_nan(spark):
    df = one_col(spark, ["-122.5", "NaN", "", "x", "-"])
    got = col_values(df, float_value("v", allow_nan=True))
    assert got[0] == -122.5 and math.isnan(got[1]) and got[2:] == [None, None, None]


def test_txn_dates(spark):
    df = one_col(spark, ["01-12-2024", "2024-03-29", "02-30-2024", "", "1-2-2024", "2024/03/29", None])
    got = [None if d is None else d.isoformat() for d in col_values(df, txn_date("v"))]
    assert got == ["2024-01-12", "2024-03-29", None, None, None, None, None]
    assert col_values(df, is_us_date("v")) == [True, False, False, False, False, False, False]


def test_state_network_tag_uses_unicode_upper(spark):
    df = spark.createDataFrame([("ca", "straße net"), ("ny", None)], "s string, n string")
    assert col_values(df, state_network_tag("s", "n")) == ["CA-STRASSE NET", None]


def test_json_message(spark):
    # Cell texts made up for the test: a padded amount, a quote in the product, a missing city.
    rows = [
        ("00000007", "2024-01-02", "7100001", "040.33", 'x"y', "Toys", None, "Ohio", "cash"),
        ("12", None, None, "100", "p", None, None, None, None),
        ("13", None, None, "473274.17", "p", None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "txnid string, txndate string, custid string, amount_text string, prodname string, "
        "category string, city string, state string, payment string"
    ).withColumn("amount", float_value("amount_text"))
    out = [json.loads(j) for j in col_values(df, txn_message(df))]
    assert list(out[0]) == ["txnid", "txndate", "custid", "price", "product", "category", "city", "state", "paymenttype"]
    assert out[0]["txnid"] == 7 and out[0]["price"] == "40.33" and out[0]["product"] == 'x"y' and out[0]["city"] is None
    assert out[1]["price"] == "100.0"
    assert out[2]["price"] == "473274.16"


def test_float_text_is_positional(spark):
    from rowsmith.functions.numbers import float_text

    df = one_col(spark, [40.33, 100.0, 12345678.0, 0.0001, 0.0, 1e10, None], "float")
    assert col_values(df, float_text("v")) == ["40.33", "100.0", "12345678.0", "0.0001", "0.0", "10000000000.0", None]


def test_scale_settings():
    from rowsmith.settings import MiB, scale_settings

    hundred_tb = scale_settings(100 * 1024**4, total_cores=8000)
    assert hundred_tb["spark.sql.shuffle.partitions"] == "100000"
    assert hundred_tb["spark.sql.files.maxPartitionBytes"] == str(256 * MiB)
    small = scale_settings(10 * MiB, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
