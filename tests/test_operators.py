"""Operators against brute-force versions on small rows built here."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsmith.operators.counters import observed_counts
from rowsmith.operators.dedup import first_row_per_key
from rowsmith.operators.joins import broadcast_if_small, hot_keys, skew_join
from rowsmith.operators.layout import merge_to_one, spread
from rowsmith.operators.lines import strip_file_headers
from rowsmith.operators.words import tokenize


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_first_row_per_key_nulls_first(spark):
    data = [
        ("t", "l", "b", 2.0), ("t", "l", None, 5.0), ("t", "l", "a", 1.0),
        (None, "l", "z", None), (None, "l", "z", 1.0), ("t", None, "c", 3.0),
    ]
    df = spark.createDataFrame(data, "t string, l string, p string, r double")
    got = first_row_per_key(df, ["t", "l"], ["p", "r"])
    w = Window.partitionBy("t", "l").orderBy(F.asc_nulls_first("p"), F.asc_nulls_first("r"))
    want = df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    assert got.columns == df.columns
    assert rows(got) == rows(want)


def _join_sides(spark):
    # One key carries over a third of the left rows; keys repeat on both sides; nulls never match.
    left = [(i, "hot" if i % 2 == 0 else f"k{i % 7}") for i in range(400)] + [(1000, None), (1001, "lonely")]
    right = [("hot", "h1"), ("hot", "h2"), ("k1", "a"), ("k3", "b"), ("k3", "c"), ("nobody", "d"), (None, "e")]
    return (
        spark.createDataFrame(left, "id int, key string"),
        spark.createDataFrame(right, "key string, v string"),
    )


def test_hot_keys_found(spark):
    big, _ = _join_sides(spark)
    assert hot_keys(big, "key", 0.3) == ["hot"]


def test_skew_join_equals_plain_join(spark):
    big, small = _join_sides(spark)
    for how in ("inner", "left", "right"):
        want = big.join(small, "key", how)
        # Salted shuffle path: the small side is declared too big to broadcast.
        salted = skew_join(big, small, "key", how, salt_by=["id"], buckets=4, min_share=0.2, broadcast_bytes=60)
        assert rows(salted.select(*want.columns)) == rows(want), how
        assert "_salt" in salted._jdf.queryExecution().analyzed().toString()
        # Broadcast path: the big side streams through without a shuffle.
        streamed = skew_join(big, small, "key", how, salt_by=["id"])
        assert rows(streamed.select(*want.columns)) == rows(want), how
        assert "BroadcastHashJoin" in streamed._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert "broadcast" in broadcast_if_small(small, 1000)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(spark.range(1000), 1000)._jdf.queryExecution().logical().toString().lower()


def test_strip_file_headers(spark):
    lines = [("f1", 1, "a,b"), ("f1", 2, "1,2"), ("f1", 3, "a,b"), ("f1", 4, "xa,by"), ("f1", 5, ""),
             ("f2", 1, "h"), ("f2", 2, "a,b")]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    assert rows(strip_file_headers(df)) == [("f1", 2, "1,2"), ("f1", 5, ""), ("f2", 2, "a,b")]


def test_tokenize_positions(spark):
    df = spark.createDataFrame([("a  b\tc ",), ("",), ("x",)], "line string")
    got = [tuple(r) for r in tokenize(df).collect()]
    assert got == [(0, "a"), (1, ""), (2, "b\tc"), (0, ""), (0, "x")]


def test_observed_counts_in_one_pass(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    seen = []
    counts = observed_counts(df, "t", lambda d: seen.append(d.where("x IS NOT NULL").count()), total=F.count(F.lit(1)), nulls=F.count_if(F.col("x").isNull()))
    assert seen == [2] and counts == {"total": 3, "nulls": 1}


def test_layout(spark):
    df = spark.range(100)
    assert spread(df, 5).rdd.getNumPartitions() == 5
    one = merge_to_one(spark.range(0, 100, 1, 7))
    assert one.rdd.getNumPartitions() == 1
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()


def test_is_small_bounds(spark):
    from rowsmith.operators.joins import is_small

    df = spark.range(0, 1000, 1, 7)
    assert is_small(df, 24_000) and not is_small(df, 23_999)
    assert is_small(df.where("id < 0"), 0)
    long_text = df.select(F.repeat(F.lit("x"), 1000).alias("t"))
    assert not is_small(long_text, 1_000_000)


def test_size_check_sends_one_row_per_task(spark):
    from pyspark.sql import Observation

    from rowsmith.operators.joins import table_bytes

    seen = Observation("rows")
    df = spark.range(0, 100_000, 1, 7).observe(seen, F.count(F.lit(1)).alias("n"))
    assert table_bytes(df) == 2_400_000 and seen.get["n"] == 100_000
    sized = spark.range(0, 100_000, 1, 7).agg(F.sum("id"))
    plan = sized._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("partial_sum")  # summed before anything is sent
