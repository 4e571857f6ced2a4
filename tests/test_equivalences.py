"""Queries written more than one way must agree."""

from pyspark.sql import functions as F

from rowsmith.functions.text import field
from rowsmith.operators.lines import split_lines
from rowsmith.plans import incidents, transactions
from rowsmith.plans.customers import CUSTOMER_COLUMNS
from rowsmith.sources.csv import read_csv_all_strings
from tests.compare import normalise


def test_top_k_dataframe_and_sql_agree(spark, data_root):
    tables = f"{data_root}/sf0.01"
    df = [tuple(r) for r in incidents.topk_districts(spark, tables).collect()]
    sql = [tuple(r) for r in incidents.topk_districts_sql(spark, tables).collect()]
    assert df == sql and len(df) == 5


def test_count_by_key_equals_group_then_sum(spark, data_root, odd_dir):
    tables = odd_dir
    lines = split_lines(spark.read.parquet(f"{tables}/txn_lines.parquet")).where(F.col("nfields") >= 8)
    summed = lines.groupBy(field("fields", 7).alias("state")).agg(F.sum(F.lit(1)).alias("n"))
    assert normalise(summed.collect()) == normalise(transactions.state_txn_counts(spark, tables).collect())


def test_headerless_csv_all_strings_round_trip(spark, data_root, odd_dir, scratch):
    custs = spark.read.parquet(f"{odd_dir}/custs.parquet")
    path = f"{scratch}/custs_csv"
    custs.write.options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", emptyValue="").csv(path)
    back = read_csv_all_strings(spark, path, CUSTOMER_COLUMNS)
    assert back.dtypes == [(c, "string") for c in CUSTOMER_COLUMNS]
    expect = custs.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in CUSTOMER_COLUMNS])
    assert normalise(back.collect()) == normalise(expect.collect())
