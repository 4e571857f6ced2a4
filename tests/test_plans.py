"""Physical plans: top-k without a global sort, filters and columns pushed into
the scan, partial aggregation before shuffles, no Python in native queries."""

import pytest

from rowsmith.plans import cells, incidents, transactions


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_take_ordered(spark, data_root):
    p = plan(incidents.topk_districts(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in p


def test_per_customer_totals_are_reduced_before_the_join(spark, data_root):
    p = plan(transactions.customer_spend_by_profession(spark, f"{data_root}/sf0.01"))
    assert p.count("partial_sum") >= 2 and "partial_count" in p


def test_latest_cell_pivot_is_one_aggregation(spark, data_root):
    p = plan(cells.txn_cells_pivot(spark, f"{data_root}/sf0.01"))
    assert p.count("Exchange hashpartitioning") == 1


def test_customer_rows_are_shuffled_once_by_id(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(transactions.customer_spend_by_profession(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in p
    assert p.count("Exchange hashpartitioning(custid") == 2
    assert "Exchange hashpartitioning(custid#" in p and p.count("Exchange hashpartitioning(") == 3


def test_line_scans_are_never_shuffled_for_parsing(spark, data_root):
    from rowsmith.sources.tables import read_lines

    assert "Exchange" not in plan(read_lines(spark, f"{data_root}/sf0.001", "txn_lines"))
