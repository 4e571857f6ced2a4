"""Each query against its expected-result SQL (DuckDB) on the sf0.01 tables and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys in every table.
"""

import pytest

from rowsmith.plans import course_logs, customers, incidents, transactions, visitors
from tests.compare import duck, normalise
from tests.conftest import tables_in


ORDERED = [
    (incidents.topk_districts, incidents.TOPK_DISTRICTS_SQL),
    (incidents.incidents_by_year, incidents.INCIDENTS_BY_YEAR_SQL),
    (transactions.state_counts_by_name_desc, transactions.STATE_COUNTS_BY_NAME_DESC_SQL),
    (transactions.top_customers_by_spend, transactions.TOP_CUSTOMERS_BY_SPEND_SQL),
    (course_logs.course_word_count, course_logs.COURSE_WORD_COUNT_SQL),
    (customers.custs_first_10, customers.CUSTS_FIRST_10_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[f.__name__ for f, _ in ORDERED])
def test_ordered_results_keep_their_order(spark, data_root, query, sql):
    tables = f"{data_root}/sf0.01"
    got = [normalise([r])[0] for r in query(spark, tables).collect()]
    assert got == [normalise([r])[0] for r in duck(tables).sql(sql).fetchall()]


def test_teachers_over_40_forms_agree(spark, data_root, odd_dir):
    custs = spark.read.parquet(f"{odd_dir}/custs.parquet")
    forms = [customers.teachers_over_40_of(custs, form) for form in ("columns", "combined", "sql_eq", "sql")]
    results = [normalise(f.collect()) for f in forms]
    assert all(r == results[0] for r in results) and results[0]


def test_teachers_sorted_order(spark, data_root, odd_dir):
    got = [(r.custfname, r.custlname) for r in customers.teachers_over_40_sorted(spark, odd_dir).collect()]
    nulls_first = [tuple((v is not None, v or "") for v in pair) for pair in got]
    assert nulls_first == sorted(nulls_first)


def test_conform_reorders_and_rejects_missing_columns(spark, data_root):
    custs = spark.read.parquet(f"{data_root}/sf0.01/custs.parquet")
    shuffled = custs.select("custprofession", "custage", "custid", "custlname", "custfname")
    assert customers.conform(shuffled).columns == customers.CUSTOMER_COLUMNS
    with pytest.raises(ValueError, match="custage"):
        customers.conform(custs.drop("custage"))


def test_typed_load_rejects(spark, data_root, odd_dir):
    custs = spark.read.parquet(f"{odd_dir}/custs.parquet")
    fits = custs.count() - customers.non_fitting_customers(custs).count()
    assert 0 < fits < custs.count()


def test_approx_distinct_within_bound(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.state: (r.n_lines, r.est_customers) for r in transactions.approx_distinct_customers_by_state(spark, tables).collect()}
    exact = duck(tables).sql(
        f"WITH t AS (SELECT {transactions.FIELDS} AS f FROM txn_lines) "
        "SELECT f[8], count(*), count(DISTINCT f[3]) FROM t WHERE len(f) >= 8 GROUP BY 1"
    ).fetchall()
    for state, n, distinct in exact:
        assert got[state][0] == n
        assert abs(got[state][1] - distinct) <= (1 if distinct < 20 else 0.05 * distinct)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_of_periods_within_bound(spark, data_root, scale):
    tables = tables_in(data_root, scale)
    got = {(r.first_day, r.last_day): (r.n_lines, r.est_customers) for r in visitors.distinct_customers_by_period(spark, tables).collect()}
    exact = {(a, b): (n, c) for a, b, n, c in duck(tables).sql(visitors.DISTINCT_CUSTOMERS_BY_PERIOD_SQL).fetchall()}
    assert got.keys() == exact.keys() and got
    for period, (n, customers) in exact.items():
        assert got[period][0] == n
        assert abs(got[period][1] - customers) <= (1 if customers < 20 else 0.05 * customers)


def test_periods_may_be_long_empty_or_reversed(spark, data_root):
    summaries = visitors.daily_summaries(spark.read.parquet(f"{data_root}/sf0.01/txn_lines.parquet"))
    asked = [("2023-01-01", "2024-12-31"), ("2023-01-01", "2024-12-31"), ("1999-01-01", "1999-02-01"), ("2024-01-02", "2024-01-01")]
    periods = spark.createDataFrame(asked, "a string, b string").selectExpr("CAST(a AS date) AS first_day", "CAST(b AS date) AS last_day")
    got = {str(r.last_day): (r.n_lines, r.est_customers) for r in visitors.distinct_in_periods(summaries, periods).collect()}
    assert len(got) == 3 and got["1999-02-01"] == got["2024-01-01"] == (0, 0)
    assert got["2024-12-31"][0] == summaries.agg({"n_lines": "sum"}).first()[0]


def test_approx_median_within_rank_bound(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.category: (r.n, r.approx_median) for r in transactions.approx_amount_median_by_category(spark, tables).collect()}
    amounts = duck(tables).sql(
        f"WITH t AS (SELECT {transactions.FIELDS} AS f FROM txn_lines) "
        f"SELECT f[5], list(CAST({transactions.decimal_of('f[4]')} AS DOUBLE) ORDER BY 1) FROM t "
        f"WHERE len(f) = 9 AND {transactions.is_decimal('f[4]')} GROUP BY 1"
    ).fetchall()
    for category, values in amounts:
        values = sorted(values)
        n, median = got[category]
        assert n == len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == median]
        assert positions and min(abs(p - n / 2) for p in positions) <= 0.01 * n + 1
