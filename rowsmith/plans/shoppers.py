"""What customers buy: products bought together, and customers scored by their purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.dates import txn_date
from rowsmith.functions.numbers import EXACT_DECIMAL, round_money
from rowsmith.functions.text import field, split_quoted
from rowsmith.operators.joins import broadcast_if_small
from rowsmith.operators.lines import split_lines
from rowsmith.operators.ranks import with_smaller_count
from rowsmith.plans.sql_fragments import QUOTED_FIELDS, date_of
from rowsmith.sources.tables import read_lines
from rowsmith.workspace import written

BLOCK_PRODUCTS = 128


def baskets(lines: DataFrame) -> DataFrame:
    """(custid, products): the sorted set of products that each customer ever bought.

    Lines count if they have nine fields, a customer and a product. Commas within double
    quotes don't separate fields.
    """
    split = lines.select(F.explode(F.array(split_quoted("line"))).alias("f")).where(F.size("f") == 9)
    bought = split.select(F.trim(field("f", 2)).alias("custid"), F.trim(field("f", 5)).alias("product")).where("custid <> '' AND product <> ''")
    return bought.groupBy("custid").agg(F.array_sort(F.collect_set("product")).alias("products"))


def pairs_in_baskets(found: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(product_a, product_b, n_both): in how many of the baskets two different products lie together.

    Large baskets are cut into blocks of products, and pairs of blocks are dealt to all
    tasks, so a customer who bought everything doesn't fill one of them. Pairs are counted
    before the shuffle.
    """
    starts = F.sequence(F.lit(0), F.size("products") - 1, F.lit(block))
    cut = found.select("custid", F.transform(starts, lambda i: F.slice("products", i + 1, block)).alias("blocks"))
    firsts = cut.select("custid", "blocks", F.posexplode("blocks").alias("i", "first"))
    met = firsts.select("custid", "i", "first", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "second"))
    dealt = met.repartition("custid", "i", "j").select(F.explode("first").alias("product_a"), "second")
    pairs = dealt.select("product_a", F.explode(F.filter("second", lambda b: b > F.col("product_a"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_both"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of products, the customers who bought both, and how that compares with chance.

    ``lift`` is 1 if buying one says nothing about the other.
    """
    found = written(baskets(read_lines(spark, tables_dir, "txn_lines")), "baskets")
    buyers = written(found.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n")), "buyers")
    pairs = pairs_in_baskets(found)
    for side in ("a", "b"):
        pairs = pairs.join(broadcast_if_small(buyers.toDF(f"product_{side}", f"n_{side}")), f"product_{side}")
    lift = F.col("n_both").cast("double") * found.count() / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def purchases(lines: DataFrame) -> DataFrame:
    """(txnid, custid, txndate, amount): each purchase once, from lines with a real date and a plain amount."""
    split = split_lines(lines, keep_trailing=True).where(F.col("nfields") >= 9)
    amount = field("fields", 3)
    typed = split.select(
        field("fields", 0).alias("txnid"),
        field("fields", 2).alias("custid"),
        txn_date(field("fields", 1)).alias("txndate"),
        F.when(amount.rlike(r"^[0-9]+(\.[0-9]+)?$"), amount.try_cast(EXACT_DECIMAL)).alias("amount"),
    )
    return typed.where("txndate IS NOT NULL AND amount IS NOT NULL").distinct()


def fifth(smaller: str, rows: int) -> Column:
    """Score 1 to 5 of a row from the number of rows with a smaller value."""
    return (F.floor(F.col(smaller) * 5 / F.lit(rows)) + 1).cast("int")


def rfm_scores(bought: DataFrame) -> DataFrame:
    """Score every customer of ``bought`` from 1 to 5 on last purchase date, number of purchases and spend.

    A score says in which fifth of all customers a value lies; equal values score alike.
    """
    totals = bought.groupBy("custid").agg(F.max("txndate").alias("last_date"), F.count(F.lit(1)).alias("n"), round_money(F.sum("amount")).alias("total"))
    scored = totals = written(totals, "customer_totals")
    customers = totals.count()
    for column, smaller in (("last_date", "older"), ("n", "rarer"), ("total", "lower")):
        scored = with_smaller_count(scored, column, smaller)
    scores = [fifth(smaller, customers).alias(name) for smaller, name in (("older", "r"), ("rarer", "f"), ("lower", "m"))]
    return scored.select("custid", "last_date", "n", "total", *scores)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of all buying customers."""
    return rfm_scores(purchases(read_lines(spark, tables_dir, "txn_lines")))


def cohort_activity(lines: DataFrame) -> DataFrame:
    """(cohort, month, n_customers, n_active): customers by the month they first bought in, and how many bought in each month since.

    Months are given by their first day and run to the latest one of all lines, with zeros
    for those in which nobody of a cohort bought.
    """
    split = split_lines(lines, keep_trailing=True).where(F.col("nfields") >= 9)
    bought = split.select(F.trim(field("fields", 2)).alias("custid"), F.trunc(txn_date(field("fields", 1)), "month").alias("month"))
    months = bought.where("custid <> '' AND month IS NOT NULL").groupBy("custid").agg(F.collect_set("month").alias("months"))
    own = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = written(own.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active")), "cohort_months")
    sizes = active.where("cohort = month").select("cohort", F.col("n_active").alias("n_customers"))
    until = sizes.withColumn("latest", active.agg(F.max("month")).scalar())
    grid = until.select("cohort", "n_customers", F.explode(F.sequence("cohort", "latest", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.join(active, ["cohort", "month"], "left").select("cohort", "month", "n_customers", F.coalesce("n_active", F.lit(0).cast("bigint")).alias("n_active"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month."""
    return cohort_activity(read_lines(spark, tables_dir, "txn_lines"))


# ---- DuckDB expected-result SQL ----

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH b AS (SELECT DISTINCT f[3] AS c, f[6] AS p FROM (SELECT {QUOTED_FIELDS} AS f FROM txn_lines) WHERE len(f) = 9 AND f[3] <> '' AND f[6] <> ''), "
    "n AS (SELECT p, count(*) AS n FROM b GROUP BY 1) "
    "SELECT x.p, y.p, count(*) AS n_both, any_value(nx.n), any_value(ny.n), "
    "count(*)::DOUBLE * (SELECT count(DISTINCT c) FROM b) / (any_value(nx.n)::DOUBLE * any_value(ny.n)) AS lift "
    "FROM b x JOIN b y ON x.c = y.c AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY 1, 2"
)
CUSTOMER_RFM_SCORES_SQL = (
    f"WITH p AS (SELECT DISTINCT f[1] AS t, f[3] AS custid, {date_of('f[2]')} AS d, CASE WHEN regexp_full_match(f[4], '[0-9]+([.][0-9]+)?') THEN f[4]::DECIMAL(28,10) END AS a "
    "FROM (SELECT string_split(line, ',') AS f FROM txn_lines) WHERE len(f) >= 9), "
    "c AS (SELECT custid, max(d) AS last_date, count(*) AS n, round(sum(a), 2)::DECIMAL(20,2) AS total FROM p WHERE d IS NOT NULL AND a IS NOT NULL GROUP BY 1) "
    "SELECT custid, last_date, n, total, "
    + ", ".join(f"(1 + 5 * (rank() OVER (ORDER BY {v}) - 1) // count(*) OVER ())::INTEGER" for v in ("last_date", "n", "total"))
    + " FROM c"
)
CUSTOMER_RETENTION_SQL = (
    f"WITH l AS (SELECT trim(f[3], ' ') AS c, date_trunc('month', {date_of('f[2]')})::DATE AS m FROM (SELECT string_split(line, ',') AS f FROM txn_lines) WHERE len(f) >= 9), "
    "t AS (SELECT DISTINCT c, m FROM l WHERE c <> '' AND m IS NOT NULL), g AS (SELECT c, min(m) AS cohort FROM t GROUP BY c), "
    "a AS (SELECT cohort, m, count(*) AS n FROM t JOIN g USING (c) GROUP BY 1, 2), "
    "r AS (SELECT cohort, n, unnest(generate_series(cohort, (SELECT max(m) FROM t), INTERVAL 1 MONTH))::DATE AS m FROM a WHERE cohort = m) "
    "SELECT r.cohort, r.m, r.n, coalesce(a.n, 0) FROM r LEFT JOIN a ON a.cohort = r.cohort AND a.m = r.m"
)
