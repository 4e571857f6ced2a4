"""Sales transactions landed as comma-separated lines.

Field layout: ``txnid,txndate,custid,amount,category,product,city,state,spendby``.
Lines are split at every comma (quotes not special, trailing empty fields
dropped); a product with a quoted comma shifts the later fields, which the
queries keep as written. One customer carries about a tenth of all lines and the
states are skewed, so every per-key computation is an aggregate (partial
aggregation before the shuffle) or a skew-aware join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.dates import is_us_date, txn_date
from rowsmith.functions.numbers import decimal_value, is_decimal_text, round_money
from rowsmith.functions.text import field, split_quoted
from rowsmith.operators.joins import broadcast_if_small, skew_join
from rowsmith.operators.lines import split_lines
from rowsmith.operators.topk import top_k
from rowsmith.plans.cells import txn_records
from rowsmith.plans.sql_fragments import FIELDS, decimal_of, is_decimal, money
from rowsmith.sources.sinks import write_parquet
from rowsmith.sources.tables import read_lines, read_table
from rowsmith.workspace import fresh_dir, written


def txn_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``txn_lines`` with ``fields`` and ``nfields``."""
    return split_lines(read_lines(spark, tables_dir, "txn_lines"))


def _strip_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def state_counts(lines: DataFrame) -> DataFrame:
    """Lines per state (field 7 as written) over lines with at least 8 fields."""
    return lines.where(F.col("nfields") >= 8).groupBy(field("fields", 7).alias("state")).agg(
        F.count(F.lit(1)).alias("n")
    )


def state_txn_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines per state."""
    return state_counts(txn_fields(spark, tables_dir))


def state_counts_by_name_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction lines per state, ordered by state descending."""
    return state_txn_counts(spark, tables_dir).orderBy(F.desc("state"))


def state_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: lines, lines with a valid amount and their exact total in cents."""
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") >= 8)
    amount = decimal_value(field("fields", 3))
    return lines.groupBy(field("fields", 7).alias("state")).agg(
        F.count(F.lit(1)).alias("n"), F.count(amount).alias("n_amount"), round_money(F.sum(amount)).alias("total")
    )


def state_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (state, category) of 9-field lines, trimmed: lines and amount total."""
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") == 9)
    amount = decimal_value(field("fields", 3))
    return lines.groupBy(
        _strip_ws(field("fields", 7)).alias("state"), _strip_ws(field("fields", 4)).alias("category")
    ).agg(F.count(F.lit(1)).alias("n"), round_money(F.sum(amount)).alias("total"))


def _spend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with at least 4 fields: custid, txndate text and exact amount (null if invalid)."""
    return txn_fields(spark, tables_dir).where(F.col("nfields") >= 4).select(
        field("fields", 2).alias("custid"),
        field("fields", 1).alias("txndate"),
        decimal_value(field("fields", 3)).alias("amount"),
    )


def spend_by_state_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and payment type of 9-field lines (as written): lines, valid amounts, total."""
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") == 9)
    amount = decimal_value(field("fields", 3))
    return lines.groupBy(field("fields", 7).alias("state"), field("fields", 8).alias("spendby")).agg(
        F.count(F.lit(1)).alias("n"), F.count(amount).alias("n_amount"), round_money(F.sum(amount)).alias("total")
    )


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total amount, ranked 1..k."""
    per_customer = (
        _spend_lines(spark, tables_dir)
        .where(F.col("amount").isNotNull())
        .groupBy("custid")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("exact"))
    )
    best = top_k(per_customer, "exact", k, ["custid"])
    # At most k rows remain, so one ranking task is bounded.
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("exact"), "custid"))
    )
    return ranked.select("rank", "custid", "n", round_money("exact").alias("total"))


def hot_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines and spend of the customer on the most lines (ties: smallest id).

    One pass, no join: lines are reduced to (customer, month) totals, then to
    one row per customer carrying its line count and its month rows (at most
    one per calendar month in the data, however many lines the customer has).
    The top customer is taken without a global sort and its months unfolded.
    """
    lines = _spend_lines(spark, tables_dir)
    monthly = lines.groupBy("custid", F.trunc(txn_date("txndate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("exact")
    )
    per_customer = monthly.groupBy("custid").agg(
        F.sum("n").alias("_lines"), F.collect_list(F.struct("month", "n", "exact")).alias("_months")
    )
    hottest = top_k(per_customer, "_lines", 1, ["custid"])
    months = hottest.select("custid", F.inline("_months"))
    return months.select("custid", "month", "n", round_money("exact").alias("total"))


def daily_txn_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction date (both spellings; null its own group): lines and total."""
    lines = _spend_lines(spark, tables_dir)
    return lines.groupBy(txn_date("txndate").alias("txndate")).agg(
        F.count(F.lit(1)).alias("n"), round_money(F.sum("amount")).alias("total")
    )


def duplicate_txn_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids on two or more lines, with line count and distinct line texts.

    Texts are told apart by a 128-bit digest, so no line text is shuffled.
    """
    lines = read_lines(spark, tables_dir, "txn_lines")
    digest = F.unhex(F.md5("line"))
    ids = lines.select(F.substring_index("line", ",", 1).alias("txnid"), digest.alias("digest")).where(F.col("txnid") != "")
    return (
        ids.groupBy("txnid")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("digest").alias("n_texts"))
        .where(F.col("n_lines") >= 2)
    )


def txn_line_rejects_of(lines: DataFrame) -> DataFrame:
    """Lines failing validation, with the first failed rule as ``reason``.

    Rules in order: ``field_count`` (not exactly 9 fields, trailing empty fields
    counted), ``bad_txnid`` / ``bad_custid`` (field 0 / 2 not ASCII digits),
    ``bad_date`` (field 1 not a real MM-DD-YYYY date), ``bad_amount`` (field 3
    not a plain decimal such as 040.33), ``empty_state`` (field 7 blank).
    """
    split = split_lines(lines, keep_trailing=True)
    f = F.col("fields")
    reason = (
        F.when(F.col("nfields") != 9, "field_count")
        .when(~field(f, 0).rlike("^[0-9]+$"), "bad_txnid")
        .when(~is_us_date(field(f, 1)), "bad_date")
        .when(~field(f, 3).rlike(r"^[0-9]+(\.[0-9]+)?$"), "bad_amount")
        .when(~field(f, 2).rlike("^[0-9]+$"), "bad_custid")
        .when(F.trim(field(f, 7)) == "", "empty_state")
    )
    return split.select("file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def txn_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate transaction lines, write the rejects to a quarantine table and return it."""
    quarantine = fresh_dir(spark, "txn_rejects")
    write_parquet(txn_line_rejects_of(read_lines(spark, tables_dir, "txn_lines")), quarantine)
    return spark.read.parquet(quarantine)


CLEAN_COLUMNS = ("txnid", "txndate", "custid", "amount", "category", "product", "city", "state", "spendby")


def checked_txns(lines: DataFrame) -> DataFrame:
    """(file, line_no, line, valid, row): every line, with its typed transaction if it is valid.

    Commas within double quotes don't separate fields.
    """
    fields = F.transform(split_quoted("line"), lambda f: F.trim(f))
    split = lines.select("file", "line_no", "line", F.explode(F.array(fields)).alias("f"))
    text = [field("f", i) for i in range(9)]
    date = txn_date(text[1])
    valid = (
        (F.size("f") == 9) & text[0].rlike("^[0-9]{1,18}$") & date.isNotNull()
        & text[2].rlike("^[0-9]+$") & text[3].rlike(r"^[0-9]{1,8}(\.[0-9]{1,2})?$")
    )
    typed = [text[0].try_cast("bigint"), date, text[2], text[3].try_cast("decimal(10,2)"), *text[4:7], F.upper(text[7]), F.upper(text[8])]
    named = [F.when(c != "", c).alias(n) if i > 3 else c.alias(n) for i, (c, n) in enumerate(zip(typed, CLEAN_COLUMNS))]
    return split.select("file", "line_no", "line", F.coalesce(valid, F.lit(False)).alias("valid"), F.struct(*named).alias("row"))


def first_txns(checked: DataFrame) -> DataFrame:
    """(file, row): the first valid line of each transaction id, by file and line number."""
    best = F.min_by(F.struct("file", "row"), F.struct("file", "line_no")).alias("t")
    return checked.where("valid").groupBy(F.col("row.txnid").alias("txnid")).agg(best).select("t.*")


def write_by_month(txns: DataFrame, table: str, mode: str = "errorifexists") -> None:
    """Write ``txns`` partitioned by month, in as many files a month as its size asks for.

    Rebalancing splits a large month over tasks and puts small ones together. Months
    without rows in ``txns`` stay as they are when appending.
    """
    dated = txns.withColumn("month", F.date_format("txndate", "yyyy-MM"))
    dated.hint("rebalance", "month").write.mode(mode).partitionBy("month").parquet(table)


def load_clean_txns(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write one typed row per transaction id to ``table``, by month, and invalid lines to ``quarantine``.

    The first valid line of an id counts. Returns the table.
    """
    checked = checked_txns(lines)
    write_parquet(checked.where(~F.col("valid")).select("file", "line_no", "line"), quarantine)
    write_by_month(first_txns(checked).select("row.*"), table)
    return lines.sparkSession.read.parquet(table).select(*CLEAN_COLUMNS)


def txn_clean_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean transaction table: typed, one row per id, partitioned by month."""
    out = fresh_dir(spark, "txn_clean")
    return load_clean_txns(read_lines(spark, tables_dir, "txn_lines"), f"{out}/table", f"{out}/quarantine")


def _agreement(custid, date, amount):
    """What a line and a record must share to agree: null if any part is missing or unreadable."""
    plain = F.when(amount.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.regexp_replace(F.regexp_replace(amount, r"^0+(?=[0-9])", ""), r"\.0+$|(?<=\.[0-9]{0,99}[1-9])0+$", ""))
    return F.concat(plain, F.lit("|"), txn_date(date).cast("string"), F.lit("|"), custid)


def txn_store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction id: its lines, its store records and whether any two of them agree."""
    lines = split_lines(read_lines(spark, tables_dir, "txn_lines"), keep_trailing=True).where(F.col("nfields") >= 4)
    lined = lines.select(field("fields", 0).alias("txnid"), _agreement(field("fields", 2), field("fields", 1), field("fields", 3)).alias("key"), F.lit(1).alias("l"), F.lit(0).alias("r"))
    records = txn_records(read_table(spark, tables_dir, "txn_cells"))
    stored = records.select("txnid", _agreement(F.col("custid"), F.col("txndate"), F.col("amount_text")).alias("key"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    by_key = lined.union(stored).groupBy("txnid", "key").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    agree = F.col("key").isNotNull() & (F.col("l") > 0) & (F.col("r") > 0)
    found = by_key.groupBy("txnid").agg(F.sum("l").alias("n_lines"), F.sum("r").alias("n_records"), F.bool_or(agree).alias("agree"))
    status = F.when(F.col("n_records") == 0, "not_stored").when(F.col("n_lines") == 0, "no_line").when(F.col("agree"), "match").otherwise("differs")
    return found.select("txnid", "n_lines", "n_records", status.alias("status"))


def txn_state_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 0 (txnid) and 7 (state) of lines with at least 8 fields."""
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") >= 8)
    return lines.select(
        "file", "line_no", field("fields", 0).alias("txnid"), field("fields", 7).alias("state"), "nfields"
    )


def state_extracts_cached(spark: SparkSession, tables_dir: str, states: tuple[str, ...] = ("California", "Texas")) -> DataFrame:
    """Extract the lines of several states from one cached parse.

    The lines are parsed once and only the lines of the wanted states are
    cached; each extract is written as its own output from that cache, the cache
    is released afterwards and the written extracts are returned.
    """
    parsed = (
        txn_fields(spark, tables_dir)
        .where(F.col("nfields") >= 8)
        .select("file", "line_no", "fields", field("fields", 7).alias("_state"))
        .where(F.col("_state").isin(list(states)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    out = fresh_dir(spark, "state_extracts")
    try:
        for i, state in enumerate(states):
            extract = parsed.where(F.col("_state") == state).select(
                "file", "line_no", F.lit(state).alias("extract"), "fields"
            )
            write_parquet(extract, f"{out}/{i}")
    finally:
        parsed.unpersist()
    return spark.read.parquet(*[f"{out}/{i}" for i in range(len(states))])


# Payment types and their codes.
PAYMENT_CODES = [("credit", "CR"), ("cash", "CA")]


def payment_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each line's payment type (field 8) to the small literal code table."""
    codes = spark.createDataFrame(PAYMENT_CODES, "spendby string, pay_code string")
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") >= 9)
    spend = lines.select("file", "line_no", field("fields", 8).alias("spendby"))
    # The code table is a two-row literal.
    return spend.join(F.broadcast(codes), "spendby").select("file", "line_no", "spendby", "pay_code")


def state_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (code, name) pairs from the 2-field lines of the mixed customer/state file."""
    lines = split_lines(read_lines(spark, tables_dir, "cust_state_lines")).where(F.col("nfields") == 2)
    return lines.select(field("fields", 0).alias("state_code"), field("fields", 1).alias("state")).distinct()


def txn_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach the state code to each line whose state (field 7) equals a listed name."""
    codes = broadcast_if_small(written(state_list(spark, tables_dir), "state_codes"))
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") >= 8)
    states = lines.select("file", "line_no", field("fields", 7).alias("state"))
    return states.join(codes, "state").select("file", "line_no", "state", "state_code")


def approx_distinct_customers_by_state(spark: SparkSession, tables_dir: str, rsd: float = 0.015) -> DataFrame:
    """Per state: exact line count and a HyperLogLog++ estimate of distinct customers.

    ``rsd`` 0.015 gives 8192 registers (about 1.2% standard error), so a 5% bound
    holds with a wide margin while each group's sketch stays a few kilobytes.
    """
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") >= 8)
    return lines.groupBy(field("fields", 7).alias("state")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(field("fields", 2), rsd).alias("est_customers"),
    )


def approx_amount_median_by_category(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per category of 9-field lines with a valid amount: count and approximate median."""
    lines = txn_fields(spark, tables_dir).where((F.col("nfields") == 9) & is_decimal_text(field("fields", 3)))
    amount = decimal_value(field("fields", 3)).cast("double")
    return lines.groupBy(field("fields", 4).alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(amount, 0.5, accuracy).alias("approx_median")
    )


def _txn_customer_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = txn_fields(spark, tables_dir).where(F.col("nfields") >= 3)
    txns = lines.select(
        "file",
        "line_no",
        field("fields", 0).alias("txnid"),
        field("fields", 2).alias("custid"),
        F.coalesce(field("fields", 3), F.lit("")).alias("amount"),
    )
    return txns, read_table(spark, tables_dir, "custs")


_TXN_CUSTOMER_COLUMNS = [
    "file", "line_no", "txnid", "custid", "amount", "custfname", "custlname", "custage", "custprofession",
]


def txn_customer_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    """Transaction lines joined to customer rows on exact custid text.

    The hot customer's lines are spread over salt buckets, so its pairs are built
    by many tasks; repeated lines and repeated customer rows multiply.
    """
    txns, custs = _txn_customer_sides(spark, tables_dir)
    return skew_join(txns, custs, "custid", how, salt_by=["file", "line_no"]).select(*_TXN_CUSTOMER_COLUMNS)


def txn_customer_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction line paired with every customer row of its customer id."""
    return txn_customer_join(spark, tables_dir, "inner")


def txn_customer_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction line, with its customer rows where they exist."""
    return txn_customer_join(spark, tables_dir, "left")


def txn_customer_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row, with its transaction lines where they exist."""
    return txn_customer_join(spark, tables_dir, "right")


def customer_spend_by_profession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer profession: joined lines, distinct customers and spend.

    Lines are first reduced to one row per customer id (count and exact sum), so
    the hot customer is a single row before it meets the customer table; the
    join multiplies those per-customer totals by the customer's distinct rows.
    The customer rows are shuffled once, by id: that layout serves both their
    deduplication and the join, so neither side is shuffled again.
    """
    per_customer = (
        _spend_lines(spark, tables_dir)
        .groupBy("custid")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("spend"))
    )
    customers = read_table(spark, tables_dir, "custs").repartition("custid").distinct()
    joined = per_customer.join(customers, "custid")
    return joined.groupBy("custprofession").agg(
        F.sum("lines").alias("n_txn"),
        F.count_distinct("custid").alias("n_cust"),
        round_money(F.sum("spend")).alias("total"),
    )


# ---- DuckDB expected-result SQL ----

_T = f"WITH t AS (SELECT file, line_no, line, {FIELDS} AS f FROM txn_lines)\n"
STATE_TXN_COUNTS_SQL = _T + "SELECT f[8] AS state, count(*) AS n FROM t WHERE len(f) >= 8 GROUP BY 1"
STATE_COUNTS_BY_NAME_DESC_SQL = STATE_TXN_COUNTS_SQL + " ORDER BY 1 DESC"
STATE_AMOUNT_TOTALS_SQL = (
    _T + f"SELECT f[8] AS state, count(*) AS n, count({decimal_of('f[4]')}) AS n_amount, "
    f"{money('sum(' + decimal_of('f[4]') + ')')} AS total FROM t WHERE len(f) >= 8 GROUP BY 1"
)
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
STATE_CATEGORY_REVENUE_SQL = (
    _T + f"SELECT {_TRIM.format(x='f[8]')} AS state, {_TRIM.format(x='f[5]')} AS category, count(*) AS n, "
    f"{money('sum(' + decimal_of('f[4]') + ')')} AS total FROM t WHERE len(f) = 9 GROUP BY 1, 2"
)
TOP_CUSTOMERS_BY_SPEND_SQL = (
    _T + f"SELECT CAST(row_number() OVER (ORDER BY s DESC, custid) AS INTEGER) AS rank, custid, n, {money('s')} AS total "
    f"FROM (SELECT f[3] AS custid, count(*) AS n, sum({decimal_of('f[4]')}) AS s FROM t "
    f"WHERE len(f) >= 4 AND {is_decimal('f[4]')} GROUP BY 1) ORDER BY s DESC, custid LIMIT 10"
)
_DATE = (
    "(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN TRY_STRPTIME({x}, '%m-%d-%Y')::DATE "
    "WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_STRPTIME({x}, '%Y-%m-%d')::DATE END)"
)
DAILY_TXN_TOTALS_SQL = (
    _T + f"SELECT {_DATE.format(x='f[2]')} AS txndate, count(*) AS n, {money('sum(' + decimal_of('f[4]') + ')')} AS total "
    "FROM t WHERE len(f) >= 4 GROUP BY 1"
)
HOT_CUSTOMER_ACTIVITY_SQL = (
    _T + "SELECT f[3] AS custid, date_trunc('month', " + _DATE.format(x="f[2]") + ")::DATE AS month, count(*) AS n, "
    f"{money('sum(' + decimal_of('f[4]') + ')')} AS total FROM t WHERE len(f) >= 4 AND f[3] = "
    "(SELECT f[3] FROM t WHERE len(f) >= 4 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) GROUP BY 1, 2"
)
DUPLICATE_TXN_IDS_SQL = (
    "SELECT txnid, count(*) AS n_lines, count(DISTINCT line) AS n_texts FROM "
    "(SELECT split_part(line, ',', 1) AS txnid, line FROM txn_lines) WHERE txnid <> '' GROUP BY 1 HAVING count(*) >= 2"
)
TXN_LINE_REJECTS_SQL = (
    "SELECT file, line_no, line, reason FROM (SELECT file, line_no, line, CASE "
    "WHEN len(a) <> 9 THEN 'field_count' "
    "WHEN NOT regexp_full_match(a[1], '[0-9]+') THEN 'bad_txnid' "
    "WHEN NOT (regexp_full_match(a[2], '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND TRY_STRPTIME(a[2], '%m-%d-%Y') IS NOT NULL) THEN 'bad_date' "
    r"WHEN NOT regexp_full_match(a[4], '[0-9]+(\.[0-9]+)?') THEN 'bad_amount' "
    "WHEN NOT regexp_full_match(a[3], '[0-9]+') THEN 'bad_custid' "
    "WHEN trim(a[8]) = '' THEN 'empty_state' END AS reason "
    "FROM (SELECT *, string_split(line, ',') AS a FROM txn_lines)) WHERE reason IS NOT NULL"
)
TXN_STATE_FIELDS_SQL = (
    _T + "SELECT file, line_no, f[1] AS txnid, f[8] AS state, CAST(len(f) AS INTEGER) AS nfields FROM t WHERE len(f) >= 8"
)
STATE_EXTRACTS_CACHED_SQL = (
    _T + "SELECT file, line_no, f[8] AS extract, f AS fields FROM t WHERE len(f) >= 8 AND f[8] IN ('California', 'Texas')"
)
PAYMENT_CODE_LOOKUP_SQL = (
    _T + "SELECT file, line_no, f[9] AS spendby, c.pay_code FROM t "
    "JOIN (VALUES ('credit', 'CR'), ('cash', 'CA')) c(spendby, pay_code) ON f[9] = c.spendby WHERE len(f) >= 9"
)
TXN_STATE_CODES_SQL = (
    _T + "SELECT file, line_no, f[8] AS state, s.code AS state_code FROM t JOIN "
    f"(SELECT DISTINCT g[1] AS code, g[2] AS name FROM (SELECT {FIELDS} AS g FROM cust_state_lines) WHERE len(g) = 2) s "
    "ON f[8] = s.name WHERE len(f) >= 8"
)
_TC = (
    _T + ", x AS (SELECT file, line_no, f[1] AS txnid, f[3] AS custid, coalesce(f[4], '') AS amount FROM t WHERE len(f) >= 3)\n"
)
TXN_CUSTOMER_INNER_SQL = (
    _TC + "SELECT x.file, x.line_no, x.txnid, x.custid, x.amount, c.custfname, c.custlname, c.custage, c.custprofession "
    "FROM x JOIN custs c ON x.custid = c.custid"
)
TXN_CUSTOMER_LEFT_SQL = TXN_CUSTOMER_INNER_SQL.replace("FROM x JOIN custs", "FROM x LEFT JOIN custs")
TXN_CUSTOMER_RIGHT_SQL = (
    _TC + "SELECT x.file, x.line_no, x.txnid, c.custid, x.amount, c.custfname, c.custlname, c.custage, c.custprofession "
    "FROM x RIGHT JOIN custs c ON x.custid = c.custid"
)
CUSTOMER_SPEND_BY_PROFESSION_SQL = (
    _T + f"SELECT c.custprofession, count(*) AS n_txn, count(DISTINCT c.custid) AS n_cust, "
    f"{money('sum(' + decimal_of('f[4]') + ')')} AS total FROM t JOIN (SELECT DISTINCT * FROM custs) c ON f[3] = c.custid "
    "WHERE len(f) >= 4 GROUP BY 1"
)
SPEND_BY_STATE_PAYMENT_SQL = (
    _T + f"SELECT f[8] AS state, f[9] AS spendby, count(*) AS n, count({decimal_of('f[4]')}) AS n_amount, "
    f"{money('sum(' + decimal_of('f[4]') + ')')} AS total FROM t WHERE len(f) = 9 GROUP BY 1, 2"
)
