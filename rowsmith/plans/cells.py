"""The wide-column cell store export and key lookups against it.

A cell is ``(rowkey, family, qualifier, value, version)``; a cell may have older
versions. A transaction record takes, per qualifier of family ``cf``, the value
of the latest version as UTF-8 text. The latest-version choice and the pivot to
one record per row key happen in a single aggregation keyed by row key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.numbers import float_text, float_value
from rowsmith.operators.joins import skew_join
from rowsmith.operators.timeline import with_nearest
from rowsmith.plans.sql_fragments import DECIMAL_RE, is_decimal
from rowsmith.sources.tables import read_table
from rowsmith.workspace import written

TXN_FAMILY = "cf"
# Qualifiers of a transaction record, in record order.
TXN_QUALIFIERS = ["txndate", "custid", "amount", "category", "prodname", "state", "city", "payment"]
RECORD_COLUMNS = ["rowkey", "txnid", "txndate", "custid", "amount", "category", "prodname", "state", "city", "payment"]


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_cells")


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per (rowkey, family, qualifier): its latest version."""
    latest = F.max(F.struct("version", "value")).alias("_latest")
    return cells.groupBy("rowkey", "family", "qualifier").agg(latest).select(
        "rowkey", "family", "qualifier", "_latest.value", "_latest.version"
    )


def cells_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store with only the latest version of each cell."""
    return latest_cells(_cells(spark, tables_dir))


def txn_records(cells: DataFrame, family: str = TXN_FAMILY) -> DataFrame:
    """One typed transaction record per row key with cells of ``family``.

    ``max_by`` over each qualifier's (value, version) pairs picks the latest
    version and pivots in the same aggregate; absent cells give null. The amount
    is read as a 32-bit float (null unless a decimal number).
    """
    mine = cells.where(F.col("family") == family)
    q = F.col("qualifier")
    picks = [
        F.max_by(F.when(q == name, F.col("value")), F.when(q == name, F.col("version"))).alias(name)
        for name in TXN_QUALIFIERS
    ]
    pivoted = mine.groupBy("rowkey").agg(*picks)
    text = {name: F.decode(F.col(name), "UTF-8") for name in TXN_QUALIFIERS}
    return pivoted.select(
        "rowkey",
        F.substring_index("rowkey", " ", 1).alias("txnid"),
        *[text[n].alias(n) if n != "amount" else float_value(text[n]).alias("amount") for n in TXN_QUALIFIERS],
        text["amount"].alias("amount_text"),
    )


def txn_cells_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store row as one typed transaction record."""
    return txn_records(_cells(spark, tables_dir)).select(*RECORD_COLUMNS)


def txn_message(records: DataFrame) -> Column:
    """The outbound JSON message of a record.

    Keys in order: txnid (a JSON number, no leading zeros), then strings txndate,
    custid, price (the amount as a 32-bit float in shortest round-trip text),
    product, category, city, state, paymenttype. Missing cells are JSON null.
    """
    txnid = F.col("txnid")
    body = F.struct(
        F.when(txnid.rlike("^[0-9]+$"), txnid.try_cast("decimal(38,0)")).alias("txnid"),
        F.col("txndate"),
        F.col("custid"),
        float_text("amount").alias("price"),
        F.col("prodname").alias("product"),
        F.col("category"),
        F.col("city"),
        F.col("state"),
        F.col("payment").alias("paymenttype"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def txn_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message per stored transaction with a numeric amount."""
    records = txn_records(_cells(spark, tables_dir)).where(F.col("amount").isNotNull())
    return records.select("rowkey", txn_message(records).alias("json"))


def lookup_messages(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Every message with the record whose row key equals its value exactly.

    One output row per message (row keys are unique among records); ``found``
    tells hits from misses. Hot message values are salted across tasks.
    """
    rec = records.select(
        F.col("rowkey").alias("value"), F.lit(True).alias("_hit"), *[c for c in RECORD_COLUMNS if c not in ("rowkey", "txnid")]
    )
    msgs = messages.select("kpartition", "koffset", "value")
    joined = skew_join(msgs, rec, "value", "left", salt_by=["kpartition", "koffset"])
    return joined.select(
        "kpartition",
        "koffset",
        "value",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        *TXN_QUALIFIERS,
    )


def txn_key_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every message's row key in the store as a batch."""
    messages = read_table(spark, tables_dir, "txn_key_messages")
    return lookup_messages(messages, written(txn_records(_cells(spark, tables_dir)), "records"))


def cell_changes(cells: DataFrame, time: str = "version") -> DataFrame:
    """One row per row key and version of transaction cells: the fields written then, as text, else null."""
    q = F.col("qualifier")
    picks = [F.max(F.when(q == name, F.decode("value", "UTF-8"))).alias(name) for name in TXN_QUALIFIERS]
    return cells.where(F.col("family") == TXN_FAMILY).groupBy("rowkey", F.col("version").alias(time)).agg(*picks)


def record_history(cells: DataFrame) -> DataFrame:
    """Every state of every transaction record, with the time from which and until which it held.

    A version with the same text as before is no change. The current state has no end.
    """
    changes = written(cell_changes(cells.where(F.col("qualifier").isin(TXN_QUALIFIERS)), "valid_from"), "changes")
    seen = with_nearest(changes, "rowkey", ["valid_from"], TXN_QUALIFIERS, "was_")
    changed = [F.col(n).isNotNull() & ~F.col(n).eqNullSafe(F.col(f"was_{n}")) for n in TXN_QUALIFIERS]
    states = seen.where(reduce(or_, changed)).select("rowkey", "valid_from", *[F.coalesce(n, f"was_{n}").alias(n) for n in TXN_QUALIFIERS])
    ended = with_nearest(written(states, "states"), "rowkey", ["valid_from"], ["valid_from"], "next_", later=True)
    return ended.select("rowkey", "valid_from", F.col("next_valid_from").alias("valid_to"), *TXN_QUALIFIERS)


def txn_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored transaction's record said, from when until when."""
    return record_history(_cells(spark, tables_dir))


def lookup_as_of(messages: DataFrame, cells: DataFrame) -> DataFrame:
    """Every message with the transaction fields that the store held when it was published.

    Messages and versions lie on one timeline per row key, where each message takes the
    latest value before it; a version of the same time comes first. Neither a key with
    many versions nor one with many messages meets in one task.
    """
    asked = messages.select("kpartition", "koffset", F.col("value").alias("rowkey"), "ts", F.lit(True).alias("asks"))
    events = cell_changes(cells, "ts").withColumns({"stored": F.lit(True), "asks": F.lit(False)}).unionByName(asked, allowMissingColumns=True)
    seen = with_nearest(written(events, "lookups"), "rowkey", ["ts", "asks"], [*TXN_QUALIFIERS, "stored"], "last_").where("asks")
    fields = [(float_value("last_amount") if n == "amount" else F.col(f"last_{n}")).alias(n) for n in TXN_QUALIFIERS]
    return seen.select("kpartition", "koffset", F.col("rowkey").alias("value"), "ts", F.coalesce("last_stored", F.lit(False)).alias("found"), *fields)


def txn_lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key message enriched from the store as it stood at the message's publish time."""
    return lookup_as_of(read_table(spark, tables_dir, "txn_key_messages"), _cells(spark, tables_dir))


def enriched_txn_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (state, payment) of enriched messages: message count and amount total.

    Messages are first counted per value, so a hot key is one row before the
    join; each record's amount then counts once per message that found it.
    """
    per_value = read_table(spark, tables_dir, "txn_key_messages").groupBy("value").agg(F.count(F.lit(1)).alias("_m"))
    records = txn_records(_cells(spark, tables_dir)).where(F.col("amount").isNotNull())
    joined = per_value.join(records.withColumnRenamed("rowkey", "value"), "value")
    return joined.groupBy("state", "payment").agg(
        F.sum("_m").alias("n"), F.sum(F.col("_m") * F.col("amount").cast("double")).alias("total")
    )


# ---- DuckDB expected-result SQL ----

CELLS_LATEST_VERSION_SQL = (
    "SELECT rowkey, family, qualifier, value, timezone('UTC', version) AS version FROM (SELECT *, row_number() OVER "
    "(PARTITION BY rowkey, family, qualifier ORDER BY version DESC) AS r FROM txn_cells) WHERE r = 1"
)
_PICKS = ", ".join(f"max(CASE WHEN qualifier = '{q}' THEN decode(value) END) AS {q}" for q in TXN_QUALIFIERS)
_FLOAT = f"(CASE WHEN {is_decimal('amount')} THEN CAST(regexp_extract(amount, '{DECIMAL_RE}', 1) AS FLOAT) END)"
RECORDS_SQL = (
    f"SELECT rowkey, split_part(rowkey, ' ', 1) AS txnid, {_PICKS} FROM "
    f"({CELLS_LATEST_VERSION_SQL}) WHERE family = 'cf' GROUP BY rowkey"
)
TXN_CELLS_PIVOT_SQL = (
    f"SELECT rowkey, txnid, txndate, custid, {_FLOAT} AS amount, category, prodname, state, city, payment "
    f"FROM ({RECORDS_SQL})"
)
TXN_KEY_LOOKUP_BATCH_SQL = (
    "SELECT m.kpartition, m.koffset, m.value, r.rowkey IS NOT NULL AS found, r.txndate, r.custid, r.amount, "
    f"r.category, r.prodname, r.state, r.city, r.payment FROM txn_key_messages m LEFT JOIN ({TXN_CELLS_PIVOT_SQL}) r "
    "ON m.value = r.rowkey"
)
ENRICHED_TXN_BY_PAYMENT_SQL = (
    "SELECT r.state, r.payment, count(*) AS n, sum(CAST(r.amount AS DOUBLE)) AS total FROM txn_key_messages m "
    f"JOIN ({TXN_CELLS_PIVOT_SQL}) r ON m.value = r.rowkey WHERE r.amount IS NOT NULL GROUP BY 1, 2"
)
_CHANGES = (
    "SELECT rowkey, version, " + ", ".join(f"max(CASE WHEN qualifier = '{q}' THEN decode(value) END) AS {q}" for q in TXN_QUALIFIERS)
    + " FROM txn_cells WHERE family = 'cf' AND qualifier IN ('" + "', '".join(TXN_QUALIFIERS) + "') GROUP BY 1, 2"
)
_STATES = "SELECT rowkey, version, " + ", ".join(
    f"last_value({q} IGNORE NULLS) OVER (PARTITION BY rowkey ORDER BY version) AS {q}" for q in TXN_QUALIFIERS
) + f" FROM ({_CHANGES})"
TXN_RECORD_HISTORY_SQL = (
    f"SELECT rowkey, timezone('UTC', version), timezone('UTC', lead(version) OVER (PARTITION BY rowkey ORDER BY version)), {', '.join(TXN_QUALIFIERS)} "
    f"FROM (SELECT *, ({', '.join(TXN_QUALIFIERS)}) IS DISTINCT FROM lag(({', '.join(TXN_QUALIFIERS)})) OVER (PARTITION BY rowkey ORDER BY version) AS new "
    f"FROM ({_STATES})) WHERE new"
)
TXN_LOOKUP_AS_OF_SQL = (
    f"SELECT m.kpartition, m.koffset, m.value, timezone('UTC', m.ts), EXISTS (SELECT 1 FROM txn_cells c WHERE family = 'cf' AND c.rowkey = m.value AND c.version <= m.ts), "
    + ", ".join(_FLOAT.replace("amount", "s.amount") if q == "amount" else f"s.{q}" for q in TXN_QUALIFIERS)
    + f" FROM txn_key_messages m ASOF LEFT JOIN ({_STATES}) s ON m.value = s.rowkey AND m.ts >= s.version"
)
TXN_JSON_MESSAGES_SQL = (
    "SELECT rowkey, json_object('txnid', CASE WHEN regexp_full_match(txnid, '[0-9]+') THEN CAST(txnid AS DECIMAL(38,0)) END, "
    "'txndate', txndate, 'custid', custid, 'price', CAST(amount AS VARCHAR), 'product', prodname, 'category', category, "
    "'city', city, 'state', state, 'paymenttype', payment)::VARCHAR AS json "
    f"FROM ({TXN_CELLS_PIVOT_SQL}) WHERE amount IS NOT NULL"
)
