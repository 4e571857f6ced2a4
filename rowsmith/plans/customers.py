"""Customer records: the customer CSV (all text) and the mixed customer/state file.

``custage`` is text that may be padded (' 45'), fractional ('40.5') or junk
('abc', 'n/a'). Numeric predicates read it with the decimal-number rule; typed
loads accept only whole numbers in 32-bit range. Repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rowsmith.functions.numbers import decimal_value, whole_int
from rowsmith.functions.sql import register_sql_functions
from rowsmith.functions.text import field
from rowsmith.operators.lines import split_lines
from rowsmith.plans.sql_fragments import FIELDS, decimal_of, whole_of
from rowsmith.sources.sinks import write_parquet
from rowsmith.sources.tables import read_lines, read_table
from rowsmith.workspace import fresh_dir

CUSTOMER_COLUMNS = ["custid", "custfname", "custlname", "custage", "custprofession"]
# The declared customer record type.
CUSTOMER_SCHEMA = StructType(
    [
        StructField("custid", IntegerType()),
        StructField("custfname", StringType()),
        StructField("custlname", StringType()),
        StructField("custage", IntegerType()),
        StructField("custprofession", StringType()),
    ]
)


def _custs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "custs")


def age(c: str = "custage"):
    """The numeric age: a decimal-number text, else null."""
    return decimal_value(c)


def teachers_over_40_of(custs: DataFrame, form: str = "combined", profession: str = "Teacher", min_age: int = 40) -> DataFrame:
    """Customers of ``profession`` older than ``min_age``, stated in one of four forms.

    ``columns``: two chained column conditions; ``combined``: one condition;
    ``sql_eq`` / ``sql``: SQL text using ``==`` or ``=`` (needs the session's
    SQL functions). All forms give the same rows.
    """
    if form == "columns":
        return custs.where(F.col("custprofession") == profession).where(age() > min_age)
    if form == "combined":
        return custs.where((F.col("custprofession") == profession) & (age() > min_age))
    if form in ("sql_eq", "sql"):
        op = "==" if form == "sql_eq" else "="
        register_sql_functions(custs.sparkSession)
        query = f"SELECT * FROM {{custs}} WHERE custprofession {op} {{profession}} AND decimal_text(custage) > {{min_age}}"
        return custs.sparkSession.sql(query, custs=custs, profession=profession, min_age=min_age)
    raise ValueError(f"unknown predicate form: {form}")


def teachers_over_40(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose profession is exactly Teacher and whose numeric age is over 40."""
    return teachers_over_40_of(_custs(spark, tables_dir))


def teachers_over_40_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and names of teachers over 40, ordered by first then last name."""
    return teachers_over_40(spark, tables_dir).select("custid", "custfname", "custlname").orderBy(
        "custfname", "custlname"
    )


def custs_age_not_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a numeric age other than 10 (no numeric age: dropped)."""
    return _custs(spark, tables_dir).where(age() != 10)


def custs_age_20_to_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a numeric age from 20 to 30 inclusive."""
    return _custs(spark, tables_dir).where(age().between(20, 30))


def age_range_by_profession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest and youngest whole-number age per profession text (null is a group)."""
    return _custs(spark, tables_dir).groupBy("custprofession").agg(
        F.max(whole_int("custage")).alias("maxage"), F.min(whole_int("custage")).alias("minage")
    )


def age_range_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest age, as whole numbers and as text (code-point order)."""
    return _custs(spark, tables_dir).agg(
        F.min(whole_int("custage")).alias("minage"),
        F.max(whole_int("custage")).alias("maxage"),
        F.min("custage").alias("minage_text"),
        F.max("custage").alias("maxage_text"),
    )


def profession_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profession values, null counted as one value."""
    return _custs(spark, tables_dir).select("custprofession").distinct().agg(F.count(F.lit(1)).alias("n"))


def conform(df: DataFrame, schema: StructType = CUSTOMER_SCHEMA) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name; a missing column is an error.

    Integer columns accept only whole-number text in 32-bit range (else null);
    other columns are cast to the declared type.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for {schema.simpleString()}: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, IntegerType) and not isinstance(df.schema[f.name].dataType, IntegerType):
            c = whole_int(c)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def custs_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows bound to the declared customer record type."""
    return conform(_custs(spark, tables_dir))


def custs_fill_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed customers with null numeric columns replaced by 0; text nulls stay."""
    return conform(_custs(spark, tables_dir)).na.fill(0)


def custs_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows without a null in any column."""
    return _custs(spark, tables_dir).na.drop()


def custs_first_10(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` customer rows by id, then by the other columns (nulls first)."""
    return _custs(spark, tables_dir).orderBy(*[F.asc_nulls_first(c) for c in CUSTOMER_COLUMNS]).limit(n)


def _fits(custs: DataFrame):
    return whole_int("custid").isNotNull() & whole_int("custage").isNotNull()


def non_fitting_customers(custs: DataFrame) -> DataFrame:
    """Customer rows whose id or age is not a whole number in 32-bit range."""
    return custs.where(~_fits(custs))


def typed_customer_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows set aside by the typed load, as stored."""
    return non_fitting_customers(_custs(spark, tables_dir))


def typed_customer_load_of(custs: DataFrame, profession: str = "Teacher", min_age: int = 40) -> DataFrame:
    """Typed customers (int id and age) of ``profession`` older than ``min_age``."""
    typed = conform(custs.where(_fits(custs)))
    return typed.where((F.col("custprofession") == profession) & (F.col("custage") > min_age))


def typed_customer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers loaded as typed records; teachers over 40 among those that fit."""
    return typed_customer_load_of(_custs(spark, tables_dir))


MIXED_COLUMNS = [
    "file", "line_no", "layout", *CUSTOMER_COLUMNS, "state_code", "state_name",
]


def route_mixed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a mixed file into customers (5 fields) and states (2 fields); others are dropped."""
    split = split_lines(lines)
    customers = split.where(F.col("nfields") == 5).select(
        "file", "line_no", *[field("fields", i).alias(c) for i, c in enumerate(CUSTOMER_COLUMNS)]
    )
    states = split.where(F.col("nfields") == 2).select(
        "file", "line_no", field("fields", 0).alias("state_code"), field("fields", 1).alias("state_name")
    )
    return customers, states


def mixed_layout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer and state tables of the mixed file; return both, tagged by layout."""
    customers, states = route_mixed_lines(read_lines(spark, tables_dir, "cust_state_lines"))
    out = fresh_dir(spark, "mixed_layout")
    write_parquet(customers, f"{out}/customers")
    write_parquet(states, f"{out}/states")
    tagged_c = spark.read.parquet(f"{out}/customers").withColumn("layout", F.lit("customer"))
    tagged_s = spark.read.parquet(f"{out}/states").withColumn("layout", F.lit("state"))
    return tagged_c.unionByName(tagged_s, allowMissingColumns=True).select(*MIXED_COLUMNS)


def agreed_customers(rows: DataFrame) -> DataFrame:
    """One record per customer id: in each column the value that most of its ``rows`` have, and their number.

    Of equally frequent values the smallest counts. Empty values and ages that aren't
    whole numbers in 32-bit range have no say. Equal values are counted before the
    shuffle, so an id with very many rows is no burden.
    """
    said = rows.select(*[F.trim(c).alias(c) for c in CUSTOMER_COLUMNS]).where("custid <> ''")
    age = F.when(F.col("custage").rlike(r"^[0-9]+\z"), F.col("custage").try_cast("int"))
    texts = ("custfname", "custlname", "custprofession")
    no_age, no_text = F.lit(None).cast("int").alias("age"), F.lit(None).cast("string").alias("text")
    facts = [F.struct(F.lit(c).alias("about"), no_age, F.col(c).alias("text")) for c in texts]
    facts += [F.struct(F.lit("custage").alias("about"), age.alias("age"), no_text), F.struct(F.lit("row").alias("about"), no_age, no_text)]
    votes = said.select("custid", F.inline(F.array(*facts))).where("about = 'row' OR age IS NOT NULL OR text <> ''").groupBy("custid", "about", "age", "text").agg(F.count(F.lit(1)).alias("n"))
    best = [F.min(F.when(F.col("about") == c, F.struct(-F.col("n"), "age", "text"))).alias(c) for c in CUSTOMER_COLUMNS[1:]]
    agreed = votes.groupBy("custid").agg(*best, F.max(F.when(F.col("about") == "row", F.col("n"))).alias("n_rows"))
    return agreed.select("custid", *[F.col(c)["age" if c == "custage" else "text"].alias(c) for c in CUSTOMER_COLUMNS[1:]], "n_rows")


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed record per customer id from the customer CSV and the mixed file."""
    customers, _ = route_mixed_lines(read_lines(spark, tables_dir, "cust_state_lines"))
    return agreed_customers(_custs(spark, tables_dir).select(*CUSTOMER_COLUMNS).union(customers.select(*CUSTOMER_COLUMNS)))


# ---- DuckDB expected-result SQL ----

_AGE = decimal_of("custage")
TEACHERS_OVER_40_SQL = f"SELECT * FROM custs WHERE custprofession = 'Teacher' AND {_AGE} > 40"
TEACHERS_OVER_40_SORTED_SQL = (
    f"SELECT custid, custfname, custlname FROM custs WHERE custprofession = 'Teacher' AND {_AGE} > 40 "
    "ORDER BY custfname, custlname"
)
CUSTS_AGE_NOT_10_SQL = f"SELECT * FROM custs WHERE {_AGE} <> 10"
CUSTS_AGE_20_TO_30_SQL = f"SELECT * FROM custs WHERE {_AGE} BETWEEN 20 AND 30"
AGE_RANGE_BY_PROFESSION_SQL = (
    f"SELECT custprofession, max({whole_of('custage')}) AS maxage, min({whole_of('custage')}) AS minage "
    "FROM custs GROUP BY 1"
)
AGE_RANGE_GLOBAL_SQL = (
    f"SELECT min({whole_of('custage')}) AS minage, max({whole_of('custage')}) AS maxage, "
    "min(custage COLLATE \"binary\") AS minage_text, max(custage COLLATE \"binary\") AS maxage_text FROM custs"
)
PROFESSION_DISTINCT_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT custprofession FROM custs)"
CUSTS_CONFORM_SQL = (
    f"SELECT {whole_of('custid')} AS custid, custfname, custlname, {whole_of('custage')} AS custage, custprofession FROM custs"
)
CUSTS_FILL_ZERO_SQL = (
    f"SELECT coalesce({whole_of('custid')}, 0) AS custid, custfname, custlname, "
    f"coalesce({whole_of('custage')}, 0) AS custage, custprofession FROM custs"
)
CUSTS_DROP_NULLS_SQL = (
    "SELECT * FROM custs WHERE custid IS NOT NULL AND custfname IS NOT NULL AND custlname IS NOT NULL "
    "AND custage IS NOT NULL AND custprofession IS NOT NULL"
)
TYPED_CUSTOMER_LOAD_SQL = (
    f"SELECT {whole_of('custid')} AS custid, custfname, custlname, {whole_of('custage')} AS custage, custprofession "
    f"FROM custs WHERE {whole_of('custid')} IS NOT NULL AND {whole_of('custage')} > 40 AND custprofession = 'Teacher'"
)
MIXED_LAYOUT_SPLIT_SQL = (
    f"WITH m AS (SELECT file, line_no, {FIELDS} AS f FROM cust_state_lines)\n"
    "SELECT file, line_no, 'customer' AS layout, f[1] AS custid, f[2] AS custfname, f[3] AS custlname, f[4] AS custage, "
    "f[5] AS custprofession, NULL AS state_code, NULL AS state_name FROM m WHERE len(f) = 5 UNION ALL "
    "SELECT file, line_no, 'state', NULL, NULL, NULL, NULL, NULL, f[1], f[2] FROM m WHERE len(f) = 2"
)
CUSTS_FIRST_10_SQL = (
    "SELECT * FROM custs ORDER BY custid, custfname NULLS FIRST, custlname NULLS FIRST, custage NULLS FIRST, "
    "custprofession NULLS FIRST LIMIT 10"
)
TYPED_CUSTOMER_REJECTS_SQL = (
    f"SELECT * FROM custs WHERE {whole_of('custid')} IS NULL OR {whole_of('custage')} IS NULL"
)


def _commonest(column: str) -> str:
    return (
        f"LEFT JOIN (SELECT custid, {column} FROM r WHERE {column} IS NOT NULL GROUP BY 1, 2 "
        f"QUALIFY row_number() OVER (PARTITION BY custid ORDER BY count(*) DESC, {column}) = 1) USING (custid) "
    )


CUSTOMER_MASTER_SQL = (
    f"WITH s AS (SELECT {', '.join(CUSTOMER_COLUMNS)} FROM custs UNION ALL SELECT f[1], f[2], f[3], f[4], f[5] FROM (SELECT {FIELDS} AS f FROM cust_state_lines) WHERE len(f) = 5), "
    "r AS (SELECT trim(custid, ' ') AS custid, nullif(trim(custfname, ' '), '') AS custfname, nullif(trim(custlname, ' '), '') AS custlname, "
    "CASE WHEN regexp_full_match(trim(custage, ' '), '[0-9]+') THEN TRY_CAST(trim(custage, ' ') AS INTEGER) END AS custage, "
    "nullif(trim(custprofession, ' '), '') AS custprofession FROM s WHERE trim(custid, ' ') <> '') "
    "SELECT custid, custfname, custlname, custage, custprofession, n FROM (SELECT custid, count(*) AS n FROM r GROUP BY 1) "
    + "".join(_commonest(c) for c in CUSTOMER_COLUMNS[1:])
)
