"""Police incident reports landed as comma-separated lines.

A line parses when it has at least 12 fields (split at every comma, quotes not
special, trailing empty fields dropped) and fields 9 and 10 read as decimal
numbers (``NaN`` reads as NaN). Header lines, short lines and lines shifted by a
quoted comma are rejects. Parsed fields keep their text; empty stays ''.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions.numbers import decimal_value, float_value
from rowsmith.functions.sql import register_sql_functions
from rowsmith.functions.text import field, month_token, year_token
from rowsmith.operators.lines import split_lines
from rowsmith.operators.nearby import near_counts
from rowsmith.operators.topk import top_k
from rowsmith.plans.sql_fragments import DECIMAL_RE, FIELDS, is_decimal
from rowsmith.sources.sinks import write_json, write_parquet
from rowsmith.sources.tables import read_lines
from rowsmith.workspace import fresh_dir, written

TEXT_COLUMNS = [
    "incidentnum",
    "category",
    "description",
    "dayofweek",
    "Date",
    "time",
    "pddistrict",
    "resolution",
    "address",
]
INCIDENT_COLUMNS = [*TEXT_COLUMNS, "x", "y", "pdid"]


def split_incident_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields, a parse flag and the typed columns (null when not parsed)."""
    split = split_lines(lines)
    f = F.col("fields")
    x = float_value(field(f, 9), allow_nan=True)
    y = float_value(field(f, 10), allow_nan=True)
    return split.select(
        "file",
        "line_no",
        "line",
        ((F.col("nfields") >= 12) & x.isNotNull() & y.isNotNull()).alias("parsed"),
        *[field(f, i).alias(n) for i, n in enumerate(TEXT_COLUMNS)],
        x.alias("x"),
        y.alias("y"),
        field(f, 11).alias("pdid"),
    )


def parse_incidents(lines: DataFrame) -> DataFrame:
    """Parsed incidents: ``file, line_no`` and the 12 typed columns."""
    return split_incident_lines(lines).where("parsed").select("file", "line_no", *INCIDENT_COLUMNS)


def reject_incident_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with file and line number."""
    return split_incident_lines(lines).where(~F.col("parsed")).select("file", "line_no", "line")


def district_months(incidents: DataFrame) -> DataFrame:
    """Incidents per district and month without gaps, with the change from a month and a year before.

    Dates are written month/day/year. Incidents are counted first; the calendar and the
    look back then cover one short row per district and month.
    """
    part = [F.regexp_extract("Date", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$", i) for i in (1, 2, 3)]
    year = F.when(F.length(part[2]) == 2, F.concat(F.lit("20"), part[2])).otherwise(part[2])
    date = F.when(part[0] != "", F.try_to_date(F.concat_ws("-", year, F.lpad(part[0], 2, "0"), F.lpad(part[1], 2, "0")), "yyyy-MM-dd"))
    dated = incidents.select(F.upper(F.trim("pddistrict")).alias("pddistrict"), F.trunc(date, "month").alias("month"))
    counts = written(dated.where((F.col("pddistrict") != "") & F.col("month").isNotNull()).groupBy("pddistrict", "month").agg(F.count(F.lit(1)).alias("n")), "district_months")
    ends = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))  # one row
    calendar = counts.select("pddistrict").distinct().join(F.broadcast(ends), F.col("first").isNotNull())
    months = calendar.select("pddistrict", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(counts, ["pddistrict", "month"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    by_month = Window.partitionBy("pddistrict").orderBy("month")
    return full.select("pddistrict", "month", "n", (F.col("n") - F.lag("n", 1).over(by_month)).alias("change"), (F.col("n") - F.lag("n", 12).over(by_month)).alias("year_change"))


def district_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly incidents per district with their change from the month and the year before."""
    return district_months(_incidents(spark, tables_dir))


def incident_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every place with an incident, the incidents there and those within 200 m."""
    lines = split_lines(read_lines(spark, tables_dir, "incident_lines")).where(F.col("nfields") >= 12)
    x, y = (field("fields", i) for i in (9, 10))
    on_earth = decimal_value(x, "double").between(-180, 180) & decimal_value(y, "double").between(-90, 90)
    return near_counts(lines.where(on_earth).select(float_value(x).alias("x"), float_value(y).alias("y")))


INCIDENT_HEADER = "incidentnum,category,description,dayofweek,date,time,pddistrict,resolution,address,x,y,pdid"


def file_verdicts(lines: DataFrame, header: str = INCIDENT_HEADER) -> DataFrame:
    """Per file: its lines without headers, whether all of them parse, and the first that does not."""
    split = split_incident_lines(lines)
    data = ~F.col("line").contains(header)
    bad = data & ~F.col("parsed")
    first_bad = F.min(F.when(bad, F.struct("line_no", "line")))
    return split.groupBy("file").agg(F.count_if(data).alias("n_lines"), first_bad.alias("bad")).select(
        "file", "n_lines", F.col("bad").isNull().alias("loaded"), F.col("bad.line_no").alias("bad_line_no"), F.col("bad.line").alias("bad_line")
    )


def load_incidents_strictly(lines: DataFrame, out_dir: str, fail: bool = False) -> DataFrame:
    """Write the typed incidents of files whose every line parses; return the verdict on each file.

    With ``fail``, a line that does not parse stops the job before anything is written.
    """
    verdicts = file_verdicts(lines)
    refused = verdicts.where(~F.col("loaded"))
    if fail and (first := refused.orderBy("file").first()):
        raise ValueError(f"{first['file']}, line {first['bad_line_no']} does not parse: {first['bad_line']}")
    write_parquet(parse_incidents(lines).join(refused.select("file"), "file", "left_anti"), out_dir)
    return verdicts


def incident_strict_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load incident files all or nothing; the verdict names each refused file's first bad line."""
    return load_incidents_strictly(read_lines(spark, tables_dir, "incident_lines"), fresh_dir(spark, "incidents_strict"))


def incident_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident lines set aside by the parse: headers, short lines, shifted or non-numeric x, y."""
    return reject_incident_lines(read_lines(spark, tables_dir, "incident_lines"))


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_incidents(read_lines(spark, tables_dir, "incident_lines"))


def count_by(incidents: DataFrame, key: str, alias: str) -> DataFrame:
    """Per ``key``, the parsed rows with a non-null incident number."""
    return incidents.groupBy(key).agg(F.count("incidentnum").alias(alias))


def incidents_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident count per police district (district text as written)."""
    return count_by(_incidents(spark, tables_dir), "pddistrict", "incidentnumcnt")


def topk_districts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` districts with the most incidents, ties by district name."""
    return top_k(incidents_by_district(spark, tables_dir), "incidentnumcnt", k, ["pddistrict"])


def topk_districts_sql(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The same top-k stated in SQL."""
    return spark.sql(
        "SELECT pddistrict, count(incidentnum) AS incidentnumcnt FROM {incidents} "
        "GROUP BY pddistrict ORDER BY incidentnumcnt DESC, pddistrict LIMIT {k}",
        incidents=_incidents(spark, tables_dir),
        k=k,
    )


def topk_resolutions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` commonest resolutions."""
    counts = count_by(_incidents(spark, tables_dir), "resolution", "incidentnumcount")
    return top_k(counts, "incidentnumcount", k, ["resolution"])


def topk_categories(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` commonest categories."""
    counts = count_by(_incidents(spark, tables_dir), "category", "incidentnumcount")
    return top_k(counts, "incidentnumcount", k, ["category"])


def incidents_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident count per year token of the date text, largest first, via SQL functions."""
    register_sql_functions(spark)
    return spark.sql(
        "SELECT getyear(Date) AS year, count(incidentnum) AS countbyyear FROM {incidents} "
        "GROUP BY getyear(Date) ORDER BY countbyyear DESC, year",
        incidents=_incidents(spark, tables_dir),
    )


def incidents_of_year(spark: SparkSession, tables_dir: str, year: str = "14") -> DataFrame:
    """Incidents whose year token equals ``year`` exactly ('2014' is not '14')."""
    inc = _incidents(spark, tables_dir)
    return inc.select(
        "file", "line_no", year_token("Date").alias("year"), "incidentnum", "category", "resolution"
    ).where(F.col("year") == year)


def resolutions_of_year(
    spark: SparkSession, tables_dir: str, year: str = "15", column: str = "resolution", value: str = "VANDALISM"
) -> DataFrame:
    """Incidents of one year token whose ``column`` equals ``value``."""
    inc = _incidents(spark, tables_dir)
    return inc.where((year_token("Date") == year) & (F.col(column) == value)).select(
        "file", "line_no", year_token("Date").alias("year"), "incidentnum", "address", "resolution"
    )


def incident_date_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month tokens of each incident's date text, without date parsing."""
    inc = _incidents(spark, tables_dir)
    return inc.select("file", "line_no", "Date", year_token("Date").alias("year"), month_token("Date").alias("month"))


def incidents_of_category(spark: SparkSession, tables_dir: str, category: str = "WARRANTS") -> DataFrame:
    """All parsed incidents whose category equals ``category`` exactly."""
    return _incidents(spark, tables_dir).where(F.col("category") == category)


def incidents_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw incident lines as 12 named, typed columns (the rest: ``incident_rejects``)."""
    return _incidents(spark, tables_dir)


def district_resolution_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (district, resolution): lines and distinct non-empty incident numbers."""
    inc = _incidents(spark, tables_dir)
    return inc.groupBy("pddistrict", "resolution").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(F.col("incidentnum") != "", F.col("incidentnum"))).alias("n_incidents"),
    )


def incidents_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per day of week and hour of day (hour null unless a whole number 0..23)."""
    inc = _incidents(spark, tables_dir)
    text = F.substring_index("time", ":", 1)
    hour = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    hour = F.when((hour >= 0) & (hour <= 23), hour)
    return inc.groupBy("dayofweek", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def incident_category_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per category and year token."""
    inc = _incidents(spark, tables_dir)
    return inc.groupBy("category", year_token("Date").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def incidents_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident counts per (year token, month token) over all years, newest text first."""
    inc = _incidents(spark, tables_dir)
    return (
        inc.groupBy(year_token("Date").alias("year"), month_token("Date").alias("month"))
        .agg(F.count("incidentnum").alias("incidentnumcnt"))
        .orderBy(F.desc("year"), "month")
    )


def incident_report_job(
    spark: SparkSession, lines: DataFrame, out_dir: str, year: str = "14", mode: str = "errorifexists"
) -> DataFrame:
    """Parse incident lines, export, and count incidents per month of one year.

    Side outputs under ``out_dir``: ``top_resolutions`` (JSON of the ten commonest
    resolutions with ``incidentnumcount``), ``warrants`` (Parquet of all WARRANTS
    incidents, 12 typed columns) and ``rejects`` (Parquet of lines that do not
    parse). Returns ``(month, incidentnumcnt)`` for the year token, largest first.
    The parse is cached because four outputs read it (the raw text is kept only
    on reject rows, the only output that needs it); the small result is
    checkpointed before the cache is released.
    """
    split = (
        split_incident_lines(lines)
        .withColumn("line", F.when(~F.col("parsed"), F.col("line")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        incidents = split.where("parsed").select(*INCIDENT_COLUMNS)
        write_parquet(split.where(~F.col("parsed")).select("file", "line_no", "line"), f"{out_dir}/rejects", mode)
        top = top_k(count_by(incidents, "resolution", "incidentnumcount"), "incidentnumcount", 10, ["resolution"])
        write_json(top, f"{out_dir}/top_resolutions", mode)
        write_parquet(incidents.where(F.col("category") == "WARRANTS"), f"{out_dir}/warrants", mode)
        by_month = (
            incidents.where(year_token("Date") == year)
            .groupBy(month_token("Date").alias("month"))
            .agg(F.count("incidentnum").alias("incidentnumcnt"))
            .orderBy(F.desc("incidentnumcnt"), "month")
        )
        return by_month.checkpoint()
    finally:
        split.unpersist()


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident report job over the landed incident lines, into a fresh output folder."""
    lines = read_lines(spark, tables_dir, "incident_lines")
    return incident_report_job(spark, lines, fresh_dir(spark, "incident_report"))


# ---- DuckDB expected-result SQL, over the landed tables registered as views ----

_NUM = f"({is_decimal('{x}')} OR trim({{x}}) = 'NaN')"
PARSED_INCIDENTS_SQL = f"""
SELECT file, line_no, f[1] AS incidentnum, f[2] AS category, f[3] AS description, f[4] AS dayofweek,
       f[5] AS Date, f[6] AS time, f[7] AS pddistrict, f[8] AS resolution, f[9] AS address,
       CASE WHEN trim(f[10]) = 'NaN' THEN 'NaN'::FLOAT ELSE CAST(regexp_extract(f[10], '{DECIMAL_RE}', 1) AS FLOAT) END AS x,
       CASE WHEN trim(f[11]) = 'NaN' THEN 'NaN'::FLOAT ELSE CAST(regexp_extract(f[11], '{DECIMAL_RE}', 1) AS FLOAT) END AS y,
       f[12] AS pdid
FROM (SELECT file, line_no, {FIELDS} AS f FROM incident_lines)
WHERE len(f) >= 12 AND {_NUM.format(x='f[10]')} AND {_NUM.format(x='f[11]')}
"""
_WITH = f"WITH inc AS ({PARSED_INCIDENTS_SQL})\n"
INCIDENTS_BY_DISTRICT_SQL = _WITH + "SELECT pddistrict, count(incidentnum) AS incidentnumcnt FROM inc GROUP BY pddistrict"
TOPK_DISTRICTS_SQL = INCIDENTS_BY_DISTRICT_SQL + " ORDER BY incidentnumcnt DESC, pddistrict LIMIT 5"
TOPK_RESOLUTIONS_SQL = (
    _WITH + "SELECT resolution, count(incidentnum) AS incidentnumcount FROM inc GROUP BY resolution "
    "ORDER BY incidentnumcount DESC, resolution LIMIT 10"
)
TOPK_CATEGORIES_SQL = (
    _WITH + "SELECT category, count(incidentnum) AS incidentnumcount FROM inc GROUP BY category "
    "ORDER BY incidentnumcount DESC, category LIMIT 3"
)
_YEAR = "string_split(Date, '/')[-1]"
_MONTH = "CASE WHEN contains(Date, '/') THEN string_split(Date, '/')[1] END"
INCIDENTS_BY_YEAR_SQL = (
    _WITH + f"SELECT {_YEAR} AS year, count(incidentnum) AS countbyyear FROM inc GROUP BY 1 ORDER BY 2 DESC, 1"
)
INCIDENTS_OF_YEAR_14_SQL = (
    _WITH + f"SELECT file, line_no, {_YEAR} AS year, incidentnum, category, resolution FROM inc WHERE {_YEAR} = '14'"
)
VANDALISM_RESOLUTIONS_15_SQL = (
    _WITH + f"SELECT file, line_no, {_YEAR} AS year, incidentnum, address, resolution FROM inc "
    f"WHERE {_YEAR} = '15' AND resolution = 'VANDALISM'"
)
INCIDENT_DATE_TOKENS_SQL = _WITH + f"SELECT file, line_no, Date, {_YEAR} AS year, {_MONTH} AS month FROM inc"
INCIDENTS_WARRANTS_SQL = _WITH + "SELECT * FROM inc WHERE category = 'WARRANTS'"
INCIDENTS_TYPED_SQL = _WITH + "SELECT * FROM inc"
DISTRICT_RESOLUTION_COUNTS_SQL = (
    _WITH + "SELECT pddistrict, resolution, count(*) AS n, "
    "count(DISTINCT CASE WHEN incidentnum <> '' THEN incidentnum END) AS n_incidents FROM inc GROUP BY 1, 2"
)
INCIDENTS_BY_WEEKDAY_HOUR_SQL = (
    _WITH + "SELECT dayofweek, CASE WHEN regexp_full_match(split_part(time, ':', 1), '[0-9]+') "
    "AND TRY_CAST(split_part(time, ':', 1) AS INTEGER) BETWEEN 0 AND 23 "
    "THEN TRY_CAST(split_part(time, ':', 1) AS INTEGER) END AS hour, count(*) AS n FROM inc GROUP BY 1, 2"
)
INCIDENT_CATEGORY_YEAR_COUNTS_SQL = _WITH + f"SELECT category, {_YEAR} AS year, count(*) AS n FROM inc GROUP BY 1, 2"
INCIDENT_REPORT_SQL = (
    _WITH + f"SELECT {_MONTH} AS month, count(incidentnum) AS incidentnumcnt FROM inc "
    f"WHERE {_YEAR} = '14' GROUP BY 1 ORDER BY 2 DESC, 1"
)
INCIDENT_REJECTS_SQL = (
    f"SELECT file, line_no, line FROM (SELECT file, line_no, line, {FIELDS} AS f FROM incident_lines) "
    f"WHERE NOT (len(f) >= 12 AND {_NUM.format(x='f[10]')} AND {_NUM.format(x='f[11]')})"
)
INCIDENTS_BY_YEAR_MONTH_SQL = (
    _WITH + f"SELECT {_YEAR} AS year, {_MONTH} AS month, count(incidentnum) AS incidentnumcnt FROM inc "
    "GROUP BY 1, 2 ORDER BY 1 DESC, 2"
)
_PLACES = (
    f"SELECT x::FLOAT AS x, y::FLOAT AS y, count(*) AS n FROM (SELECT regexp_extract(f[10], '{DECIMAL_RE}', 1) AS x, regexp_extract(f[11], '{DECIMAL_RE}', 1) AS y "
    f"FROM (SELECT {FIELDS} AS f FROM incident_lines) WHERE len(f) >= 12 AND {is_decimal('f[10]')} AND {is_decimal('f[11]')}) "
    "WHERE abs(x::DOUBLE) <= 180 AND abs(y::DOUBLE) <= 90 GROUP BY 1, 2"
)
INCIDENT_HOT_SPOTS_SQL = (
    f"WITH p AS ({_PLACES}) SELECT a.x, a.y, any_value(a.n), sum(b.n)::BIGINT FROM p a JOIN p b ON 12742000 * asin(least(1, sqrt("
    "sin(radians(b.y::DOUBLE - a.y) / 2) ** 2 + cos(radians(a.y::DOUBLE)) * cos(radians(b.y::DOUBLE)) * sin(radians(b.x::DOUBLE - a.x) / 2) ** 2))) <= 200 GROUP BY 1, 2"
)
