"""Insurance network records from two overlapping feeds of comma-separated lines.

Each feed file starts with a header line that can recur mid-file. Cleaning drops
every line containing its file's header, merges both feeds, deduplicates line
texts, keeps 10-field records (an empty last field or a quoted comma rejects the
line), and derives a state-network tag and a masked URL.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import field, mask_url, split_quoted, state_network_tag
from rowsmith.operators.counters import observed_counts
from rowsmith.operators.layout import merge_to_one, spread
from rowsmith.operators.lines import split_lines, strip_file_headers
from rowsmith.plans.sql_fragments import FIELDS
from rowsmith.sources.sinks import write_json, write_parquet
from rowsmith.sources.tables import read_lines
from rowsmith.workspace import fresh_dir, written

log = logging.getLogger(__name__)

RECORD_COLUMNS = ["id1", "id2", "yr", "stcde", "srcnme", "nwnme", "url", "rownum", "market", "dental"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "insurance_lines")


def insurance_header_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that does not contain its file's header."""
    return strip_file_headers(_lines(spark, tables_dir))


def feeds_union(stripped: DataFrame) -> DataFrame:
    """Feed A lines (files named ``*_a_*``) and feed B lines (``*_b_*``), duplicates kept."""
    return stripped.where(F.col("file").contains("_a_") | F.col("file").contains("_b_"))


def insurance_feeds_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both header-stripped feeds concatenated."""
    return feeds_union(insurance_header_strip(spark, tables_dir))


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct data line text of both feeds once."""
    return insurance_feeds_union(spark, tables_dir).select("line").distinct()


def insurance_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct data lines across both feeds."""
    return distinct_lines(spark, tables_dir)


def ten_field_records(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Lines with exactly ten fields as the named record columns."""
    split = split_lines(lines).where(F.col("nfields") == 10)
    return split.select(*keep, *[field("fields", i).alias(c) for i, c in enumerate(RECORD_COLUMNS)])


def insurance_valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 10-field lines (headers included) as named text columns."""
    return ten_field_records(_lines(spark, tables_dir))


def insurance_url_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 10-field record's URL and its masked form."""
    recs = ten_field_records(_lines(spark, tables_dir))
    return recs.select("file", "line_no", "url", mask_url("url").alias("masked"))


def insurance_state_network_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 10-field record's upper-case STATE-NETWORK tag."""
    recs = ten_field_records(_lines(spark, tables_dir))
    return recs.select("file", "line_no", state_network_tag("stcde", "nwnme").alias("t"))


def insurance_networks_per_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuer: distinct records and distinct upper-cased network names."""
    recs = ten_field_records(distinct_lines(spark, tables_dir), keep=())
    return recs.groupBy("id1").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct(F.upper("nwnme")).alias("n_networks")
    )


def insurance_records_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upper-cased state code: cleaned records (distinct 10-field lines), issuers and networks."""
    recs = ten_field_records(distinct_lines(spark, tables_dir), keep=())
    return recs.groupBy(F.upper("stcde").alias("state")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("id1").alias("n_issuers"),
        F.count_distinct(F.upper("nwnme")).alias("n_networks"),
    )


def insurance_line_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid and bad line counts, gathered while the valid records are written."""
    split = split_lines(_lines(spark, tables_dir))
    out = fresh_dir(spark, "insurance_valid")
    counts = observed_counts(
        split,
        "insurance_lines",
        lambda df: write_parquet(
            df.where(F.col("nfields") == 10).select(
                "file", "line_no", *[field("fields", i).alias(c) for i, c in enumerate(RECORD_COLUMNS)]
            ),
            out,
        ),
        total=F.count(F.lit(1)),
        bad=F.count_if(F.col("nfields") != 10),
    )
    total, bad = int(counts["total"]), int(counts["bad"])
    return spark.createDataFrame([(total, total - bad, bad)], "total bigint, valid bigint, bad bigint")


def insurance_export_five_parts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The distinct lines spread over exactly ``n`` partitions."""
    log.info("distinct insurance lines laid out in %d partitions", n)
    return spread(distinct_lines(spark, tables_dir), n)


def insurance_single_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct lines merged into one partition without a further shuffle.

    They are written first, so that all tasks deduplicate and the single one only copies.
    """
    log.info("distinct insurance lines merged into one partition")
    return merge_to_one(written(distinct_lines(spark, tables_dir), "distinct_lines"))


def feed_changes(lines: DataFrame) -> DataFrame:
    """Per record number: its lines in the earlier (``_a_``) and later (``_b_``) feed, and what became of it.

    Texts are compared by digest, so only digests and counts are shuffled.
    """
    data = lines.where(~F.col("line").contains(",".join(RECORD_COLUMNS)))
    earlier, later = F.col("file").contains("_a_"), F.col("file").contains("_b_")
    fields = data.where(earlier | later).select("file", F.md5("line").alias("text"), F.explode(F.array(split_quoted("line"))).alias("f"))
    records = fields.where((F.size("f") == 10) & (field("f", 7) != "")).select("text", field("f", 7).alias("rownum"), earlier.cast("int").alias("a"), later.cast("int").alias("b"))
    texts = records.groupBy("rownum", "text").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    found = texts.groupBy("rownum").agg(F.sum("a").alias("n_earlier"), F.sum("b").alias("n_later"), F.bool_and((F.col("a") > 0) & (F.col("b") > 0)).alias("same"))
    status = F.when(F.col("n_later") == 0, "removed").when(F.col("n_earlier") == 0, "added").when(F.col("same"), "unchanged").otherwise("changed")
    return found.select("rownum", "n_earlier", "n_later", status.alias("status"))


def insurance_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which insurance records the later feed added, removed, changed or kept."""
    return feed_changes(_lines(spark, tables_dir))


@dataclass
class EtlResult:
    rows: DataFrame
    lines_before_dedup: int
    lines_after_dedup: int
    json_path: str
    parquet_path: str


def insurance_etl_job(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> EtlResult:
    """Clean, merge, deduplicate, validate, tag and mask the feeds; export twice.

    Deduplication groups the merged lines by text and keeps each group's copy
    count, so the line counts before (sum of copies) and after (groups) are
    observed in the same final stage that writes the Parquet export; a retried
    task there is counted once. The JSON export and the returned rows are read
    back from the Parquet export, so both exports and the result agree.
    """
    spark = lines.sparkSession
    merged = feeds_union(strip_file_headers(lines)).select("line")
    counts = Observation("insurance_dedup")
    deduped = (
        merged.groupBy("line")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .observe(counts, F.sum("_copies").alias("before"), F.count(F.lit(1)).alias("after"))
        .select("line")
    )
    recs = ten_field_records(deduped, keep=())
    final = recs.select("id1", "id2", state_network_tag("stcde", "nwnme").alias("t"), mask_url("url").alias("url"))
    parquet_path = write_parquet(final, f"{out_dir}/parquet", mode)
    rows = spark.read.parquet(parquet_path)
    json_path = write_json(rows, f"{out_dir}/json", mode)
    seen = counts.get
    before, after = int(seen["before"] or 0), int(seen["after"] or 0)
    log.info("insurance lines: %d merged, %d after deduplication", before, after)
    return EtlResult(rows, before, after, json_path, parquet_path)


def insurance_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insurance ETL job over the landed feeds, into a fresh output folder."""
    return insurance_etl_job(_lines(spark, tables_dir), fresh_dir(spark, "insurance_etl")).rows


def insurance_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job's reported line counts before and after deduplication."""
    result = insurance_etl_job(_lines(spark, tables_dir), fresh_dir(spark, "insurance_etl"))
    return spark.createDataFrame(
        [(result.lines_before_dedup, result.lines_after_dedup)], "lines_before_dedup bigint, lines_after_dedup bigint"
    )


# ---- DuckDB expected-result SQL ----

_STRIPPED = (
    "SELECT l.file, l.line_no, l.line FROM insurance_lines l LEFT JOIN "
    "(SELECT file, line AS header FROM insurance_lines WHERE line_no = 1) h ON l.file = h.file "
    "WHERE h.header IS NULL OR NOT contains(l.line, h.header)"
)
INSURANCE_HEADER_STRIP_SQL = _STRIPPED
INSURANCE_FEEDS_UNION_SQL = (
    f"SELECT * FROM ({_STRIPPED}) WHERE contains(file, '_a_') UNION ALL "
    f"SELECT * FROM ({_STRIPPED}) WHERE contains(file, '_b_')"
)
INSURANCE_DISTINCT_LINES_SQL = f"SELECT DISTINCT line FROM ({INSURANCE_FEEDS_UNION_SQL})"
INSURANCE_EXPORT_FIVE_PARTS_SQL = INSURANCE_DISTINCT_LINES_SQL
INSURANCE_SINGLE_PART_SQL = INSURANCE_DISTINCT_LINES_SQL
_REC = ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(RECORD_COLUMNS))
INSURANCE_VALID_RECORDS_SQL = (
    f"SELECT file, line_no, {_REC} FROM (SELECT file, line_no, {FIELDS} AS f FROM insurance_lines) WHERE len(f) = 10"
)
_MASK = "translate(f[7], 'lnpqrstuvwxyz0123456789', 'omkjihgfedcbal*@!/><;&*')"
INSURANCE_URL_MASK_SQL = (
    f"SELECT file, line_no, f[7] AS url, {_MASK} AS masked FROM (SELECT file, line_no, {FIELDS} AS f FROM insurance_lines) "
    "WHERE len(f) = 10"
)
INSURANCE_STATE_NETWORK_TAG_SQL = (
    "SELECT file, line_no, upper(f[4]) || '-' || upper(f[6]) AS t "
    f"FROM (SELECT file, line_no, {FIELDS} AS f FROM insurance_lines) WHERE len(f) = 10"
)
INSURANCE_NETWORKS_PER_ISSUER_SQL = (
    "SELECT f[1] AS id1, count(*) AS n_records, count(DISTINCT upper(f[6])) AS n_networks FROM "
    f"(SELECT {FIELDS} AS f FROM ({INSURANCE_DISTINCT_LINES_SQL})) WHERE len(f) = 10 GROUP BY 1"
)
INSURANCE_LINE_COUNTERS_SQL = (
    "SELECT count(*) AS total, count(*) FILTER (WHERE len(f) = 10) AS valid, count(*) FILTER (WHERE len(f) <> 10) AS bad "
    f"FROM (SELECT {FIELDS} AS f FROM insurance_lines)"
)
INSURANCE_ETL_SQL = (
    f"SELECT f[1] AS id1, f[2] AS id2, upper(f[4]) || '-' || upper(f[6]) AS t, {_MASK} AS url FROM "
    f"(SELECT {FIELDS} AS f FROM ({INSURANCE_DISTINCT_LINES_SQL})) WHERE len(f) = 10"
)
INSURANCE_DEDUP_COUNTS_SQL = (
    f"SELECT (SELECT count(*) FROM ({INSURANCE_FEEDS_UNION_SQL})) AS lines_before_dedup, "
    f"(SELECT count(*) FROM ({INSURANCE_DISTINCT_LINES_SQL})) AS lines_after_dedup"
)
INSURANCE_RECORDS_PER_STATE_SQL = (
    "SELECT upper(f[4]) AS state, count(*) AS n_records, count(DISTINCT f[1]) AS n_issuers, "
    f"count(DISTINCT upper(f[6])) AS n_networks FROM (SELECT {FIELDS} AS f FROM ({INSURANCE_DISTINCT_LINES_SQL})) "
    "WHERE len(f) = 10 GROUP BY 1"
)
