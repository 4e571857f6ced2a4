"""Drop lines that many documents share (menus, notices, boilerplate).

Each document's distinct normalised lines are hashed and counted over the corpus,
with a partial count before the shuffle, so a line that every document has costs a
row per task. Hashes over the threshold are joined to the places where they stand, and
each text is put together again from the runs of lines between those places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rowsmith.llm.stored import stored
from rowsmith.llm.text import SPACES, ascii_lower
from rowsmith.sources.tables import read_table

MIN_DOCUMENTS = 10


def split_lines(text: Column) -> Column:
    """The lines of ``text``; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """Hash of a line without the spaces around it and without ASCII case; null for a blank line."""
    key = F.btrim(line, F.lit(SPACES))
    return F.when(key != "", F.xxhash64(ascii_lower(key)))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_one: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines found in ``min_documents`` documents or more.

    Adds ``n_lines`` and ``n_dropped``, in place of columns of these names, and replaces ``text``. Every row counts as a
    document. Blank lines are never dropped; a text that loses all its lines becomes
    empty, and a null text is treated as empty. With ``keep_one``, one of the documents
    keeps each common line, so that a text with many copies isn't lost with all of them.
    """
    key = F.xxhash64("doc_id", "text")  # equal rows share one entry, which is right for all of them
    # The key is taken before lines become rows, which then needn't carry the text.
    hashed = docs.select(key.alias("_key"), F.transform(split_lines(F.col("text")), line_hash).alias("lines"))
    distinct = hashed.select("_key", F.explode(F.array_distinct("lines")).alias("line")).filter("line IS NOT NULL")
    counted = distinct.groupBy("line").agg(F.count("*").alias("documents"), F.min("_key").alias("keeper"))
    common = stored(counted.filter(F.col("documents") >= min_documents).select("line", "keeper"), "common-lines")
    dropped = (F.col("_key") != F.col("keeper")) if keep_one else F.lit(True)
    placed = hashed.select("_key", F.posexplode("lines").alias("pos", "line")).filter("line IS NOT NULL")
    gaps = placed.join(common, "line").filter(dropped).groupBy("_key").agg(F.sort_array(F.collect_set("pos")).alias("_gaps"))

    def before(end: Column, i: Column) -> Column:
        """The lines between the dropped line before the ``i``-th one and line ``end``."""
        start = F.when(i > 0, F.get("_gaps", i - 1) + 1).otherwise(0)
        return F.slice("_lines", start + 1, end - start)

    runs = F.transform(F.concat("_gaps", F.array(F.size("_lines"))), before)
    return (
        docs.withColumn("_key", key)
        .join(gaps, "_key", "left")
        .withColumn("_lines", split_lines(F.col("text")))
        .withColumns({"n_lines": F.size("_lines").cast("long"), "n_dropped": F.coalesce(F.size("_gaps"), F.lit(0)).cast("long")})
        .withColumn("text", F.when(F.col("_gaps").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(runs), "\n")))
        .drop("_key", "_gaps", "_lines")
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them are common ones, and a checksum of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
