"""Free-text course logs in three directories: tokens, frequencies, searches.

A token is a piece of a line split at every single space with trailing empty
pieces dropped, kept exactly (case, punctuation, tabs, non-ASCII letters).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.topk import top_k_per_group
from rowsmith.operators.words import tokenize
from rowsmith.plans.sql_fragments import FIELDS
from rowsmith.sources.tables import read_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "course_log_lines")


def course_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return tokenize(_lines(spark, tables_dir), keep=("file", "line_no")).select("file", "line_no", "pos", "word")


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct word (partial counts per task before the shuffle)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def course_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word frequencies, ordered by count then word."""
    return word_counts(course_tokens(spark, tables_dir)).orderBy("n", "word")


def top_words_per_dir(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty words of each directory, ranked."""
    tokens = tokenize(_lines(spark, tables_dir), keep=("dir",)).where(F.col("word") != "")
    counts = tokens.groupBy("dir", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["dir"], "n", k, ties=["word"]).select("dir", "rank", "word", "n")


def words_containing(lines: DataFrame, needle: str = "Hadoop", line: str = "line") -> DataFrame:
    """Every word occurrence containing ``needle`` (case-sensitive), kept in memory for reuse."""
    words = tokenize(lines, line=line, keep=("file", "line_no")).where(F.col("word").contains(needle))
    return words.select("file", "line_no", F.col("pos").alias("word_pos"), "word").persist(StorageLevel.MEMORY_AND_DISK)


# ---- DuckDB expected-result SQL ----

_TOK = (
    "SELECT file, line_no, dir, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS pos, unnest(f) AS word "
    f"FROM (SELECT file, line_no, dir, {FIELDS.replace(chr(39) + ',' + chr(39), chr(39) + ' ' + chr(39))} AS f FROM course_log_lines)"
)
COURSE_TOKENS_SQL = f"SELECT file, line_no, pos, word FROM ({_TOK})"
COURSE_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_TOK}) GROUP BY word ORDER BY n, word"
TOP_WORDS_PER_DIR_SQL = (
    "SELECT dir, CAST(rank AS INTEGER) AS rank, word, n FROM (SELECT dir, word, n, row_number() OVER "
    f"(PARTITION BY dir ORDER BY n DESC, word) AS rank FROM (SELECT dir, word, count(*) AS n FROM ({_TOK}) "
    "WHERE word <> '' GROUP BY 1, 2)) WHERE rank <= 10"
)
MULTI_DIR_HADOOP_WORDS_SQL = (
    f"SELECT file, line_no, pos AS word_pos, word FROM ({_TOK}) WHERE contains(word, 'Hadoop')"
)
