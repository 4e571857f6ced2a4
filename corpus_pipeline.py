"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one before it
kept and returns those that go on, with the columns of the documents table; the last
returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rowsmith.llm.language_id import UNKNOWN, has_letter, held_out, identify_languages
from rowsmith.llm.line_dedup import drop_common_lines
from rowsmith.llm.near_dedup import near_duplicates, text_key
from rowsmith.llm.packing import VOCABULARY, cut_documents, pack_pieces
from rowsmith.llm.source_mixing import cycling_weights, mix_sources, share_targets, source_order
from rowsmith.llm.stored import stored
from rowsmith.llm.text import word_count
from rowsmith.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text or letters, and set the language of the others to that of their text.

    If no document has a language to learn from, the given ones stay, and missing ones become ``und``.
    """
    written = docs.filter(has_letter(F.col("text")))
    found = identify_languages(written, written.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return found.withColumn("lang", F.coalesce(F.nullif("lang_pred", F.lit(UNKNOWN)), "lang", F.lit(UNKNOWN))).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that ten documents or more share out of all of them but one."""
    return drop_common_lines(docs, keep_one=True).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near duplicates, and all that are like no other."""
    found = near_duplicates(docs)
    chosen = found.filter("group IS NOT NULL").groupBy("group").agg(F.min_by("key", "doc_id").alias("key"), F.min("key").alias("any_key"))
    kept = stored(chosen.select(F.coalesce("key", "any_key").alias("key")).union(found.filter("group IS NULL").select("key").distinct()), "kept")
    return docs.withColumn("key", text_key()).join(kept, "key").dropDuplicates(["key"]).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of all words, divided evenly among its languages.

    A language too small for its part, even if repeated, leaves the rest to the source's others.
    """
    words = word_count(F.col("text"))
    docs, part = docs.filter(words > 0), F.to_json(F.struct("source", "lang"))
    sizes: dict = {}
    for r in docs.groupBy("source", "lang").agg(F.sum(words).alias("words")).withColumn("part", part).collect():
        sizes.setdefault(r["source"], {})[r["part"]] = r["words"]
    whole = {source: sum(parts.values()) for source, parts in sizes.items()}
    shares = share_targets(whole, cycling_weights(source_order(whole)), sum(whole.values()))
    targets = {p: t for source, parts in sizes.items() for p, t in share_targets(parts, dict.fromkeys(parts, 1), shares[source]).items()}
    mixed, _, _ = mix_sources(docs, F.array(part), lambda _: targets, words)
    return mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return pack_pieces(cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_ids=True))


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_one_of_each_group),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
