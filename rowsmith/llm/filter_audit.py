"""What each document filter removes, and how much of that depends on the order of filters.

The sets of filters applied so far are the states of a lattice, and applying one more is
an edge. What a filter removes depends on the state alone, not on the order that led
there, so each edge is evaluated once for all orders that take it. Path counts forward
from the empty set and backward from the full one say how many these are; they weight
the removals of a filter's edges into its Shapley value. The steps of a single order are
read from the same edges.

Documents are reduced to how many fail which combination of filters before anything is
evaluated, so the work on the lattice doesn't grow with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rowsmith.llm.stored import stored
from rowsmith.llm.text import SPACE_CLASS
from rowsmith.sources.tables import read_table

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def lattice(filters: int) -> list[tuple[int, int, int]]:
    """(done, next, orders) for each edge: the filters applied, the one to apply, both as bits, and the orders that take it."""
    full, bits = (1 << filters) - 1, [1 << i for i in range(filters)]
    edges = [(done, bit) for done in range(full) for bit in bits if not done & bit]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for done, bit in edges:
        reaching[done | bit] += reaching[done]
    for done, bit in reversed(edges):
        leaving[done] += leaving[done | bit]
    return [(done, bit, reaching[done] * leaving[done | bit]) for done, bit in edges]


def failure_counts(docs: DataFrame, part: Column, failures: Sequence[Column], marks: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents by the filters that they fail.

    Takes ``docs`` (doc_id, text, ...) and ``marks`` (doc_id, good boolean, toxic boolean),
    which holds a doc_id once and needn't hold all. Bit i of ``failed`` stands for ``failures[i]``, a
    condition on a row that null doesn't meet; the bit after them stands for repeated
    texts, failed by every document but the one with the least doc_id. Of rows that share
    both, one passes; a missing doc_id counts as the largest, a null text as an empty one.

    The first documents of all texts are found by an aggregate and moved from the
    repeated to the passing ones, so no text with many copies meets in one task.
    """
    failed = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)), F.lit(0))
    repeated = 1 << len(failures)
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    checked = stored(docs.select("doc_id", digest.alias("digest"), part.alias("part"), failed.alias("failed")), "failures")
    marked = [F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in ("good", "toxic")]
    facts = stored(checked.join(marks, "doc_id", "left").select(*checked.columns, *marked), "marked-failures")

    first = facts.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "part", "failed", "good", "toxic")).alias("d")).select("d.*")
    moved = F.inline(F.array(F.struct(F.col("failed").alias("now"), F.lit(1).alias("n")), F.struct((F.col("failed") + repeated).alias("now"), F.lit(-1).alias("n"))))
    every = facts.select("part", "good", "toxic", (F.col("failed") + repeated).alias("now"), F.lit(1).alias("n"))
    counted = every.union(first.select("part", "good", "toxic", moved)).groupBy("part", F.col("now").alias("failed"))
    return counted.agg(F.sum("n").alias("n"), *[F.sum(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic")])


def filter_steps(counts: DataFrame, names: str) -> DataFrame:
    """Every step of every order of the filters ``names`` (a letter each), for every part.

    Takes ``counts`` as ``failure_counts`` returns them. The result has a row for each
    part, order and step, n! * n of them a part, so this suits up to about seven filters.
    """
    spark, failed = counts.sparkSession, F.col("failed")
    edges = F.inline(F.array(*[F.struct(F.lit(d).alias("done"), F.lit(b).alias("next"), F.lit(o).alias("orders")) for d, b, o in lattice(len(names))]))
    fails, early = failed.bitwiseAND(F.col("next")) != 0, failed.bitwiseAND(F.col("done")) != 0

    def total(of: str, where: Column, name: str) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0)).alias(name)

    per_edge = counts.select("*", edges).groupBy("part", "done", "next", "orders").agg(
        total("n", ~fails & ~early, "kept"),
        total("n", fails & ~early, "removed"),
        total("n", fails & early, "redundant"),
        total("n", failed == F.col("next"), "unique_fails"),
        total("good", fails & ~early, "good_lost"),
        total("toxic", fails & ~early, "toxic_lost"),
    )
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "next"))

    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [("".join(order), i + 1, sum(bit[x] for x in order[:i]), bit[order[i]]) for order in permutations(names) for i in range(len(names))]
    order_steps = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, done int, next int"))
    return per_edge.withColumn("shapley", shapley).join(order_steps, ["done", "next"]).select("part", "filter_order", "step", *COUNTS, "shapley")


def text_failures(text: Column) -> list[Column]:
    """Four quality filters: few words, repeated words, many capitals, symbols of code and tables."""
    words = F.regexp_extract_all(text, F.lit(f"[^{SPACE_CLASS}]+"), F.lit(0))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def document_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of five filters over the documents of each language, with what they cost in good and toxic ones.

    A to D are those of ``text_failures``, E drops repeated texts. A document with several
    labels is good, or toxic, if one of them says so.
    """
    docs = read_table(spark, tables_dir, "documents")
    marks = [F.max(F.col(c) == 1).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(*marks)
    return filter_steps(failure_counts(docs, F.coalesce("lang", F.lit("")), text_failures(F.coalesce("text", F.lit(""))), labels), "ABCDE")
