"""Fingerprints of documents: all shingle hashes below a fixed fraction of their range.

A fingerprint grows with its document, so a short text can be found inside a long one,
which sketches of a fixed size can't do. The same hashes are kept from every text:
comparing two fingerprints estimates how the whole sets of shingles compare, and the
fingerprint of several texts together follows from their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rowsmith.llm.near_dedup import shingles
from rowsmith.sources.tables import read_table

WORDS = 5
SCALE = 8  # one of so many shingle hashes is kept
SLICE = 200


def kept(hashes: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The 32-bit ``hashes`` in the lowest 1/``scale`` of their range; if there is none, the least hash.

    That one keeps short texts apart. Only an empty set has an empty fingerprint.
    """
    hashes = np.unique(hashes)
    return hashes[: max(1, np.searchsorted(hashes, (1 << 32) // scale))]


def fingerprint(text: str | None, words: int = WORDS, scale: int = SCALE) -> np.ndarray:
    """The sorted hashes kept from a text's shingles of ``words`` words without ASCII case; null is empty."""
    return kept((shingles(text, words) >> np.uint64(32)).astype(np.uint32), scale)


def merged(one: np.ndarray, two: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The fingerprint of both sets of shingles together."""
    return kept(np.concatenate([one, two]), scale)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Estimated share of common shingles among all of two texts: 1 for equal fingerprints, empty ones included."""
    both = len(np.intersect1d(one, two, assume_unique=True))
    every = len(one) + len(two) - both
    return both / every if every else 1.0


def containment(one: np.ndarray, two: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    return len(np.intersect1d(one, two, assume_unique=True)) / len(one) if len(one) else 1.0


def as_text(own: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash, from the least up."""
    return own.astype(">u4").tobytes().hex()


def first_at_least(value: Column, bounds: list[int]) -> Column:
    """Position of the first of the sorted ``bounds`` that is ``value`` or more; the last bound's if none is.

    Looks for the row of a square table first and then within it, so that thousands of
    bounds cost little.
    """
    size = isqrt(len(bounds)) + 1
    rows = [bounds[i : i + size] for i in range(0, len(bounds), size)]
    row = F.size(F.filter(F.lit([r[-1] for r in rows[:-1]]).cast("array<long>"), lambda b: b < value))
    table = F.array(*[F.lit(r).cast("array<long>") for r in rows])
    return F.least(row * size + F.size(F.filter(F.get(table, row), lambda b: b < value)), F.lit(len(bounds) - 1))


def fingerprints(docs: DataFrame, words: int = WORDS, scale: int = SCALE) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs`` (doc_id, text, ...); other columns take no part."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            own = [as_text(fingerprint(t.as_py(), words, scale)) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(own, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, fingerprint string")


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are Python strings at a time."""
    return (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE))


def beside_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, block, guest): ``docs`` in blocks by descending doc_id, each with the document after it.

    The document that follows a block's last one comes once more, as a ``guest`` at its end;
    the first document of all follows the last one. Blocks hold about equally many rows, and
    texts are shuffled once. Rows with equal doc_id are ordered by text; a missing doc_id
    sorts as the least number.
    """
    own = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"))
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit([(i + 1) / blocks for i in range(blocks)])
    cuts = own.select(F.percentile_approx("place", shares, 20 * blocks)).first()[0] or [0]
    near = own.groupBy(first_at_least(F.col("place"), sorted(set(cuts)))).agg(F.max("place").alias("head"))
    heads = sorted(r["head"] for r in near.select("head").collect()) or [0]  # the first row of each block, one block for each cut

    block = first_at_least(F.col("place"), heads)
    here, there = F.struct(block.alias("block"), F.lit(False).alias("guest")), F.struct(((block + 1) % len(heads)).alias("block"), F.lit(True).alias("guest"))
    is_head = F.get(F.lit(heads).cast("array<long>"), block) == F.col("place")
    dealt = own.withColumn("at", F.explode(F.when(is_head, F.array(here, there)).otherwise(F.array(here)))).select("doc_id", "text", "place", "at.*")
    return dealt.repartition("block").sortWithinPartitions("block", "guest", F.desc("place"), "text").drop("place")


def compare_with_next(docs: DataFrame, words: int = WORDS, scale: int = SCALE) -> DataFrame:
    """Fingerprint every document, and the same document with its second half overwritten by the next one.

    The last floor(n_chars / 2) characters give way to the first as many of the document
    with the next smaller doc_id, or to all of it. Takes ``docs`` (doc_id, text, ...) and
    returns a row for each; other columns take no part, and a null text is empty.
    ``near_edited`` and ``near_next`` are likenesses, ``kept_in_edited`` is the share of
    the document's shingles that the edited text still has.
    """
    columns = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(),
               "near_edited": pa.float64(), "near_next": pa.float64(), "kept_in_edited": pa.float64()}

    def row(doc_id: int, text: str, own: np.ndarray, next_text: str, following: np.ndarray) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + next_text[:half]
        changed = fingerprint(edited, words, scale)
        return (doc_id, len(text), sha256(edited.encode()).hexdigest(), as_text(own), as_text(changed), likeness(own, changed), likeness(own, following), containment(own, changed))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in sliced(batches):
            rows = []
            for doc_id, text, guest in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "guest"))):
                text = text or ""
                own = fingerprint(text, words, scale)
                if waiting:
                    rows.append(row(*waiting, text, own))
                waiting = None if guest else (doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], names=list(columns))

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, kept_in_edited double"
    return beside_next(docs).select("doc_id", "text", "guest").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the fingerprints of their text and of an edited one, and how alike they are."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
