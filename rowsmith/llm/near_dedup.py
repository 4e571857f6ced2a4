"""Near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its word shingles. Documents with equal sets are one class,
and only classes are compared. Each class is posted under coordinate-value pairs of
its signature. Two classes that agree in at least ``MATCHES`` coordinates share one
of any ``COORDINATES - MATCHES + 1`` of them, so the rarest ones suffice as a prefix;
the frequent postings, those of passages that many documents quote, are skipped. Pairs
met in a posting count their agreeing coordinates, and what stays above the threshold
is confirmed on the full sets.

A posting isn't expanded into all of its pairs. Its members first meet one of them,
which differs between postings. Postings that this leaves in different groups are
gathered in cells around their best linked member, and cells are compared in blocks,
by signatures and then by full sets, so that no link is lost and no list of pairs is
written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from rowsmith.llm.blocks import in_blocks, spanning_links
from rowsmith.llm.components import connected_components
from rowsmith.llm.stored import stored
from rowsmith.operators.joins import broadcast_if_small
from rowsmith.sources.tables import read_table

COORDINATES = 64
MATCHES = 36  # a pair at the similarity threshold has fewer with a probability near 1e-5
SKETCH_BITS = 18
ORDERS = 4  # orders by which postings choose the member that all others meet first
KEY_BYTES = 16 * 1024 * 1024  # keys and pairs are broadcast up to this size, so that texts and sets stay where they are
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

_RANDOM = np.random.default_rng(11)
_PLACES = _RANDOM.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TURNS = _RANDOM.integers(0, 1 << 32, (COORDINATES, 1), dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, (COORDINATES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text if it has fewer."""
    own = (text or "").encode().translate(LOWER).split()
    if not own:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, own), np.uint64, len(own))
    n = min(words, len(own))
    total = np.full(len(own) - n + 1, n, np.uint64)
    for i in range(n):
        total = _mix(total + hashes[i : len(own) - n + 1 + i] * _PLACES[i])
    total.sort()  # for sets of this size, several times quicker than np.unique
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def signature(hashes: np.ndarray) -> np.ndarray:
    """Least value of each coordinate's hash function over a set of shingles."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):  # long texts in pieces that fit the cache
        least = np.minimum(least, ((short[i : i + 4096] ^ _TURNS) * _FACTORS).min(axis=1))
    return least


def text_key() -> Column:
    """Key by which a row's text is found again; rows that share it have the same text."""
    return F.xxhash64("doc_id", "text")


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, key, n_shingles, set_id, signature) per row; ``set_id`` is equal for equal sets and null for none."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"]):
                own = shingles(text, words)
                whole = int(_mix(np.array([own.sum() + np.uint64(len(own))])).view(np.int64)[0]) if len(own) else None
                rows.append((doc_id, key, len(own), whole, signature(own).tobytes() if len(own) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "key", "n_shingles", "set_id", "signature"]).astype({"doc_id": "Int64", "set_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), "text").mapInPandas(sign, "doc_id long, key long, n_shingles long, set_id long, signature binary")


def _elements(signatures: pd.Series) -> np.ndarray:
    """A hash of each coordinate together with its value: a row per signature."""
    values = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, COORDINATES).astype(np.uint64)
    return _mix(values + (np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)))


def prefix_postings(classes: DataFrame) -> DataFrame:
    """(element, set_id): every class under its rarest coordinate-value pairs.

    Frequencies come from a sketch of fixed size, counted over all classes. Any order
    that is the same for all classes is right; a good one keeps postings short.
    """
    spark, cells = classes.sparkSession, 1 << SKETCH_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            total += np.bincount((_elements(batch["signature"]) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64).ravel(), minlength=cells)
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cell, "n": total[cell]})

    counts = classes.select("signature").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(cells, np.int64)
    frequency[counts["cell"]] = counts["n"]
    shared = spark.sparkContext.broadcast(frequency)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = _elements(batch["signature"])
                often = shared.value[(own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                first = np.lexsort((own, often), axis=1)[:, : COORDINATES - MATCHES + 1]
                yield pd.DataFrame({"set_id": batch["set_id"], "elements": list(np.take_along_axis(own, first, axis=1).view(np.int64))})

    return classes.select("set_id", "signature").mapInPandas(post, "set_id long, elements array<long>").select(F.explode("elements").alias("element"), "set_id")


def full_sets(used: DataFrame, classes: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(set_id, hashes): the sorted shingles of the classes in ``used``, from one text each."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"set_id": batch["set_id"], "hashes": [shingles(t, words).tobytes() for t in batch["text"]]})

    chosen = stored(classes.join(used.distinct(), "set_id").select("set_id", "key"), "compared")
    texts = docs.select(text_key().alias("key"), "text").join(broadcast_if_small(chosen, KEY_BYTES), "key").select("set_id", "text")
    return stored(texts.dropDuplicates(["set_id"]).mapInPandas(sets, "set_id long, hashes binary"), "shingle-sets")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two of ``sets`` have in common."""
    row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    row, new = row[order], np.diff(every[order], prepend=every[order[0]]) != 0
    column = np.cumsum(new)
    shared = np.bincount(column) > 1  # a shingle of one set only is in no intersection
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), 4096):  # in slices, so that long texts need no more memory
        first, last = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[first:last], column[first:last] - at] = 1
        both += part @ part.T
    return both


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of classes whose sets are alike by ``percent`` or more."""

    def agree(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                one, two = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(-1, COORDINATES) for c in ("sign_a", "sign_b"))
                yield batch.loc[(one == two).sum(axis=1) >= MATCHES, ["a", "b"]]

    signed = classes.select("set_id", "n_shingles", "signature")
    alike = stored(
        broadcast_if_small(stored(pairs, "pairs"), KEY_BYTES)
        .join(signed.toDF("a", "n_a", "sign_a"), "a")
        .join(signed.toDF("b", "n_b", "sign_b"), "b")
        .filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .mapInPandas(agree, "a long, b long"),
        "candidates",
    )

    full = full_sets(alike.select(F.explode(F.array("a", "b")).alias("set_id")), classes, docs, words)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    return broadcast_if_small(alike, KEY_BYTES).join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b").mapInPandas(compare, "a long, b long")


def pairs_with_hub(members: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of each member's set and its posting's ``hub``."""
    one, two = F.col("hub"), F.col("set_id")
    return members.filter(one != two).select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(element, set_id, component) in postings of three or more whose members are in different groups."""
    own = members.filter("n > 2").join(groups.toDF("set_id", "component"), "set_id", "left").select("element", "set_id", F.coalesce("component", "set_id").alias("component"))
    own = stored(own, "members")
    split = own.groupBy("element").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("element")
    return own.join(stored(split, "split"), "element")


def links_apart(members: DataFrame, links: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between sets that meet in a posting but that ``links`` leaves in different ``groups``.

    The postings of one family of texts have mostly the same members, so they are merged
    into one cell, named after the member with the most links. Signatures then leave out
    whoever can't have a link to another group, and full sets decide on the rest. Most
    cells have a few members only, so they are passed as Arrow tables: making a pandas
    frame of each would take longer than to compare them.
    """

    def may_link(cell: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(cell["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
        component, same = cell["component"].to_numpy(), np.zeros((len(cell), len(cell)), np.uint8)
        for own in values.T:
            same += own[:, None] == own
        some = ((same >= MATCHES) & (component[:, None] != component)).any(axis=1)
        return cell.select(["cell", "node"]).filter(pa.array(some))

    def unite(cell: pa.Table) -> pa.Table:
        sets = [np.frombuffer(h, np.uint64) for h in cell["hashes"].to_pylist()]
        both, size = common_shingles(sets), np.array([len(s) for s in sets])
        near = 100 * both >= percent * (size[:, None] + size - both)
        np.fill_diagonal(near, True)
        found = spanning_links(cell["node"].to_numpy(), near)
        return pa.table({c: found[c].to_numpy() for c in ("a", "b")})

    def dealt(cells: DataFrame) -> DataFrame:
        return broadcast_if_small(stored(in_blocks(cells, "cell"), "blocks"), KEY_BYTES)

    ends = links.select(F.explode(F.array("a", "b")).alias("set_id")).groupBy("set_id").agg(F.count("*").alias("links"))
    apart = stored(still_apart(members, groups).join(ends, "set_id", "left"), "apart")
    best = stored(apart.groupBy("element").agg(F.max_by("set_id", F.struct(F.coalesce("links", F.lit(0)), "set_id")).alias("cell")), "best")
    met = stored(apart.join(best, "element").select("cell", F.col("set_id").alias("node"), "component").distinct(), "cells")

    signed = dealt(met).join(classes.select(F.col("set_id").alias("node"), "signature"), "node")
    cells = stored(signed.groupBy("cell", "_one", "_two").applyInArrow(may_link, "cell long, node long").distinct(), "cells")
    full = full_sets(cells.select(F.col("node").alias("set_id")), classes, docs, words).withColumnRenamed("set_id", "node")
    return dealt(cells).join(full, "node").groupBy("cell", "_one", "_two").applyInArrow(unite, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``docs`` (doc_id, text) and returns a row per input row: doc_id, ``key`` (see
    ``text_key``), n_shingles, ``group`` (null for a text without words, which is like
    no other) and component_id, the least doc_id of the group. Links chain.
    """
    rows = stored(document_sets(docs, words), "signatures")
    classes = stored(
        rows.filter("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "classes",
    )
    postings = stored(prefix_postings(classes), "postings")
    order = F.xxhash64("set_id", F.pmod("element", F.lit(ORDERS)))
    shared = stored(postings.groupBy("element").agg(F.min_by("set_id", order).alias("hub"), F.count("*").alias("n")).filter("n > 1"), "shared")
    members = stored(postings.join(shared, "element"), "members")

    links = stored(confirmed(pairs_with_hub(members), classes, docs, words, percent), "confirmed")
    groups = stored(connected_components(links), "groups")

    rest = links_apart(members, links, groups, classes, docs, words, percent)
    groups = stored(connected_components(links.union(rest)), "groups")

    named = classes.select("set_id", "doc_id").join(groups.toDF("set_id", "component"), "set_id", "left").withColumn("group", F.coalesce("component", "set_id"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_set = stored(named.select("set_id", "group").join(least, "group"), "group-names")
    columns = ["doc_id", "key", "n_shingles", "group", "component_id"]
    alone = rows.filter("set_id IS NULL").select("doc_id", "key", "n_shingles", F.lit(None).cast("long").alias("group"), F.col("doc_id").alias("component_id"))
    return rows.filter("set_id IS NOT NULL").join(of_set, "set_id").select(*columns).union(alone)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their group of near duplicates by four-word shingles; the least doc_id is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), words=4)
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
