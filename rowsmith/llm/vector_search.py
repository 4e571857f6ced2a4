"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. A segment of the index holds, for each attribute
and each bit of its values, one bitmap over the segment's rows. A query's scores are
the sum of its attributes' slices, each as often as the query's value says; carry-save
adders work on whole bitmaps, so that 64 rows are added at a time. The best rows are
selected from the most significant slice of the sum downward. Rows that tie at the
boundary are resolved by their id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rowsmith.llm.stored import stored
from rowsmith.llm.vectors import by_length, is_finite, matrix
from rowsmith.sources.tables import read_table

SEGMENT_ROWS = 32_768
QUERY_ROWS = 4096  # with 64 attributes, a block of queries is about as large as a segment's slices
SCALE = 64
TOP = 20

ZERO = np.zeros(0, np.uint64)


def quantised(vectors: Sequence) -> np.ndarray:
    """floor(64 * x) of each component."""
    return np.floor(SCALE * matrix(vectors)).astype(np.int64)


def slice_rows(values: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """(attribute, least value, slices) of a segment; slices are the bitmaps of value - least, lowest bit first."""
    words = -(-len(values) // 64)
    for d, column in enumerate(values.T):
        low = int(column.min())
        above = (column - low).astype(np.uint64)
        bits = [(above >> np.uint64(b)) & np.uint64(1) for b in range(int(above.max()).bit_length())]
        padded = np.zeros((len(bits), words * 64), np.uint8)
        if bits:
            padded[:, : len(values)] = bits
        yield d, low, np.packbits(padded, axis=1, bitorder="little").tobytes()


def add_slices(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps that count 2**weight each, as slices from the lowest bit up."""
    out, weight = [], 0
    while columns:
        own, carried = columns.pop(weight, []), columns.setdefault(weight + 1, [])
        while len(own) > 2:
            a, b, c = own.pop(), own.pop(), own.pop()
            odd = a ^ b
            carried.append((a & b) | (odd & c))
            own.insert(0, odd ^ c)
        if len(own) == 2:
            a, b = own
            carried.append(a & b)
            own = [a ^ b]
        if not carried:
            del columns[weight + 1]
        out.append(own[0] if own else ZERO)
        weight += 1
    return out


def best_rows(total: list[np.ndarray], open_: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` greatest sums among the rows of the bitmap ``open_``, the first of equal ones."""
    sure = np.zeros_like(open_)
    for s in reversed(total):
        high = open_ & s if len(s) else np.zeros_like(open_)
        n = int(np.bitwise_count(high).sum())
        if n >= k:
            open_ = high
        else:
            sure |= high
            open_ = open_ & ~high
            k -= n
    ties = np.flatnonzero(np.unpackbits(open_.view(np.uint8), bitorder="little"))[:k]
    return np.concatenate([np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little")), ties])


class Segment:
    """A segment's slices, ready for queries."""

    def __init__(self, ids: np.ndarray, attributes: Sequence[tuple[int, int, bytes]]):
        self.ids, words = ids, -(-len(ids) // 64)
        self.low = np.array([low for _, low, _ in attributes], np.int64)
        self.slices = [np.frombuffer(data, np.uint64).reshape(-1, words) for _, _, data in attributes]
        self.inverse = [~s for s in self.slices]
        self.every = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows that don't have the query's id.

        A negative factor takes the inverted slices, whose values are the attribute's
        greatest possible value less the actual one, so only sums are needed.
        """
        columns: dict[int, list[np.ndarray]] = {}
        base = int(query @ self.low)
        for q, own, inverse in zip(query.tolist(), self.slices, self.inverse):
            bitmaps, factor = (own, q) if q > 0 else (inverse, -q)
            if q < 0:
                base += q * ((1 << len(own)) - 1)
            for b, bitmap in enumerate(bitmaps):
                for shift in range(factor.bit_length()):
                    if factor >> shift & 1:
                        columns.setdefault(b + shift, []).append(bitmap)
        total = add_slices(columns)
        open_ = self.every.copy()
        for own_row in range(np.searchsorted(self.ids, query_id), np.searchsorted(self.ids, query_id, side="right")):
            open_[own_row // 64] &= ~np.uint64(1 << own_row % 64)
        rows = best_rows(total, open_, k)
        scores = np.full(len(rows), base, np.int64)
        for weight, s in enumerate(total):
            if len(s):
                scores += ((s[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
        return self.ids[rows], scores


def build_index(vectors: DataFrame) -> DataFrame:
    """(length, segment, attribute, low, data): the slices of every segment, and its ids as attribute -1.

    Every task turns its own rows into segments of at most ``SEGMENT_ROWS`` vectors of one length.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n, (length, rows) in enumerate(gathered(batches, SEGMENT_ROWS)):
            rows = rows.sort_values("vec_id", kind="stable")
            ids = rows["vec_id"].to_numpy(np.int64)
            out = [(-1, 0, ids.tobytes()), *slice_rows(quantised(rows["embedding"]))]
            yield pd.DataFrame(out, columns=["attribute", "low", "data"]).assign(length=length, segment=f"{TaskContext.get().partitionId()}-{n}")[["length", "segment", "attribute", "low", "data"]]

    return in_tasks(vectors).mapInPandas(build, "length int, segment string, attribute int, low long, data binary")


def in_tasks(vectors: DataFrame) -> DataFrame:
    """``vectors`` in a partition for each ``SEGMENT_ROWS`` rows, sorted there by the vectors' length."""
    return vectors.coalesce(max(1, math.ceil(vectors.count() / SEGMENT_ROWS))).sortWithinPartitions(F.size("embedding"))


def gathered(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """(length, rows): the rows of ``batches``, sorted by length, in frames of ``size``; the last one of a length may have fewer."""
    held: list[pd.DataFrame] = []
    last = 0
    for length, own in (part for batch in batches for part in by_length(batch)):
        if length != last and sum(map(len, held)):
            yield last, pd.concat(held)
            held = []
        last = length
        held.append(own)
        while sum(map(len, held)) >= size:
            rows = pd.concat(held)
            yield length, rows.iloc[:size]
            held = [rows.iloc[size:]]
    if sum(map(len, held)):
        yield last, pd.concat(held)


def listed(parts: DataFrame, name: str) -> DataFrame:
    """(length, ``name``) of ``parts`` as a table of its own, since both sides of a cogroup need it."""
    return parts.sparkSession.createDataFrame(parts.select("length", name).collect(), f"length int, {name} string")


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the greatest inner product for each query.

    ``is_query`` selects the queries among the rows. Returns query_id, rank (from 1),
    vec_id and score; equal scores go by vec_id. A row is no neighbour of a query with
    its own id; of several queries with one id, the results are merged. Each query meets
    all vectors of its own length. Rows without an id, null vectors and those with null
    or non-finite components take no part.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    index = stored(build_index(usable), "bit-slices")

    def queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n, (length, rows) in enumerate(gathered(batches, QUERY_ROWS)):
            ids = rows["vec_id"].to_numpy(np.int64)
            yield pd.DataFrame({"length": [length], "block": [f"{TaskContext.get().partitionId()}-{n}"], "ids": [ids.tobytes()], "queries": [quantised(rows["embedding"]).tobytes()]})

    blocks = stored(in_tasks(usable.filter(is_query)).mapInPandas(queries, "length int, block string, ids binary, queries binary"), "queries")

    def search(key: tuple, slices: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(slices) and len(block):
            rows = slices.sort_values("attribute")
            segment = Segment(np.frombuffer(rows["data"].iloc[0], np.int64), list(rows[["attribute", "low", "data"]].itertuples(index=False, name=None))[1:])
            for query_ids, values in zip(block["ids"], block["queries"]):
                query_ids = np.frombuffer(query_ids, np.int64)
                for query_id, query in zip(query_ids.tolist(), np.frombuffer(values, np.int64).reshape(len(query_ids), -1)):
                    ids, scores = segment.search(query_id, query, k)
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    # Every block of queries meets every segment of its length once; both lists have an entry for thousands of rows.
    left = index.join(F.broadcast(listed(blocks, "block")), "length").groupBy("segment", "block")
    right = blocks.join(F.broadcast(listed(index.filter("attribute = -1"), "segment")), "length").groupBy("segment", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").cast("long"), "embedding")
    return top_k(vectors, F.col("vec_id") % 20 == 0)
