"""Align the tokens of two tokenizers over the bytes of the same texts.

Each tokenizer's tokens are the rows of a sparse matrix whose columns are the bytes of
the text. The product of one matrix with the other transposed links the tokens that
overlap and counts the bytes that they share. Places where tokens of both end cut a text
into groups; the product of the token-group matrices links all tokens of a group.
Matrices are kept in compressed rows, and products are formed row by row: each entry of a
row adds the row of the other matrix that it names.

How often two token ids are linked in the whole corpus says which token stands for which,
as when embeddings of one vocabulary are carried over to another.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from rowsmith.llm.stored import stored
from rowsmith.operators.joins import broadcast_if_small
from rowsmith.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK = 1 << 20  # entries of a product that are in memory at a time
SLICE = 100
# How the byte-level vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{1000}")


class Matrix(NamedTuple):
    """A sparse matrix of ones: row i has them at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def rows_of(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Matrix:
        order = np.argsort(self.columns, kind="stable")
        return Matrix(np.searchsorted(self.columns[order], np.arange(self.width + 1)), self.rows_of()[order], len(self.starts) - 1)

    def times(self, other: Matrix) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of the product's entries (row, column, value), by row and column."""
        size = np.diff(other.starts)[self.columns]
        upto = np.concatenate([[0], np.cumsum(size)])
        rows, first = self.rows_of(), 0
        while first < len(self.starts) - 1:
            last = max(first + 1, int(np.searchsorted(upto[self.starts], upto[self.starts[first]] + BLOCK, "right")) - 1)
            own = slice(self.starts[first], self.starts[last])
            at = np.arange(upto[own.start], upto[own.stop]) + np.repeat(other.starts[self.columns[own]] - upto[own], size[own])
            entries, value = np.unique(np.repeat(rows[own], size[own]) * other.width + other.columns[at], return_counts=True)
            yield entries // other.width, entries % other.width, value
            first = last


def over_bytes(ends: np.ndarray) -> Matrix:
    """Tokens by bytes, from the byte offsets at which the tokens end."""
    return Matrix(np.concatenate([[0], ends]), np.arange(ends[-1]), int(ends[-1]))


def over_groups(ends: np.ndarray, borders: np.ndarray) -> Matrix:
    """Tokens by groups; ``borders`` are the offsets at which groups end."""
    return Matrix(np.arange(len(ends) + 1), np.searchsorted(borders, ends), len(borders))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (token of A, token of B, bytes that both cover), by position."""
    return over_bytes(a_ends).times(over_bytes(b_ends).transposed())


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The offsets at which tokens of both end, and so do the groups."""
    return np.intersect1d(a_ends, b_ends, assume_unique=True)


def shared_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (token of A, token of B, 1) for all tokens of the same group, by position."""
    borders = common_ends(a_ends, b_ends)
    return over_groups(a_ends, borders).times(over_groups(b_ends, borders).transposed())


def byte_level_tokens(definition: str) -> dict[int, bytes]:
    """The bytes of each token of a byte-level vocabulary.

    Such a vocabulary writes every byte as one character: printable ones of Latin-1 as
    themselves, the others as the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {i: bytes(map(byte_of.get, token)) for token, i in json.loads(definition)["model"]["vocab"].items() if all(c in byte_of for c in token)}


def piece_tokens(pieces: SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of each piece; U+2581 stands for a space, and byte pieces for one byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return {i: bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)}


class Aligner:
    """Both tokenizers, and what the tokens of a text have in common."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.definition, self.b = byte_level, SentencePieceProcessor(model_proto=pieces)
        self.tokens = byte_level_tokens(byte_level), piece_tokens(self.b)
        # Ids rise in the order of merges, so they serve as ranks.
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.tokens[0].items()}, special_tokens={})
        self.lengths = [np.array([len(t.get(i, b"")) for i in range(max(t) + 1)]) for t in self.tokens]
        # The written form of each id, followed by what separates it: within a group, and at its end.
        self.written = [np.array([f"{i}{c}" for c in ends for i in range(max(t) + 1)], object) for t, ends in zip(self.tokens, (",|", ",;"))]

    @cached_property
    def patient(self) -> Tokenizer:
        """The byte-level tokenizer as its file defines it: slower, but long runs of white space don't exhaust its stack."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def byte_level_ids(self, text: str) -> list[int]:
        return self.patient.encode(text, add_special_tokens=False).ids if LONG_SPACE.search(text) else self.a.encode_ordinary(text)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(ids of A, their ends, ids of B, their ends) for each text with a space before it; all empty where tokens don't add up to it."""
        for text, *ids in zip(texts, (self.byte_level_ids(" " + t) for t in texts), self.b.encode(texts, num_threads=1)):
            wanted, out = (" " + text).encode(), []
            for own, known, length in zip(ids, self.tokens, self.lengths):
                if text and b"".join(map(known.__getitem__, own)) == wanted:
                    found = np.array(own, np.int64)
                    out += [found, np.cumsum(length[found])]
            yield tuple(out) if len(out) == 4 else (np.empty(0, np.int64),) * 4

    def groups(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, borders: np.ndarray) -> str:
        """The ids of each group up to the ``borders``, as in ``a1,a2|b1;a3|b2,b3``."""
        a_upto, b_upto = (np.searchsorted(ends, borders, "right") for ends in (a_ends, b_ends))
        parts = np.empty(len(a) + len(b), object)
        for ids, ends, others, written in ((a, a_ends, np.concatenate([[0], b_upto]), self.written[0]), (b, b_ends, a_upto, self.written[1])):
            group = np.searchsorted(borders, ends)
            parts[np.arange(len(ids)) + others[group]] = written[ids + (borders[group] == ends) * (len(written) // 2)]
        return "".join(parts.tolist())[:-1]


def aligned(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Both tokenisations of ``docs`` (doc_id, text, ...) and the ids linked by ending together.

    A row for each input row: doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and the
    arrays a, b and times, which hold the document's distinct linked pairs of ids and how
    often they occur. All are zero or empty for a null or empty text and for one that a
    tokenizer alters.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    numbers, arrays = ("doc_id", "n_a", "n_b", "n_groups", "n_links"), ("a", "b", "times")
    types = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int32())] * 3

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            rows = []
            for doc_id, (a, a_ends, b, b_ends) in zip(batch["doc_id"].to_pylist(), aligner.encode([t or "" for t in batch["text"].to_pylist()])):
                pairs = []
                for i, j, _ in overlaps(a_ends, b_ends) if len(a) else ():
                    together = a_ends[i] == b_ends[j]
                    pairs.append(b[j[together]] << 32 | a[i[together]])
                linked = np.concatenate(pairs) if pairs else np.empty(0, np.int64)
                pair, times = np.unique(linked, return_counts=True)
                borders = common_ends(a_ends, b_ends)
                digest = sha256(aligner.groups(a, a_ends, b, b_ends, borders).encode()).hexdigest() if len(a) else ""
                rows.append((doc_id, len(a), len(b), len(borders), len(linked), digest, pair & 0xFFFFFFFF, pair >> 32, times))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[*numbers, "groups_sha256", *arrays])

    schema = ", ".join([f"{n} long" for n in numbers] + ["groups_sha256 string"] + [f"{n} array<int>" for n in arrays])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """(a, b, n, best): how often each pair of ids is linked in all of ``links`` (a, b, times), and whether b has no commoner partner."""
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's links between the two vocabularies, and how common they are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    found = aligned(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "alignment")
    linked = F.arrays_zip("a", "b", "times")
    counts = stored(pair_counts(found.select(F.inline(linked))), "pair-counts")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    links = found.select("row", *columns, "groups_sha256", F.inline_outer(linked)).join(broadcast_if_small(counts), ["a", "b"], "left")
    sums = {"n_best": F.sum(F.when(F.col("best"), F.col("times"))), "count_sum": F.sum(F.col("times") * F.col("n"))}
    return links.groupBy("row", *columns, "groups_sha256").agg(*[F.coalesce(s, F.lit(0)).cast("long").alias(n) for n, s in sums.items()]).select(*columns, *sums, "groups_sha256")
