"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full sequences; what remains of each
document is a piece shorter than one. Pieces are then packed by minimum bin slack:
a bitset dynamic programme over the lengths at hand finds the multiset of pieces
that fills a sequence closest to its capacity, and the same multiset is used again
for as long as its pieces last.

Only lengths and checksums are shuffled unless the token ids are asked for. Every
task packs the pieces of its own partition in bounded batches.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowsmith.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
BATCH_PIECES = 20_000
OUTPUT_DOCS = 500
CACHED_WORDS = 1_000_000
VOCABULARY = "word_bpe_49k.json"

# The vocabulary's own splitting rule, for lower-cased text of ASCII characters and Latin-1 letters.
RUNS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r a-z0-9ß-öø-ÿ]+").findall
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*").fullmatch


def is_plain(text: str) -> bool:
    """Whether ``RUNS`` finds the runs of ``text``: no other characters and no marker such as <|endoftext|>."""
    return PLAIN(text) is not None and "<|" not in text


class Runs(dict):
    """Token ids of each run of letters, digits or signs met so far, as little-endian bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, run: str) -> bytes:
        spelling = run if run.isascii() else self.spell(run)[0][0]
        ids = self[run] = b"".join([t.id.to_bytes(4, "little") for t in self.merge(spelling)])
        return ids


class WordTokenizer:
    """Token ids of whole texts, each word being tokenised once.

    The vocabulary's rules keep runs of letters, single digits and runs of signs apart,
    so a text's ids are those of its runs in order. Texts with characters beyond Latin-1
    letters are cut at blanks only, and the full rules decide about such chunks.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.runs, self.chunks = Runs(self.tokenizer), {}

    def _chunk(self, chunk: str) -> bytes:
        ids = self.chunks.get(chunk)
        if ids is None:
            ids = self.chunks[chunk] = self._plain(chunk) if is_plain(chunk) else np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.runs.__getitem__, RUNS(text.lower())))

    def encode(self, text: str) -> bytes:
        if len(self.runs) + len(self.chunks) > CACHED_WORDS:
            self.forget()
        return self._plain(text) if is_plain(text) else b"".join(map(self._chunk, text.replace("\n", " ").split(" ")))


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum is closest to ``capacity`` from below.

    ``counts`` runs from the longest length to the shortest; the longest piece is
    always used, and the search ends as soon as a full sequence is found.
    """
    first = next(iter(counts))
    room = capacity - first
    keep = (1 << (room + 1)) - 1
    reach, steps = [1], []
    for length, count in counts.items():
        left, part = min(count - (length == first), room // length), 1
        while left > 0 and not reach[-1] >> room:
            take = min(part, left)
            steps.append((length, take))
            reach.append((reach[-1] | reach[-1] << length * take) & keep)
            left -= take
            part *= 2
        if reach[-1] >> room:
            break
    total, chosen = reach[-1].bit_length() - 1, {first: 1}
    for i in range(len(steps) - 1, -1, -1):
        if not reach[i] >> total & 1:
            length, take = steps[i]
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def pack(lengths: np.ndarray, capacity: int, keep: int = 0) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``; the last ``keep`` pieces or fewer stay unused."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i in np.argsort(-lengths, kind="stable"):
        waiting[int(lengths[i])].append(int(i))
    counts, left, out = {k: len(v) for k, v in waiting.items()}, len(lengths), []
    while left > keep:
        chosen = fill(counts, capacity)
        for _ in range(min(counts[k] // n for k, n in chosen.items())):
            out.append([waiting[k].pop() for k, n in chosen.items() for _ in range(n)])
            left -= len(out[-1])
        for k in chosen:
            counts[k] = len(waiting[k])
            if not counts[k]:
                del counts[k]
    return out


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each one into pieces of at most ``capacity`` ids.

    Every document ends with ``END_ID``; a null or empty text is that id alone. With
    ``with_ids``, ``ids`` holds the piece's ids as little-endian 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(definition.value)  # goes with the task, so that an idle worker keeps no words
        end, step = np.array([END_ID], "<u4").tobytes(), 4 * capacity
        for batch in (b.slice(i, OUTPUT_DOCS) for b in batches for i in range(0, b.num_rows, OUTPUT_DOCS)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = (words.encode(text) if text else b"") + end
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)[: len(columns)])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], names=list(columns))

    columns = dict.fromkeys(("doc_id", "start", "length", "ids_crc32", "doc_tokens"), pa.int64()) | ({"ids": pa.binary()} if with_ids else {})
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    Full pieces are sequences by themselves. Pieces are dealt to partitions by hash
    and sorted there, so that a task that runs again packs them alike; equal pieces
    are interchangeable. The hash sorts first, so that each batch is a mix of all
    lengths and has short pieces to fill up the sequences of its long ones.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 40
        pool: list[pd.DataFrame] = []

        def packed(rows: pd.DataFrame, keep: int) -> tuple[pd.DataFrame, pd.DataFrame]:
            nonlocal next_id
            lengths = rows["length"].to_numpy()
            sequences = pack(lengths, capacity, keep)
            order = np.array([i for s in sequences for i in s], dtype=np.int64)
            sizes = np.array([len(s) for s in sequences], dtype=np.int64)
            done = rows.iloc[order].copy()
            before = np.cumsum(lengths[order]) - lengths[order]
            starts = before[np.cumsum(sizes) - sizes] if len(sizes) else before
            done["sequence_id"] = next_id + np.repeat(np.arange(len(sizes)), sizes)
            done["offset"] = before - np.repeat(starts, sizes)
            next_id += len(sizes)
            return done, rows.iloc[np.setdiff1d(np.arange(len(rows)), order)]

        for batch in batches:
            pool.append(batch)
            if sum(map(len, pool)) >= BATCH_PIECES:
                done, rest = packed(pd.concat(pool), BATCH_PIECES // 10)
                pool = [rest]
                yield done
        if pool:
            yield packed(pd.concat(pool), 0)[0]

    order = ["length", "ids_crc32", "doc_id", "start"]
    dealt = pieces.repartition(F.xxhash64(*order)).sortWithinPartitions(F.xxhash64(*order), *order)
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.mapInPandas(place, schema)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece, with its place and checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_pieces(cut_documents(read_table(spark, tables_dir, "documents"), vocabulary))
