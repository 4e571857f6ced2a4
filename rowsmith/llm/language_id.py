"""Identify the language of whole texts with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; the greatest
response of each filter in a window goes to a softmax over the languages. Training takes
a bounded sample of labelled windows and runs in numpy; prediction covers every window of
every text and averages their probabilities by length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rowsmith.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
SAMPLES = 2_000  # windows for each language, at most
STEPS = 800
BATCH = 128
SLICE = 256  # texts cut into windows at a time
UNKNOWN = "und"


def windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes cut into rows of WINDOW, with each row's text and number of bytes."""
    data = [t.encode() for t in texts]
    sizes = np.array([len(b) for b in data], np.int64)
    rows = np.maximum(1, -(-sizes // WINDOW))
    cut = np.frombuffer(b"".join(b.ljust(n * WINDOW, b"\0") for b, n in zip(data, rows.tolist())), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(data)), rows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    return cut, owner, np.minimum(WINDOW, sizes[owner] - place * WINDOW)


@dataclass
class ByteNetwork:
    """``filters[width][place, byte, filter]``, and the softmax layer over all filters."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pairs(self) -> dict[int, list[np.ndarray]]:
        """Responses to two bytes at once, for each width and each second place."""
        out = {}
        for width, f in self.filters.items():
            halves = [(f[i][:, None] + f[i + 1][None]).reshape(65536, -1) for i in range(0, width - 1, 2)]
            out[width] = halves + ([f[-1]] if width % 2 else [])
        return out

    def probabilities(self, cut: np.ndarray, pairs: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Softmax output for each window."""
        out = np.empty((len(cut), len(self.languages)))
        for at in range(0, len(cut), BATCH):
            own = np.ascontiguousarray(cut[at : at + BATCH].T)
            double = own[:-1].astype(np.int32) * 256 + own[1:]
            pooled = []
            for width, parts in pairs.items():
                n = WINDOW - width + 1
                total = parts[0].take(double[:n], axis=0)
                if len(parts) > 1:
                    total += parts[1].take((own if width % 2 else double)[2 : 2 + n], axis=0)
                pooled.append(total.max(axis=0))
            hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
            out[at : at + BATCH] = softmax(hidden @ self.weights + self.offset)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: Sequence[str], labels: Sequence[str], seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy. Windows are cut short at random, so short texts do well, too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    cut = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(cut, texts):
        own = np.frombuffer(text.encode()[:WINDOW], np.uint8)
        row[: len(own)] = own
    hidden = FILTERS * len(WIDTHS)
    filters = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    model = ByteNetwork(languages, filters, np.zeros(hidden, np.float32), rng.normal(0, 0.3, (hidden, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*filters.values(), model.bias, model.weights, model.offset]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    every = np.arange(FILTERS)
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(cut), BATCH)
        own, n = cut[chosen].copy(), len(chosen)
        own[np.arange(WINDOW) >= np.where(rng.random(n) < 0.5, WINDOW, rng.integers(16, WINDOW, n))[:, None]] = 0
        pooled, best = [], {}
        for w, f in filters.items():
            total = sum(f[i].take(own[:, i : WINDOW - w + 1 + i], axis=0) for i in range(w))
            best[w] = total.argmax(axis=1)
            pooled.append(np.take_along_axis(total, best[w][:, None], axis=1)[:, 0])
        active = np.concatenate(pooled, axis=1) + model.bias
        out = np.maximum(active, 0)
        error = softmax(out @ model.weights + model.offset)
        error[np.arange(n), target[chosen]] -= 1
        error /= n
        back = (error @ model.weights.T) * (active > 0)
        slopes = []
        for j, (w, f) in enumerate(filters.items()):
            slope = np.zeros_like(f)
            for i in range(w):
                np.add.at(slope[i], (own[np.arange(n)[:, None], best[w] + i], every), back[:, j * FILTERS : (j + 1) * FILTERS])
            slopes.append(slope)
        for v, m, s, g in zip(values, mean, square, [*slopes, back.sum(axis=0), out.T @ error, error.sum(axis=0)]):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def labelled_windows(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """(lang, window): at most ``samples`` windows for each language of ``docs`` (doc_id, text, lang).

    Documents are dealt to ``samples`` cells by hash and each cell gives one window from
    a random place, so the choice is the same in every run and gathers no language in one task.
    """
    chance = F.xxhash64("doc_id", "text")
    text = F.lower("text")
    start = F.pmod(F.shiftright(chance, 20), F.greatest(F.lit(1), F.length(text) - WINDOW // 2)).cast("int") + 1
    drawn = docs.select("lang", F.pmod(chance, F.lit(samples)).alias("cell"), F.substring(text, start, F.lit(WINDOW)).alias("window"), chance.alias("chance"))
    return drawn.groupBy("lang", "cell").agg(F.min_by("window", "chance").alias("window")).select("lang", "window")


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score``, learned from ``labelled`` (doc_id, text, lang).

    Only a document's text decides. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if there is nothing to learn from.
    """
    sample = labelled_windows(labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))).collect()
    sample.sort(key=lambda r: (r["lang"], r["window"]))
    if not sample:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(train([r["window"] for r in sample], [r["lang"] for r in sample]))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = model.value
        pairs, names = network.pairs(), np.array(network.languages, dtype=object)
        for texts in batches:
            total = np.zeros((len(texts), len(names)))
            for at in range(0, len(texts), SLICE):
                cut, owner, size = windows(texts.iloc[at : at + SLICE].fillna("").tolist())
                np.add.at(total, owner + at, network.probabilities(cut, pairs) * np.maximum(size, 1)[:, None])
            total /= total.sum(axis=1, keepdims=True)
            yield pd.DataFrame({"lang_pred": names[total.argmax(axis=1)], "score": total.max(axis=1)})

    # Declared nondeterministic so that a filter on its result doesn't run the network a second time.
    found = docs.withColumn("_found", predict.asNondeterministic()(F.lower("text")))
    known = has_letter(F.col("text"))
    return found.withColumns({"lang_pred": F.when(known, F.col("_found.lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("_found.score")).otherwise(0.0)}).drop("_found")


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; the held-out quarter measures the accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labelled = docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return identify_languages(docs.select("doc_id", "text"), labelled).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
