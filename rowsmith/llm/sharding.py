"""A uniform shuffle of a table into shards whose sizes are exact.

Every input partition permutes its rows locally. How many of them go to each shard
is drawn from the hypergeometric distribution, exactly as a shuffle of the whole
table would turn out. The rows are exchanged by these counts and permuted again
within their shard. No step sorts the whole table or gathers a shard in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rowsmith.llm.stored import stored
from rowsmith.sources.tables import read_table

SHARDS = 8
BLOCK_ROWS = 2_000
LOCAL_BITS = 33  # monotonically_increasing_id: partition above, row number below
BROADCAST_CELLS = 4_000_000


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many good items are among ``n`` drawn from ``good`` + ``bad``, for totals of any size.

    Inverts the distribution over the values that have a probability in double
    precision, which lie within a few standard deviations of the most likely one.
    """
    low, high, total = max(0, n - bad), min(good, n), good + bad
    if low == high:
        return low
    share = good / total
    mode = (n + 1) * (good + 1) // (total + 2)
    reach = 40 + int(12 * math.sqrt(n * share * (1 - share)))
    low, high = max(low, mode - reach), min(high, mode + reach)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - x) * (n - x)) - np.log((x + 1) * (bad - n + x + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(rows: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; the shards' totals are at most one apart."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(rows), shards), dtype=np.int64)
    for i, left in enumerate(rows):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            out[i, s] = draw_hypergeometric(rng, room[s], rest, left)
            left -= out[i, s]
            room[s] -= int(out[i, s])
    return out


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 23) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place there, gapless from 0.

    Every order of all rows is equally likely, whatever they hold: nulls, repeats and
    ties make no difference. With fewer rows than shards, some shards stay empty.
    """
    spark = docs.sparkSession
    shuffled = docs.withColumn("_random", F.rand(seed)).sortWithinPartitions("_random")
    local = stored(shuffled.drop("_random").withColumn("_at", F.monotonically_increasing_id()), "permuted")
    part = F.shiftright("_at", LOCAL_BITS)
    parts = sorted(map(tuple, local.groupBy(part).count().collect()))
    sent = communication_matrix([n for _, n in parts], shards, seed)
    bounds = spark.createDataFrame([(p, row) for (p, _), row in zip(parts, sent.cumsum(axis=1).tolist())], "_part long, _bounds array<long>")
    if sent.size <= BROADCAST_CELLS:
        bounds = F.broadcast(bounds)
    local_rank = F.col("_at") - F.shiftleft(F.col("_part"), LOCAL_BITS)
    blocks = max(1, math.ceil(sum(n for _, n in parts) / shards / BLOCK_ROWS))
    dealt = (
        local.withColumn("_part", part)
        .join(bounds, "_part")
        .withColumn("shard", F.size(F.filter("_bounds", lambda b: b <= local_rank)))
        .drop("_part", "_bounds")
        .withColumn("_random", F.xxhash64(F.lit(seed), "_at"))
        .withColumn("_block", F.pmod(F.shiftright("_random", 20), F.lit(blocks)))
    )
    sizes = dealt.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    in_block = Window.partitionBy("shard", "_block").orderBy("_random", "_at")
    return (
        dealt.withColumn("_row", F.row_number().over(in_block) - 1)
        .join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_row"))
        .drop("_block", "_start", "_row", "_random", "_at")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to eight shards with equal row counts, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
