"""Joins that stay safe when one side is small or one key is hot."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

MiB = 1024 * 1024
DEFAULT_BROADCAST_BYTES = 64 * MiB
_ROW_BYTES = 16  # what a row takes beside its values


def table_bytes(df: DataFrame) -> int:
    """About how many bytes the values of ``df`` take in memory.

    One aggregate, so every task sends a single row on. Callers pass tables that are
    cheap to read: a written one, or a plain selection from one.
    """
    size = F.lit(_ROW_BYTES)
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            size += F.coalesce(F.octet_length(column), F.lit(0)) + 8
        elif kind.startswith(("array", "map", "struct")):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)) + 8
        else:
            size += 8
    return df.agg(F.sum(size.cast("bigint"))).first()[0] or 0


def is_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes``."""
    return table_bytes(df) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it takes at most ``max_bytes``.

    Beyond the bound the table is returned unmarked and the planner picks a
    shuffle join instead.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys of ``df`` that carry at least ``min_share`` of its rows.

    At most ``1 / min_share`` keys can qualify, so only that many candidate rows
    reach the driver; the row total is gathered in the same pass by an
    observation. Counting is a partial aggregate, so a hot key costs one row per
    task before the shuffle.
    """
    limit = math.floor(1 / min_share)
    total = Observation("rows")
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.observe(total, F.sum("_n").alias("total")).orderBy(F.desc("_n")).limit(limit).collect()
    rows = total.get.get("total") or 0
    return [r[key] for r in top if rows and r["_n"] >= min_share * rows]


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: list[str] | None = None,
    buckets: int = 32,
    min_share: float = 0.01,
    hot: list | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join ``big`` and ``small`` on ``key`` so that no hot key of ``big`` lands in one task.

    Supported ``how``: inner, left (all of ``big``), right (all of ``small``).
    A right join is an inner join plus the ``small`` rows whose key never occurs
    in ``big``, found with an anti join against ``big``'s pre-aggregated
    distinct keys.

    When ``small`` passes the broadcast size check, ``big`` is streamed through a
    broadcast hash join: it is never shuffled, so its hot keys cost nothing
    extra. Otherwise hot keys (at least ``min_share`` of ``big``'s rows; found by
    one counting pass unless given as ``hot``) are salted: their ``big`` rows get
    a deterministic bucket (a hash of ``salt_by``) in ``[0, buckets)`` and their
    ``small`` rows are copied once per bucket, so the extra work is bounded by
    ``buckets`` times the few hot keys' ``small`` rows.
    """
    if how not in ("inner", "left", "left_outer", "right", "right_outer"):
        raise ValueError(f"unsupported join type: {how}")
    keeps_small = how in ("right", "right_outer")
    if is_small(small, broadcast_bytes):
        matched = big.join(F.broadcast(small), key, "inner" if keeps_small else how)
    else:
        matched = _salted_join(big, small, key, "inner" if keeps_small else how, salt_by, buckets, min_share, hot)
    if not keeps_small:
        return matched
    big_keys = big.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = small.join(big_keys, key, "left_anti")
    for c in big.columns:
        if c != key:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(big.schema[c].dataType))
    return matched.unionByName(unmatched.select(*matched.columns))


def _salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    salt_by: list[str] | None,
    buckets: int,
    min_share: float,
    hot: list | None,
) -> DataFrame:
    """Inner or left shuffle join with the hot keys of ``big`` spread over salt buckets."""
    if hot is None:
        hot = hot_keys(big, key, min_share)
    if not hot:
        return big.join(small, key, how)
    salt_cols = [F.col(c) for c in (salt_by or [c for c in big.columns if c != key])]
    is_hot = F.col(key).isin(hot)
    big_salted = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*salt_cols), F.lit(buckets))).otherwise(0))
    small_salted = small.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    )
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
