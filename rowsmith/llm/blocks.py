"""Compare all members of a group with each other, in tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rowsmith.llm.stored import stored

BLOCK_ROWS = 400


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal each group of ``members`` (group, node, ...) to pairs of blocks (_one, _two).

    Every two members meet in one pair of blocks at least; ``_block`` is a member's own.
    A group with few members is one block.
    """
    blocks = stored(members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_blocks")).filter("_blocks > 1"), "blocks")
    own = members.join(blocks, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1))).withColumn("_block", F.pmod(F.xxhash64("node"), "_blocks").cast("int"))
    met = own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return met.withColumns({"_one": F.least("_block", "_other"), "_two": F.greatest("_block", "_other")}).drop("_blocks", "_other")


def spanning_links(node: np.ndarray, near: np.ndarray) -> pd.DataFrame:
    """Links (a, b) that connect what the symmetric matrix ``near`` connects, one for each node at most.

    The diagonal of ``near`` must be set.
    """
    at = np.flatnonzero(near.sum(axis=1) > 1)
    near, label = near[np.ix_(at, at)], np.arange(len(at))
    while len(at):
        least = np.where(near, label, len(at)).min(axis=1)
        if (least == label).all():
            break
        label = least
    return pd.DataFrame({"a": node[at], "b": node[at][label]})[label != np.arange(len(at))]
