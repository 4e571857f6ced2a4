"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors at the median of their projections on random directions.
Vectors near a split go to both sides, so a close pair is rarely parted, and hardly
ever by every tree. Vectors of each length have their own trees, fitted on a bounded
sample of all lengths; all vectors go through them. Leaves that still hold many vectors
are split by trees of their own, so they don't grow with the table. Vectors are compared
within their leaves. Links found there unite components, and within these every vector's
links are counted.

Equal vectors are one node. A leaf or a component with many nodes is compared in pairs
of blocks, each a task of its own, and no pairs are ever written out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from rowsmith.llm.blocks import in_blocks, spanning_links
from rowsmith.llm.components import connected_components
from rowsmith.llm.stored import stored
from rowsmith.llm.vectors import by_length, is_finite, matrix
from rowsmith.sources.tables import read_table

TREES = 4
SAMPLE_ROWS = 20_000
LEAF_SAMPLES = 128  # a leaf has about this share of the sample
LEAF_ROWS = 1000  # leaves with more vectors are split further
SPILL = 0.03  # distance from a split within which a unit vector goes to both sides


@dataclass
class Split:
    """An inner node of a tree; its sides are splits or leaf numbers."""

    direction: np.ndarray
    at: float
    below: Split | int
    above: Split | int


def grow(sample: np.ndarray, rng: np.random.Generator, leaf_samples: int = LEAF_SAMPLES) -> Split | int:
    """A tree over unit vectors. A group that splits can't part with less to compare stays one leaf."""
    leaves = 0

    def node(own: np.ndarray) -> Split | int:
        nonlocal leaves
        if len(own) > leaf_samples:
            direction = rng.normal(size=own.shape[1])
            direction /= np.linalg.norm(direction)
            along = own @ direction
            at = float(np.median(along))
            below, above = own[along < at + SPILL], own[along >= at - SPILL]
            if len(below) ** 2 + len(above) ** 2 < len(own) ** 2:  # fewer pairs to compare
                return Split(direction, at, node(below), node(above))
        leaves += 1
        return leaves - 1

    return node(sample)


def leaves_of(tree: Split | int, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions of the vectors that reach it)."""
    waiting = [(tree, np.arange(len(vectors)))]
    while waiting:
        node, own = waiting.pop()
        if isinstance(node, int):
            yield node, own
        elif len(own):
            along = vectors[own] @ node.direction
            waiting += [(node.below, own[along < node.at + SPILL]), (node.above, own[along >= node.at - SPILL])]


def unit(vectors) -> np.ndarray:
    rows = matrix(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def split_large_leaves(placed: DataFrame, nodes: DataFrame, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``placed`` (leaf, node) with every leaf of more than ``leaf_rows`` vectors split by a tree of its own.

    A tree is fitted on about ``sample_rows`` vectors of its leaf, and the leaf's vectors go
    through it in parts of about that size. This repeats until no large leaf can be
    split; vectors too close to each other for that stay together.
    """

    def fit(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        leaf, rows = key
        wanted = max(min(LEAF_SAMPLES, leaf_rows // 2), leaf_rows * len(members) // (2 * rows))
        tree = grow(unit(members["embedding"]), np.random.default_rng(abs(leaf)), wanted)
        return pd.DataFrame({"leaf": [leaf], "rows": [rows], "tree": [pickle.dumps(tree)]})[: 0 if isinstance(tree, int) else 1]

    def part(key: tuple, members: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"leaf": key[0], "side": side, "node": members["node"].to_numpy()[at]}) for tree in trees["tree"] if len(members) for side, at in leaves_of(pickle.loads(tree), unit(members["embedding"]))]
        return pd.concat(found) if found else pd.DataFrame({"leaf": [], "side": [], "node": []}, dtype="int64")

    settled = None
    while True:
        large = stored(placed.groupBy("leaf").agg(F.count("*").alias("rows")).filter(F.col("rows") > leaf_rows), "large-leaves")
        if large.isEmpty():
            break
        members = placed.join(large, "leaf").withColumn("part", F.pmod(F.xxhash64("node", "leaf"), F.ceil(F.col("rows") / sample_rows)))
        trees = stored(members.filter("part = 0").join(nodes.select("node", "embedding"), "node").groupBy("leaf", "rows").applyInPandas(fit, "leaf long, rows long, tree binary"), "leaf-trees")
        rest = placed.join(trees.select("leaf"), "leaf", "left_anti").select("leaf", "node")
        settled = rest if settled is None else settled.union(rest)
        if trees.isEmpty():
            return settled
        own = members.join(trees.select("leaf"), "leaf").join(nodes.select("node", "embedding"), "node").groupBy("leaf", "part")
        dealt = trees.select("leaf", "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("rows") / sample_rows) - 1)).alias("part")).groupBy("leaf", "part")
        placed = stored(own.cogroup(dealt).applyInPandas(part, "leaf long, side long, node long").select(F.xxhash64("leaf", "side").alias("leaf"), "node"), "leaves")
    return placed if settled is None else settled.union(placed)


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between the rows of ``vectors`` (vec_id, embedding) whose cosine is ``cosine`` or more.

    Returns a row per input row: vec_id, n_links (other rows linked directly), component
    (null for a vector that can't be compared) and component_id, the least vec_id that
    links reach. Vectors link with those of their own length. Those that are null, zero or
    that hold null or non-finite components link with nothing. Equal rows link with each other.
    """
    spark = vectors.sparkSession
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")).withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    nodes = stored(rows.filter("node IS NOT NULL").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "nodes")

    sample = pd.DataFrame({"embedding": [r["embedding"] for r in nodes.select("node", "embedding").orderBy("node").limit(SAMPLE_ROWS).collect()]})
    rng = np.random.default_rng(3)
    forest = spark.sparkContext.broadcast({length: [grow(unit(own["embedding"]), rng) for _ in range(TREES)] for length, own in by_length(sample)})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in by_length(batch):
                own = unit(rows["embedding"])
                for t, tree in enumerate(forest.value.get(length, [0])):  # a length too rare for the sample is one leaf
                    for leaf, at in leaves_of(tree, own):
                        yield pd.DataFrame({"leaf": (length << 32) + (t << 28) + leaf, "node": rows["node"].to_numpy()[at]})

    def unite(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        own = unit(members["embedding"])
        return spanning_links(members["node"].to_numpy(), own @ own.T >= cosine)

    def count(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        own, block, copies = unit(members["embedding"]), members["_block"].to_numpy(), members["copies"].to_numpy()
        near = own @ own.T >= cosine
        np.fill_diagonal(near, False)
        if key[1] != key[2]:
            near &= block[:, None] != block
        return pd.DataFrame({"node": members["node"], "links": near @ copies})

    placed = split_large_leaves(stored(nodes.select("node", "embedding").mapInPandas(place, "leaf long, node long"), "leaves"), nodes)
    links = in_blocks(placed, "leaf").join(nodes.select("node", "embedding"), "node").groupBy("leaf", "_one", "_two").applyInPandas(unite, "a long, b long")
    groups = stored(connected_components(links), "groups")
    linked = in_blocks(groups, "component").join(nodes.select("node", "embedding", "copies"), "node")
    counts = linked.groupBy("component", "_one", "_two").applyInPandas(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))

    named = nodes.select("node", "copies", "vec_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = stored(named.drop("vec_id").join(least, "component").join(counts, "node", "left").select("node", "component", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vector-groups")
    alone = rows.filter("node IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component"), F.col("vec_id").alias("component_id"))
    return rows.filter("node IS NOT NULL").select("vec_id", "node").join(found, "node").select("vec_id", "n_links", "component", "component_id").union(alone)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their number of near duplicates and their group; the least vec_id is kept."""
    found = embedding_duplicates(read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").cast("long"), "embedding"))
    return found.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
