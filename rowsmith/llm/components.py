"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, functions as F

from rowsmith.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); ``component`` is one of its nodes.

    In each round every node moves to the first of itself and its neighbours in a
    random order, and the links move along, until none is left. A constant share of
    the nodes goes in each round, so long chains need few. Nodes with very many links
    cost no more: their links are reduced before the shuffle, and the joins meet a
    written table, so a skewed key can be split.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    order = random.Random(5)
    found = None
    while not edges.isEmpty():
        turn = F.lit(order.getrandbits(62))
        ends = edges.union(edges.select("b", "a"))
        first = F.least(F.min(F.col("b").bitwiseXOR(turn)), F.col("a").bitwiseXOR(turn))
        moves = stored(ends.groupBy("a").agg(first.alias("to")).select(F.col("a").alias("node"), F.col("to").bitwiseXOR(turn).alias("to")), "moves")
        moved = edges.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b").filter("to_a <> to_b")
        edges = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        if found is None:
            found = moves.toDF("node", "component")
        else:
            found = found.join(moves.toDF("component", "to"), "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found if found is not None else edges.toDF("node", "component")
