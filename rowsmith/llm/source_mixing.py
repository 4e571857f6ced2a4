"""Mix overlapping sources to target weights by a min-cost flow over membership patterns.

Documents that belong to the same set of sources are interchangeable for the
flow, so they are summed into one *pattern*. The flow routes the patterns' words
to the sources' quotas; using a pattern a second or third time costs more than
using another one first. What the flow asks of each pattern then becomes whole
documents: every document ``n`` times, and a seeded choice of documents once more.

Only sums reach Spark's driver: a row per pattern, a histogram per pattern, and
the few dozen documents nearest to each pattern's cut.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rowsmith.llm.text import word_count
from rowsmith.sources.tables import read_table
from rowsmith.workspace import checkpoint_root

MAX_COPIES = 3
CELLS = 4096  # histogram cells per pattern and pass
EDGE_DOCS = 48  # documents on each side of a cut among which the last ones are chosen
KEY_BITS = 62


def source_order(sources: Sequence[str | None]) -> list[str | None]:
    """Sources by code point, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def share_targets(sizes: Mapping, weights: Mapping, total: float, max_copies: int = MAX_COPIES) -> dict:
    """Each source's share of ``total`` by weight, at most ``max_copies`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    targets, left, open_ = {}, float(total), dict(weights)
    while open_:
        whole = sum(open_.values())
        share = {s: left * w / whole for s, w in open_.items()}
        full = [s for s in open_ if share[s] > max_copies * sizes[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
            del open_[s]
    return targets


def route(capacity: Mapping[Hashable, int], members: Mapping[Hashable, Sequence], quotas: Mapping, max_copies: int = MAX_COPIES) -> dict:
    """Min-cost flow from patterns to source quotas: words by (pattern, source).

    The n-th use of a pattern's words costs n, wherever they go. So the cheapest
    flow fills the quotas as far as single use allows, then twofold use, and so on;
    each augmenting path may hand a source from one pattern to another.
    """
    flow: dict = {}
    used = dict.fromkeys(capacity, 0)
    need = {s: int(round(q)) for s, q in quotas.items()}
    givers: dict = {s: set() for s in quotas}
    for level in range(1, max_copies + 1):
        while True:
            starts = [p for p in capacity if used[p] < level * capacity[p]]
            came: dict = {("p", p): None for p in starts}
            queue, end = deque(came), None
            while queue and end is None:
                kind, node = here = queue.popleft()
                if kind == "p":
                    for s in members[node]:
                        if ("s", s) not in came:
                            came["s", s] = here
                            queue.append(("s", s))
                elif need[node] > 0:
                    end = here
                else:
                    for p in givers[node]:
                        if ("p", p) not in came:
                            came["p", p] = here
                            queue.append(("p", p))
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()  # pattern, source, pattern, source, ...
            start = path[0][1]
            room = min(need[end[1]], level * capacity[start] - used[start], *(flow[p[1], s[1]] for s, p in zip(path[1::2], path[2::2])))
            for p, s in zip(path[::2], path[1::2]):
                flow[p[1], s[1]] = flow.get((p[1], s[1]), 0) + room
                givers[s[1]].add(p[1])
            for s, p in zip(path[1::2], path[2::2]):
                flow[p[1], s[1]] -= room
                if not flow[p[1], s[1]]:
                    givers[s[1]].discard(p[1])
            used[start] += room
            need[end[1]] -= room
    return {k: v for k, v in flow.items() if v}


def closest_subset(sizes: Sequence[int], goal: int) -> list[int]:
    """Positions whose sizes sum as near to ``goal`` as possible, by a bitset of reachable sums."""
    top = goal + max(sizes, default=0)
    keep = (1 << (top + 1)) - 1
    reach = [1]
    for size in sizes:
        reach.append((reach[-1] | reach[-1] << size) & keep)
    below = (reach[-1] & ((1 << (goal + 1)) - 1)).bit_length() - 1
    above = reach[-1] >> goal
    over = goal + (above & -above).bit_length() - 1 if above else None
    left = over if over is not None and over - goal < goal - below else below
    chosen = []
    for i in range(len(sizes) - 1, -1, -1):
        if not reach[i] >> left & 1:
            chosen.append(i)
            left -= sizes[i]
    return chosen[::-1]


@dataclass
class Cut:
    """How many of a pattern's words are still to be chosen, and between which keys."""

    rest: int
    low: int = 0
    high: int = 1 << KEY_BITS
    before: int = 0
    chosen: list[int] = field(default_factory=list)


def pattern_key(sources: Column) -> Column:
    """The set of sources as text; order and repeats do not matter, null is a source of its own."""
    return F.to_json(F.sort_array(F.array_distinct(sources)))


def _narrow(docs: DataFrame, cuts: dict[str, Cut]) -> None:
    """Bring every cut down to a key range with few documents, by histograms of ever narrower cells."""
    spark = docs.sparkSession
    wide = set(cuts)
    while wide:
        edges = spark.createDataFrame([(p, cuts[p].low, max(1, -(-(cuts[p].high - cuts[p].low) // CELLS)), cuts[p].high) for p in wide], "pattern string, low long, width long, high long")
        cells = (
            docs.join(F.broadcast(edges), "pattern")
            .filter("key >= low AND key < high")
            .groupBy("pattern", F.expr("(key - low) div width").alias("cell"), "width")
            .agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
            .collect()
        )
        by: dict[str, list] = {p: [] for p in wide}
        for c in sorted(cells, key=lambda c: c["cell"]):
            by[c["pattern"]].append(c)
        for p, found in by.items():
            cut, at = cuts[p], cuts[p].before
            for i, c in enumerate(found):
                if at + c["size"] > cut.rest or i == len(found) - 1:
                    break
                at += c["size"]
            first = last = i
            if found[i]["docs"] <= CELLS or found[i]["width"] == 1:  # narrow enough: add the nearest documents on both sides
                wide.discard(p)
                while first > 0 and sum(c["docs"] for c in found[first:i]) < EDGE_DOCS:
                    first -= 1
                    at -= found[first]["size"]
                while last < len(found) - 1 and sum(c["docs"] for c in found[i + 1 : last + 1]) < EDGE_DOCS:
                    last += 1
            low, width = cut.low, found[i]["width"]
            cut.before, cut.low, cut.high = at, low + found[first]["cell"] * width, min(cut.high, low + (found[last]["cell"] + 1) * width)


def _choose(docs: DataFrame, cuts: dict[str, Cut]) -> None:
    """Pick the last documents around each cut so that the chosen words come nearest to what is asked."""
    spark = docs.sparkSession
    edges = spark.createDataFrame([(p, c.low, c.high) for p, c in cuts.items()], "pattern string, low long, high long")
    near = docs.join(F.broadcast(edges), "pattern").filter("key >= low AND key < high").groupBy("pattern", "key").agg(F.sum("size").alias("size")).collect()
    for p, cut in cuts.items():
        rows = sorted((r["key"], r["size"]) for r in near if r["pattern"] == p)
        at, i = cut.before, 0
        while i < len(rows) and at + rows[i][1] <= cut.rest:
            at += rows[i][1]
            i += 1
        first = max(0, i - EDGE_DOCS)
        at -= sum(size for _, size in rows[first:i])
        edge = rows[first : i + EDGE_DOCS]
        cut.chosen = [edge[j][0] for j in closest_subset([size for _, size in edge], cut.rest - at)]
        cut.low = edge[0][0] if edge else cut.low


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: Callable[[list], Mapping],
    size: Column,
    identity: Sequence[str] = ("doc_id", "text"),
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> tuple[DataFrame, dict, dict]:
    """How often each document goes into the mix.

    ``sources`` is the array of sources a document belongs to, ``size`` its length
    in words, and ``weights`` maps the ordered list of sources to their weights.
    Returns ``docs`` with ``copies`` (0 to ``max_copies``), and the sources' sizes and targets.

    Choices depend on ``seed`` and the ``identity`` columns only, so reruns agree;
    rows that agree in all of them are chosen together. A document without words
    adds nothing to its sources. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 64 - KEY_BITS)
    planned = docs.select(sources.alias("sources"), pattern_key(sources).alias("pattern"), size.alias("size"), key.alias("key")).checkpoint()
    patterns = planned.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    capacity = {r["pattern"]: r["size"] for r in patterns}
    members = {r["pattern"]: source_order(set(r["sources"])) for r in patterns}
    sizes: dict = {}
    for p, own in members.items():
        for s in own:
            sizes[s] = sizes.get(s, 0) + capacity[p]
    targets = share_targets(sizes, weights(source_order(sizes)), sum(capacity.values()), max_copies)
    used = dict.fromkeys(capacity, 0)
    for (p, _), words in route(capacity, members, targets, max_copies).items():
        used[p] += words
    whole = {p: used[p] // capacity[p] if capacity[p] else 0 for p in capacity}
    cuts = {p: Cut(used[p] - whole[p] * capacity[p]) for p in capacity if capacity[p] and used[p] % capacity[p]}
    some = planned.filter("size > 0")
    _narrow(some, cuts)
    if cuts:
        _choose(some, cuts)
    plan = spark.createDataFrame([(p, whole[p], cuts[p].low if p in cuts else 0, cuts[p].chosen if p in cuts else []) for p in capacity], "_pattern string, _whole int, _below long, _chosen array<long>")
    # A row per pattern with at most 2 * EDGE_DOCS keys, built from what is already in the driver's memory.
    mixed = docs.withColumns({"_pattern": pattern_key(sources), "_key": key}).join(F.broadcast(plan), "_pattern")
    once_more = (F.col("_key") < F.col("_below")) | F.array_contains("_chosen", F.col("_key"))
    return mixed.withColumn("copies", F.col("_whole") + once_more.cast("int")).drop("_pattern", "_key", "_whole", "_below", "_chosen"), sizes, targets


def cycling_weights(sources: list) -> dict:
    """Weights 1, 2, 3, 1, 2, 3, ... in the order of ``sources``."""
    return {s: 1 + i % 3 for i, s in enumerate(sources)}


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each one, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed, sizes, targets = mix_sources(docs, F.array("source"), cycling_weights, word_count(F.col("text")))
    quotas = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "_source string, source_size long, target double")
    size = word_count(F.col("text"))
    return (
        mixed.select("doc_id", "source", "copies", size.alias("size"))
        .join(F.broadcast(quotas), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
    )
