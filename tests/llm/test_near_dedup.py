"""Near duplicates against all pairs of shingle sets."""

import random

import numpy as np
import pytest

from rowsmith.llm import near_dedup
from rowsmith.llm.components import connected_components
from rowsmith.llm.near_dedup import document_groups, near_duplicates, shingles

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, n):
    words = [w for w in (text or "").translate(UPPER).replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n=4):
    sets = [shingle_set(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group)]


def edited(words, rng, share):
    return " ".join(rng.choice("abcdefgh") * 9 + str(rng.random()) if rng.random() < share else w for w in words)


def family(size, seed, first_id=1000):
    """Many different edits of one text: some pairs are alike, others are not."""
    rng = random.Random(seed)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(160)]
    return [(first_id + i, edited(base, rng, rng.choice([0.005, 0.02, 0.04, 0.06]))) for i in range(size)]


ODD = [(1, None), (2, ""), (3, " \t"), (4, "one two"), (5, "ONE  two"), (6, "one two three"), (7, "É a b c d"), (8, "é a b c d"), (9, "a b c d"), (9, "a b c d"),
       (9, "quite another text here"), (None, "a b c d"), (10, "x " * 20_000), (11, "x " * 30_000), (12, "x y " * 9_000)]


def test_odd_rows(spark, tables):
    got = [tuple(r)[:3] for r in document_groups(spark, tables(ODD)).collect()]
    assert sorted(got, key=str) == sorted(expected(ODD), key=str)


def test_large_families_lose_no_link(spark, tables):
    rows = family(500, 1) + family(60, 2, 5000) + [(i, "the same text in many copies") for i in range(300)]
    got = [tuple(r)[:3] for r in document_groups(spark, tables(rows)).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_cells_are_compared_as_arrow_tables(documents, monkeypatch):
    plans = []

    def seen(links):
        plans.append(links._jdf.queryExecution().toString())
        return connected_components(links)

    monkeypatch.setattr(near_dedup, "connected_components", seen)
    near_duplicates(documents(family(30, 4)))
    assert "FlatMapGroupsInArrow" in plans[-1] and "FlatMapGroupsInPandas" not in plans[-1]


@pytest.mark.parametrize("text,distinct", [("a b c d", 1), ("a b a b a b", 2), ("x " * 9_000, 1), ("x y " * 5_000, 2), ("a", 1), (" ", 0), (None, 0)])
def test_shingles_are_sorted_and_distinct(text, distinct):
    found = shingles(text, 4)
    assert len(found) == distinct and found.dtype == np.uint64 and (np.diff(found.astype(object)) > 0).all()


def test_whole_table(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    found = document_groups(spark, path).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(expected(rows))
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table(documents):
    assert near_duplicates(documents([(1, "x")]).limit(0)).count() == 0


@pytest.mark.parametrize("links,groups", [([], 0), ([(1, 1)], 0), ([(i, i + 1) for i in range(300)], 1), ([(0, i) for i in range(1, 200)] + [(500, 501)], 2)])
def test_components(spark, links, groups):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.component for r in found}) == groups
    of = {r.node: r.component for r in found}
    assert all(of[a] == of[b] for a, b in links if a != b)
