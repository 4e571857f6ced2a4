"""Vector operators against a full matrix of products."""

import math

import numpy as np
import pytest

from rowsmith.llm.embedding_dedup import embedding_groups, split_large_leaves
from rowsmith.llm.vector_search import add_slices, embedding_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture
def vectors(spark, scratch):
    def write(rows):
        spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
        return scratch

    return write


def is_usable(v):
    return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v)


def near_groups(rows):
    at = [i for i, (_, v) in enumerate(rows) if is_usable(v) and any(v)]
    own = np.array([rows[i][1] for i in at], np.float32).astype(float)
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    near = own @ own.T >= 0.95
    label = np.arange(len(at))
    for _ in at:
        label = np.where(near, label, len(at)).min(axis=1)
    out = {i: (rows[i][0], 0, rows[i][0]) for i in range(len(rows))}
    for k, i in enumerate(at):
        out[i] = (rows[i][0], int(near[k].sum()) - 1, min(rows[at[j]][0] for j in np.flatnonzero(label == label[k])))
    return sorted(out.values())


def clustered(n, seed=1, dim=64):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 20, dim))
    noise = rng.normal(size=(n, dim)) * rng.choice([0.05, 0.15, 0.25, 1.0], n)[:, None]
    return [(i, v.astype(np.float32).tolist()) for i, v in enumerate(centres[rng.integers(0, len(centres), n)] + noise)]


ODD = [(9000, None), (9001, []), (9002, [0.0] * 64), (9003, [None] * 64), (9004, [math.nan] * 64), (9005, [math.inf] + [0.0] * 63), (9006, [1.0] * 64), (9007, [1.0] * 64), (9006, [1.0] * 64), (9008, [2.0] * 64)]


def test_groups_and_link_counts(spark, vectors):
    rows = clustered(1500) + ODD
    got = embedding_groups(spark, vectors(rows)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == near_groups(rows)


def test_one_group_larger_than_a_block(spark, vectors):
    rng = np.random.default_rng(4)
    rows = [(i, (np.eye(64)[0] + rng.normal(size=64) * 0.03).tolist()) for i in range(1100)]
    got = embedding_groups(spark, vectors(rows)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == near_groups(rows)


def best(rows, k=20):
    rows = [(i, np.floor(64 * np.array(v, np.float32).astype(float))) for i, v in rows if is_usable(v)]
    for q, v in rows:
        if q % 20 == 0:
            found = sorted((-int(v @ w), i) for i, w in rows if i != q)[:k]
            yield from ((q, rank + 1, i, -s) for rank, (s, i) in enumerate(found))


def test_search_is_exact(spark, vectors):
    rows = clustered(700, 2) + [(9001, None), (9020, [math.nan] * 64)] + [(9100 + i, [0.5] * 64) for i in range(60)] + [(9200, [0.0] * 64)]
    got = embedding_neighbours(spark, vectors(rows))
    assert sorted(map(tuple, got.collect())) == sorted(best(rows))


def test_each_length_is_compared_with_its_own(spark, vectors):
    long, short = clustered(300, 2), [(1000 + i, v) for i, v in clustered(100, 3, 16)] + [(2000, [1.0] * 16), (2001, [1.0] * 16)]
    path = vectors(long + short)
    assert sorted(map(tuple, embedding_neighbours(spark, path).collect())) == sorted([*best(long), *best(short)])
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in embedding_groups(spark, path).collect()) == sorted(near_groups(long) + near_groups(short))


def test_few_and_no_rows(spark, vectors):
    rows = [(0, [0.5, -0.5]), (1, [0.25, 3.0]), (2, [0.25, 3.0])]
    path = vectors(rows)
    assert sorted(map(tuple, embedding_neighbours(spark, path).collect())) == sorted(best(rows))


def test_empty_tables(spark, vectors):
    path = vectors([])
    assert embedding_neighbours(spark, path).count() == 0 and embedding_groups(spark, path).count() == 0


def test_adders_sum_bitmaps():
    rng = np.random.default_rng(5)
    columns = {w: [rng.integers(0, 2**63, 2, dtype=np.uint64) for _ in range(rng.integers(1, 9))] for w in (0, 1, 3)}

    def bits(bitmap):
        return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(int)

    want = sum(bits(b) << w for w, own in columns.items() for b in own)
    got = sum(bits(s) << w for w, s in enumerate(add_slices({w: list(own) for w, own in columns.items()})) if len(s))
    assert (got == want).all()


def test_large_leaves_are_split_and_keep_close_pairs(spark):
    rng = np.random.default_rng(6)
    half = rng.normal(size=(3000, 64))
    own = np.concatenate([half, half + rng.normal(size=half.shape) * 0.15, np.eye(64)[np.zeros(500, int)] + rng.normal(size=(500, 64)) * 0.001])
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(own)], "node long, embedding array<double>")
    found = split_large_leaves(nodes.selectExpr("0L AS leaf", "node"), nodes, leaf_rows=400, sample_rows=1500).toPandas()
    assert set(found["node"]) == set(range(6500))
    leaves = found.groupby("node")["leaf"].agg(set)
    sizes = found.groupby("leaf").size()
    close = set(leaves[6000:].explode())  # the 500 nearly equal vectors can't be parted
    assert sizes.drop(list(close)).max() <= 400
    assert np.mean([bool(leaves[i] & leaves[i + 3000]) for i in range(3000)]) > 0.85
