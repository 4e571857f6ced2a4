"""Exact shard sizes and a uniform shuffle."""

import zlib

import numpy as np

from rowsmith.llm.sharding import communication_matrix, document_shards, draw_hypergeometric, shuffle_into_shards


def test_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    ours = np.bincount([draw_hypergeometric(rng, 7, 13, 8) for _ in range(20_000)], minlength=8)
    theirs = np.bincount(rng.hypergeometric(7, 13, 8, 20_000), minlength=8)
    assert np.abs(ours - theirs).max() < 500
    huge = draw_hypergeometric(rng, 4 * 10**12, 6 * 10**12, 10**6)
    assert abs(huge - 400_000) < 5_000
    assert draw_hypergeometric(rng, 0, 5, 3) == 0 and draw_hypergeometric(rng, 5, 0, 3) == 3


def test_matrix_has_exact_margins():
    rows = [5, 0, 1000, 17]
    sent = communication_matrix(rows, 8, 1)
    assert sent.sum(axis=1).tolist() == rows and np.ptp(sent.sum(axis=0)) <= 1 and (sent >= 0).all()


def test_every_row_may_go_anywhere(spark):
    df = spark.range(0, 400, 1, 4)
    where = np.zeros((400, 4))
    for seed in range(12):
        for r in shuffle_into_shards(df, 4, seed).collect():
            where[r.id, r.shard] += 1
    assert (where.reshape(4, 100, 4).sum(axis=1) > 200).all()  # each quarter of the input reaches each shard alike


def test_odd_rows(spark, tables):
    rows = [(1, "a"), (1, "a"), (None, None), (None, ""), (5, "é" * 20_000)] + [(6, "same")] * 14
    got = document_shards(spark, tables(rows)).collect()
    text = sorted((r.size, r.text_crc32) for r in got)
    assert text == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    for s in range(8):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(19 // 8 + (s < 19 % 8)))
    empty = spark.createDataFrame([], "shard_ string, count long")
    assert shuffle_into_shards(empty, 3).count() == 0


def test_the_plan_runs_no_python(spark, data_root):
    plan = document_shards(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
