"""Carried values, positions, baskets and distances against plain Python, with ties, nulls and a dominant key."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from rowsmith.operators.ranks import with_smaller_count
from rowsmith.operators.timeline import with_nearest
from rowsmith.plans.cells import record_history
from rowsmith.plans.incidents import near_counts
from rowsmith.plans.shoppers import pairs_in_baskets

START = datetime(2024, 1, 1)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_values_across_periods(spark, later):
    rng = random.Random(later)
    rows = [(rng.choice(["hot", "hot", "hot", "b", None]), START + timedelta(hours=rng.randint(0, 9000)), i, rng.choice([None, None, i]), rng.choice([None, f"v{i}"])) for i in range(1500)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int, n int, s string")
    got = {r.id: (r.near_n, r.near_s) for r in with_nearest(df, "k", ["ts", "id"], ["n", "s"], "near_", later=later).collect()}
    want, last = {}, {}
    for k, _, i, *values in sorted(rows, key=lambda r: (r[1], r[2]), reverse=later):
        want[i] = last.get(k, (None, None))
        last[k] = tuple(b if v is None else v for v, b in zip(values, want[i]))
    assert got == want


def test_a_record_with_many_versions(spark):
    rng = random.Random(2)
    cells, state, want = [], {}, []
    for i in range(3000):
        at = START + timedelta(hours=5 * i)
        written = {q: rng.choice("xyz") for q in ("city", "state", "amount") if rng.random() < 0.5}
        cells += [("1", "cf", q, bytearray(v, "utf8"), at) for q, v in written.items()] + [("1", "cf", "other", bytearray(b"o"), at)]
        if written.items() - state.items():
            state |= written
            want.append((at, state.get("amount"), state.get("state"), state.get("city")))
    rng.shuffle(cells)
    found = record_history(spark.createDataFrame(cells, "rowkey string, family string, qualifier string, value binary, version timestamp"))
    got = sorted(found.select("valid_from", "amount", "state", "city", "valid_to").collect())
    assert [tuple(r)[:4] for r in got] == want
    assert [r.valid_to for r in got] == [w[0] for w in want[1:]] + [None]


def test_smaller_counts_with_ties_and_nulls(spark):
    rng = random.Random(5)
    values = [rng.choice([None, 7, 7, rng.randint(-500, 500)]) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int").repartition(5)
    known = [v for v in values if v is not None]
    below = {v: sum(w < v for w in known) for v in set(known)}
    got = {r.id: r.smaller for r in with_smaller_count(df, "v", "smaller").collect()}
    assert got == {i: below[v] for i, v in enumerate(values) if v is not None}


@pytest.mark.parametrize("block", [1, 4, 128])
def test_pairs_with_a_customer_who_bought_everything(spark, block):
    rng, names = random.Random(6), [f"p{i:02}" for i in range(40)] + ["É", "z"]
    own = [("all", sorted(names)), ("one", ["z"])] + [(str(i), sorted(rng.sample(names, rng.randint(1, 6)))) for i in range(60)]
    got = pairs_in_baskets(spark.createDataFrame(own, "custid string, products array<string>"), block).collect()
    want = Counter(pair for _, products in own for pair in combinations(products, 2))
    assert {(r.product_a, r.product_b): r.n_both for r in got} == want and len(got) == len(want)


def test_near_counts_at_the_date_line_and_the_pole(spark):
    rng = random.Random(7)
    places = [(180.0, 10.0), (-180.0, 10.0), (-179.999, 10.0), (0.0, 90.0), (90.0, 90.0), (45.0, 89.9995), (0.0, 0.0), (0.0, 0.0)]
    places += [(float(rng.randint(0, 40)) / 4096, float(rng.randint(0, 40)) / 4096) for _ in range(300)]

    def apart(a, b):
        (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
        one, two = ((math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)) for x, y in ((x1, y1), (x2, y2)))
        return 2 * 6_371_000 * math.asin(min(1, math.dist(one, two) / 2))

    single = [tuple(r) for r in spark.createDataFrame(places, "x float, y float").collect()]
    want = {p: (single.count(p), sum(apart(p, q) <= 200 for q in single)) for p in set(single)}
    got = near_counts(spark.createDataFrame(places, "x float, y float")).collect()
    assert {(r.x, r.y): (r.n_here, r.n_near) for r in got} == want
