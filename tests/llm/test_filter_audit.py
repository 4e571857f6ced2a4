"""Filter orders against applying the filters one after the other."""

import random
from collections import defaultdict
from itertools import permutations

from rowsmith.llm.filter_audit import document_filter_orders, lattice

LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        out.append({
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and i < doc_id for i, t, _ in rows),
        })
    return out


def expected(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    found, removed_by = {}, defaultdict(int)
    fails = failures(rows)
    for part in {lang or "" for *_, lang in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, x in enumerate(order, 1):
                gone = [d for d, f in left if f[x]]
                before, left = len(left), [(d, f) for d, f in left if not f[x]]
                removed_by[part, x] += len(gone)
                every = sum(f[x] for _, f in own)
                unique = sum(f[x] and sum(f.values()) == 1 for _, f in own)
                assert before == len(left) + len(gone)
                found[part, "".join(order), step] = (len(left), len(gone), every - len(gone), unique, len(good & set(gone)), len(toxic & set(gone)))
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def check(spark, folder, rows, labels):
    got = document_filter_orders(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(rows, labels)
    assert len(got) == len({tuple(r)[:3] for r in got})


def test_odd_rows(spark, tables, scratch):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "x " * 300, " ".join(map(str, range(250))), "É " * 10, "SHOUT " * 250, "a|b " + " ".join(map(str, range(400))), "long " * 200_000, "tab\tone two"]
    rows = [(i, rng.choice(texts), rng.choice([None, "", "en", "de"])) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 3)]
    tables([(i, t, lang, None) for i, t, lang in rows])
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
    check(spark, scratch, rows, labels)


def test_whole_table(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    check(spark, path, rows, [tuple(r) for r in spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality", "toxic").collect()])


def test_empty_tables(spark, tables, scratch):
    tables([])
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    assert document_filter_orders(spark, scratch).count() == 0


def test_path_counts():
    edges = lattice(5)
    assert len(edges) == 80
    assert [sum(o for _, b, o in edges if b == 1 << i) for i in range(5)] == [120] * 5
    assert {o for d, _, o in edges if d == 0} == {24}
