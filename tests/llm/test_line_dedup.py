"""Common lines against a plain count in Python."""

import hashlib
from collections import Counter

import pytest

from rowsmith.llm.line_dedup import document_lines, drop_common_lines

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)


def expected(rows):
    held = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")} if k)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[key(x)] < 10]
        yield doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


ODD = [(i, f"own {i}\n  Menu \x0b\nÉtat\n\n{'MENU' if i % 2 else 'état'}") for i in range(12)]
ODD += [(100, None), (100, ""), (None, "menu"), (101, "menu"), (101, "menu"), (102, "x\n" * 20_000 + "Menu"), (103, " menu"), (104, "\r\nmenu\r\n")]


def test_odd_rows(spark, tables):
    got = [tuple(r) for r in document_lines(spark, tables(ODD)).collect()]
    assert sorted(got, key=str) == sorted(expected(ODD), key=str)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_whole_table(spark, data_root, name):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()]
    assert sorted(map(tuple, document_lines(spark, f"{data_root}/{name}").collect())) == sorted(expected(rows))


def test_one_document_may_keep_each_common_line(documents):
    copies = documents([(i, "first\nsecond") for i in range(12)] + [(50, "first\nown")])
    texts = Counter(r.text for r in drop_common_lines(copies, keep_one=True).collect())
    assert sum(n for t, n in texts.items() if "first" in t) == 1 and sum(n for t, n in texts.items() if "second" in t) == 1
    assert drop_common_lines(copies.limit(0)).count() == 0


def test_texts_with_very_many_common_lines(spark, tables):
    rows = [(i, "\n".join(f"shared {j}" if j % 3 else f"own {i} {j}" for j in range(100_000))) for i in range(10)]
    assert sorted(map(tuple, document_lines(spark, tables(rows)).collect())) == sorted(expected(rows))
