"""Licence names and texts against a direct search."""

import random
import re

from pyspark.sql import functions as F

from rowsmith.llm.license_scan import TEMPLATES, WORD, document_licenses, scan_licenses, words_of

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def expected(doc_id, text):
    words = re.findall(WORD, (text or "").translate(UPPER))
    places = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    starts = [i for i, _ in places]
    return doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def labels(text):
    """Labels of all templates whose mandatory phrase stands in the text, by a direct search."""
    words = " " + " ".join(re.findall(WORD, (text or "").translate(UPPER))) + " "
    return ",".join(sorted({t.label for t in TEMPLATES if f" {t.phrase or t.words} " in words}))


ODD = [
    (1, "MIT License, the\nApache\tLICENSE; é license mit"),
    (2, None),
    (3, ""),
    (4, "gnu General Public License. " * 2_000),
    (5, "MIT License"),
    (5, "MIT License"),
    (None, "Mit-license x"),
    (6, "mit élicense"),
]


def test_odd_rows(spark, tables):
    got = [tuple(r)[:6] for r in document_licenses(spark, tables(ODD)).collect()]
    assert sorted(got, key=str) == sorted((expected(*r) for r in ODD), key=str)


def test_words_are_split_and_not_extracted(documents):
    texts = [t for _, t in ODD] + [" -- ", ".a", "a.", "\n\x00A1 b2É_ç\x7f𝄞x ", "\u212a K"]
    found = documents([(i, t) for i, t in enumerate(texts)]).select("doc_id", words_of(F.col("text")).alias("words"))
    assert {r.doc_id: r.words for r in found.collect()} == {i: re.findall(WORD, (t or "").translate(UPPER)) for i, t in enumerate(texts)}
    assert "regexp_extract_all" not in found._jdf.queryExecution().toString()


def test_whole_table(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    found = document_licenses(spark, path)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=str) == sorted((expected(*r) for r in rows), key=str)
    assert {r.doc_id: r.labels for r in found.collect()} == {i: labels(text) for i, text in rows}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_texts_without_a_name_are_recognised(spark, tables):
    path = tables(
        [
            (1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
            (2, "... Permission is hereby granted, free of charge, to everybody"),
            (3, "Redistribution and use in source and binary forms, with or without modification, are permitted"),
            (4, "permission is granted; hereby, free charge of"),
            (5, "Licensed under CC BY-NC 4.0."),
            (6, "see cc to nc, page 4"),
            (7, "charge. Permission to use, copy, modify: CC by NC CC by SA"),
        ]
    )
    got = {r.doc_id: (r.labels, r.score) for r in document_licenses(spark, path).collect()}
    assert got[1][0] == "mit" and got[1][1] > 0.999
    assert got[2][0] == "mit" and 0 < got[2][1] < 0.9
    assert [got[i][0] for i in (3, 4, 5)] == ["bsd", "", "cc-by-nc"] and got[4][1] == 0
    assert got[6] == ("", 0) and got[7][0] == "cc-by-nc,cc-by-sa,isc"


def test_random_texts_against_a_direct_search(documents):
    rng = random.Random(4)
    parts = [t.words for t in TEMPLATES] + [t.phrase for t in TEMPLATES if t.phrase] + ["license", "the", "public", "by", "mit"]
    rows = []
    for i in range(300):
        words = " ".join(rng.choices(parts, k=rng.randint(0, 6))).split()
        rows.append((i, " ".join(w for w in words if rng.random() < 0.97)))
    found = {r.doc_id: r for r in scan_licenses(documents(rows)).collect()}
    for i, text in rows:
        words = text.split()
        expected = set()
        for n, t in enumerate(TEMPLATES):
            phrase = (t.phrase or t.words).split()
            expected |= {(n, at - t.mandatory.start) for at in range(len(words)) if words[at : at + len(phrase)] == phrase}
        assert sorted((p.template, p.start) for p in found[i].places) == sorted(expected), text
        assert all(0 < p.score <= 1 for p in found[i].places)


def test_clashing_columns_and_an_empty_table(documents):
    docs = documents([(1, "MIT License"), (2, None)]).selectExpr("*", "'x' AS places", "'y' AS n_words")
    found = scan_licenses(docs)
    assert sorted(found.columns) == sorted(set(found.columns))
    assert {r.doc_id: (r.n_words, len(r.places)) for r in found.collect()} == {1: (2, 1), 2: (0, 0)}
    assert scan_licenses(docs.limit(0)).count() == 0
