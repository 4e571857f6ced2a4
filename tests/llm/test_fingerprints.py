"""Fingerprints against whole sets of shingles, and edited texts against plain slicing."""

import random
from hashlib import sha256

import numpy as np
import pytest

from rowsmith.llm.fingerprints import WORDS, as_text, compare_with_next, containment, document_fingerprints, fingerprint, fingerprints, likeness, merged

ODD = [(5, None, "en"), (3, "", "en"), (9, " \n", None), (-4, "one two", "de"), (40, "one two", "x"), (41, "É😀 abc", None), (10**15 + 1, "z " * 200_000, None), (10**15, "a b c d e f g", "q")]


def prose(rng, words):
    return " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(words))


def check(rows, got):
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    following = {a[0]: b[1] or "" for a, b in zip(order, order[1:] + order[:1])}
    texts = {r[0]: r[1] or "" for r in rows}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        text, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        edited = text[: len(text) - half] + following[r.doc_id][:half]
        own, changed = fingerprint(text), fingerprint(edited)
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (as_text(own), as_text(changed))
        assert (r.near_edited, r.near_next) == (likeness(own, changed), likeness(own, fingerprint(following[r.doc_id])))


@pytest.mark.parametrize("extra", [0, 1, 700])
def test_next_documents_across_blocks(spark, documents, extra):
    rng = random.Random(extra)
    rows = ODD + [(i, prose(rng, rng.randint(1, 30)), None) for i in rng.sample(range(100, 10**6), extra)]
    docs = documents(rows).repartition(7).selectExpr("*", "1 AS block", "true AS guest")
    check(rows, compare_with_next(docs).collect())


def test_single_and_missing_documents(documents):
    check([(1, "a b c d e f", None)], compare_with_next(documents([(1, "a b c d e f")])).collect())
    assert compare_with_next(documents([(1, "x")]).limit(0)).count() == 0
    repeated = compare_with_next(documents([(None, "a"), (None, None), (7, "x y"), (7, "x y"), (7, "b")])).collect()
    assert sorted(str(r.doc_id) for r in repeated) == ["7", "7", "7", "None", "None"]


def test_whole_table(spark, data_root):
    path = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    check(rows, document_fingerprints(spark, path).collect())
    assert dict(map(tuple, fingerprints(docs).collect())) == {i: as_text(fingerprint(t)) for i, t in rows}


def test_estimates_follow_whole_sets():
    rng, errors = random.Random(8), []
    for _ in range(200):
        long, short = prose(rng, 3000).split(), prose(rng, 300).split()
        shared = rng.randint(0, 300)
        at = rng.randint(0, 2500)
        one, two = " ".join(long), " ".join(long[at : at + shared] + short[shared:])
        sets = [{tuple(t[i : i + WORDS]) for i in range(len(t) - WORDS + 1)} for t in (one.split(), two.split())]
        a, b = fingerprint(one), fingerprint(two)
        errors.append((containment(b, a) - len(sets[0] & sets[1]) / len(sets[1]), likeness(a, b) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])))
    assert np.abs(np.mean(errors, axis=0)).max() < 0.02
    assert np.std(errors, axis=0)[0] < 0.1 and np.std(errors, axis=0)[1] < 0.02


def test_merged_fingerprints_are_those_of_both_texts():
    rng = random.Random(4)
    for size in (1, 3, 6, 40, 2000):
        one, two = prose(rng, size), prose(rng, 5)
        # Shingles across the border belong to neither text, so whole sets are compared.
        hashes = [fingerprint(t, scale=1) for t in (one, two)]
        whole = np.unique(np.concatenate(hashes))
        low = whole[whole < (1 << 32) // 8]
        assert merged(fingerprint(one), fingerprint(two)).tolist() == (low if len(low) else whole[:1]).tolist()
