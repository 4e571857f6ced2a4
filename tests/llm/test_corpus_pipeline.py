"""The stages in a row, on a small table made up for the test."""

from collections import Counter
from zlib import crc32

import corpus_pipeline
from rowsmith.llm.stored import stored


def test_each_stage_takes_effect(spark, tables):
    body = [" ".join(f"{w}{i}" for w in "alpha beta gamma delta epsilon zeta eta theta".split()) for i in range(40)]
    rows = [(i, f"{t} {t}x\nShared menu line", "en", f"s{i % 3}") for i, t in enumerate(body)]
    rows += [(100 + i, rows[0][1], None, "s0") for i in range(20)] + [(200, None, None, "s1"), (201, "123", "en", None)]
    path = tables(rows)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, path), "stage")
        after[name] = docs.collect()
        if name != "packing":
            assert docs.columns == list(corpus_pipeline.COLUMNS)
    assert {r.doc_id for r in after["language ID"]} == {r[0] for r in rows} - {200, 201}
    assert sum("menu" in r.text for r in after["line dedup"]) == 1 and len(after["line dedup"]) == 60
    assert all(r.n_chars == len(r.text) for r in after["line dedup"])
    first_copy = [r for r in after["near dedup"] if body[0] in r.text]
    assert len(first_copy) == 1 and {r.doc_id for r in after["near dedup"]} >= set(range(1, 40))
    assert max(Counter(r.doc_id for r in after["source mixing"]).values()) <= 3
    assert sum(r.start == 0 for r in after["packing"]) == len(after["source mixing"])
    assert corpus_pipeline.run(spark, path).count() == len(after["packing"])


def test_documents_without_any_label_are_kept(spark, documents):
    docs = documents([(1, "Some words"), (2, "other words"), (3, "12 !?"), (4, None), (None, "more words")])
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, "und"), (2, "und"), (None, "und")}


def test_found_languages_decide_the_mix(spark, documents):
    """The smaller language has few labels, and wrong ones where no model learns from them; all texts are made up for the test."""
    latin = [(i, f"alpha{i} beta gamma delta " * 5, "en", f"s{i % 2}") for i in range(240)]
    greek = [(1000 + i, f"άλφα{i} βήτα γάμμα δέλτα " * 5, "en" if crc32(str(1000 + i).encode()) % 4 == 2 else None if i % 3 else "el", f"s{i % 2}") for i in range(80)]
    docs = stored(corpus_pipeline.keep_languages(spark, documents(latin + greek), ""), "languages")
    assert all(r.lang == ("el" if r.doc_id >= 1000 else "en") for r in docs.collect())
    words = Counter()
    for r in corpus_pipeline.mix(spark, docs, "").collect():
        words[r.source, r.doc_id >= 1000] += len(r.text.split())
    total = 320 * 20
    assert all(abs(words[s, is_greek] - total * share / 2) <= 20 for s, share in (("s0", 1 / 3), ("s1", 2 / 3)) for is_greek in (False, True))


def test_mix_of_documents_without_words(spark, documents):
    docs = documents([(1, "", "en", "a"), (2, " \n", "de", None)])
    assert corpus_pipeline.mix(spark, docs, "").count() == 0
