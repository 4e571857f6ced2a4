"""Language identification by its accuracy on texts that no model has seen."""

from rowsmith.llm.language_id import document_languages, identify_languages, windows


def test_held_out_accuracy(spark, data_root):
    path = f"{data_root}/sf0.01"
    given = {r.doc_id: r.lang for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, path).collect() if r.held_out and given[r.doc_id]]
    assert len(held) > 200 and all(0 <= r.score <= 1 for r in held)
    assert sum(r.lang_pred == given[r.doc_id] for r in held) >= 0.98 * len(held)


def test_odd_rows(documents):
    # Two invented languages.
    learn = documents([(i, ("baba bibi " if i % 2 else "xoxo xyxy ") * (1 + i % 30), "b" if i % 2 else "x") for i in range(100)] + [(200, None, "b"), (201, "12", "x")])
    asked = documents([(1, None), (2, ""), (3, "12 !?"), (None, "baba"), (5, "XOXO XYXY"), (5, "XOXO XYXY"), (6, "bibi " * 30_000), (7, "\U0001f600")])
    got = {(r.doc_id, r.text and r.text[:4]): r.lang_pred for r in identify_languages(asked, learn).collect()}
    assert got == {(1, None): "und", (2, ""): "und", (3, "12 !"): "und", (None, "baba"): "b", (5, "XOXO"): "x", (6, "bibi"): "b", (7, "\U0001f600"): "und"}
    assert {r.lang_pred for r in identify_languages(asked, learn.limit(0)).collect()} == {"und"}
    assert identify_languages(asked.limit(0), learn).count() == 0


def test_windows_cover_every_byte():
    texts = ["", "é" * 300, "x" * 256, "y" * 257]
    cut, owner, size = windows(texts)
    for i, t in enumerate(texts):
        assert b"".join(row.tobytes()[:n] for row, n in zip(cut[owner == i], size[owner == i])) == t.encode()
