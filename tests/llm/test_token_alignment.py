"""Token alignment against following both tokenisations byte by byte."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rowsmith.llm import token_alignment
from rowsmith.llm.token_alignment import BYTE_LEVEL, PIECES, document_alignment, overlaps, shared_groups

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a", "▁ x", "<|endoftext|> and </s>", "É 😀 naïve", "a\0b\r\n\tc", "word " * 40_000, "x" * 50_000, " " * 30_000, "日本語のテキスト", "word word", "word word", "'s don't  stop"]


def expected(rows):
    one = Tokenizer.from_file(os.path.join(FOLDER, BYTE_LEVEL))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(FOLDER, PIECES))
    letters = token_alignment.byte_level_tokens(one.to_str())
    pieces = token_alignment.piece_tokens(two)
    links, out = {}, []
    for at, (doc_id, text) in enumerate(rows):
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(letters[i] for i in a) != whole or b"".join(pieces[i] for i in b) != whole:
            a, b = [], []
        ends = [dict(), dict()]
        for own, ids, known in ((ends[0], a, letters), (ends[1], b, pieces)):
            n = 0
            for k, i in enumerate(ids):
                n += len(known[i])
                own[n] = k
        groups, i, j, links[at] = [], 0, 0, []
        for n in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0][n] + 1, ends[1][n] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links[at].append((a[k - 1], b[m - 1]))
            i, j = k, m
        text = ";".join(groups)
        out.append([doc_id, len(a), len(b), len(groups), len(links[at]), sha256(text.encode()).hexdigest() if text else ""])
    counts = Counter(p for own in links.values() for p in own)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return sorted((*r[:5], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), r[5]) for r, own in zip(out, links.values()))


def test_odd_texts(spark, tables):
    rows = list(enumerate(ODD))
    assert sorted(map(tuple, document_alignment(spark, tables(rows)).collect())) == expected(rows)


def test_whole_table(spark, data_root):
    path = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    assert sorted(map(tuple, document_alignment(spark, path).collect())) == expected(rows)


def test_repeated_rows_and_empty_table(spark, tables):
    repeated = document_alignment(spark, tables([(1, "a b"), (1, "a b"), (None, "a b")])).collect()
    assert len(repeated) == 3 and {tuple(r)[1:] for r in repeated} == {tuple(repeated[0])[1:]}


def test_empty_table(spark, tables):
    assert document_alignment(spark, tables([])).count() == 0


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_products_against_dense_matrices(monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    rng = np.random.default_rng(block)
    for _ in range(30):
        size = int(rng.integers(1, 60))
        a, b = (np.unique(np.append(rng.integers(1, size + 1, rng.integers(0, size + 1)), size)) for _ in range(2))
        at = np.arange(size)
        one, two = (np.searchsorted(e, at, "right")[None] == np.arange(len(e))[:, None] for e in (a, b))
        borders = np.intersect1d(a, b)
        grouped = np.searchsorted(borders, a)[:, None] == np.searchsorted(borders, b)[None]
        for links, dense in ((overlaps(a, b), one.astype(int) @ two.T.astype(int)), (shared_groups(a, b), grouped.astype(int))):
            found = np.zeros_like(dense)
            for i, j, n in links:
                found[i, j] += n
            assert (found == dense).all()
