"""Token alignment against plain loops over token bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ludex.llm import alignment


@pytest.fixture(scope="module")
def files():
    return alignment.tokenizer_file("byte_bpe_50k.json"), alignment.tokenizer_file("piece_bpe_32k.model")


def brute(rows):
    """Links and groups by comparing the byte ranges of every two tokens of a text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = alignment.printable_bytes()
    documents, holds = [], defaultdict(set)
    for k, (doc_id, text) in enumerate(rows):
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)] if text else []
        if not text or b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
            documents.append((doc_id, 0, 0, 0, Counter(), ""))
            continue
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(x) for _, x in tokens]).tolist()
            spans.append(list(zip([i for i, _ in tokens], [0, *ends[:-1]], ends)))
        links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e)
        groups, start = [], 0
        for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, _, e in side if start < e <= cut) for side in spans))
            start = cut
        documents.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        for pair in links:
            holds[pair].add(k)
    top = defaultdict(int)
    for (i, _), where in holds.items():
        top[i] = max(top[i], len(where))
    return sorted(
        (d, n, m, g, sum(links.values()), sum(c for p, c in links.items() if len(holds[p]) == top[p[0]]),
         sum(c * len(holds[p]) for p, c in links.items()), sha) for d, n, m, g, links, sha in documents), {p: len(w) for p, w in holds.items()}


@pytest.mark.parametrize("most_links", [6_000_000, 40])
def test_equals_plain_loops(make_docs, files, monkeypatch, most_links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", most_links)
    texts = ["the cat sat on the mat", "the the the the the the the", "Łódź, naïve café 日本語 \U0001f600\U0001f600", "a  b\t\tc\n\nd", " leading",
             "<|endoftext|> and <s>", "a▁b", "x", "", None, "0123456789 " * 9, "it's they'll", "\u0000 odd \x7f", "The Cat"]
    rows = [(i, t) for i, t in enumerate(texts * 3)]
    documents, pairs = alignment.align_tokenizers(make_docs(rows).coalesce(1), *files)
    want, holds = brute(rows)
    assert sorted(tuple(r) for r in documents.collect()) == want
    assert {(r["a"], r["b"]): r["n_docs"] for r in pairs.collect()} == holds


def test_odd_rows(make_docs, files):
    documents, pairs = alignment.align_tokenizers(make_docs([(None, "one"), (4, "one"), (4, "one")]), *files)
    assert sorted((r["doc_id"] or 0, r["n_a"], r["count_sum"]) for r in documents.collect()) == [(0, 1, 3), (4, 1, 3), (4, 1, 3)]
    assert pairs.count() == 1
    documents, pairs = alignment.align_tokenizers(make_docs([]), *files)
    assert documents.count() == pairs.count() == 0
