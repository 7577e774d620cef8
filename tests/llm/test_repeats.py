"""Repeated passages against a dictionary of every 50-word tuple."""

from __future__ import annotations

import hashlib
import random
import re

import pandas as pd
import pytest

from ludex.llm import repeats


def brute(rows):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def made_up_rows():
    """Random made-up texts that share passages of 45 to 300 words, one of them periodic."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcÉ") for _ in range(3))
    passages = [[word() for _ in range(n)] for n in (45, 50, 51, 80, 300)] + [["la"] * 700, ["do", "re"] * 60]
    rows = []
    for i in range(120):
        text = []
        for _ in range(r.randrange(4)):
            text += [word() for _ in range(r.randrange(60))] + r.choice(passages)
        rows.append((i * 7 % 500, r.choice([" ", "\n", " \t"]).join(text)))
    return rows + [(900, None), (901, ""), (902, " \x0b"), (903, "short text")]


@pytest.mark.parametrize("crowd", [50_000, 3])
def test_equals_every_window(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = made_up_rows()
    summary, cut = repeats.repeated_passages(make_docs(rows))
    got = sorted(tuple(r) for r in summary.collect())
    assert got == brute(rows)
    assert {r["doc_id"] for r in cut.collect()} == {r[0] for r in got if r[2]}


def test_odd_rows(make_docs):
    text = " ".join(f"w{k}" for k in range(60))
    summary, _ = repeats.repeated_passages(make_docs([(None, text), (2, text), (2, text), (2, "x"), (7, text)]))
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in summary.collect()) == [
        (0, 60, 0), (2, 1, 0), (2, 60, 0), (2, 60, 0), (7, 60, 60)]
    assert repeats.repeated_passages(make_docs([]))[0].count() == 0


def test_packs_few_texts_at_a_time():
    """Packed strings of a large batch of made-up texts come in frames of bounded size, with none missing."""
    text = " ".join(f"word{k}" for k in range(2000))
    runs = [{"minimiser": k, "crowded": False, "start": 20 * k, "length": 20} for k in range(95)]
    batch = pd.DataFrame({"doc_id": range(1000), "version": 0, "text": text, "runs": [runs] * 1000})
    sizes = [(len(part), part["packed"].map(len).sum()) for part in repeats._pack(iter([batch]))]
    assert sum(rows for rows, _ in sizes) == 95_000
    assert max(size for _, size in sizes) < 5 * repeats.PACKED_AT_ONCE
