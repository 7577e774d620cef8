"""Near-duplicate groups against a plain all-pairs comparison of word tuples."""

from __future__ import annotations

import random
import re

import pytest

from ludex.llm import near_dedup


def brute(rows, percent):
    sets = {}
    for i, t in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[a] < low[b] and sets[a] and sets[b] and \
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low[b], changed = low[a], True
    return {i: (len(sets[i]), low[i], low[i] == i) for i in sets}


def made_up_rows():
    """Random made-up texts: chains of edits, exact copies, short, blank and null texts."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeÉ") for _ in range(4))
    rows, base = [], [[word() for _ in range(120)] for _ in range(5)]
    for i in range(150):
        text = list(r.choice(base))
        for _ in range(r.choice([0, 1, 1, 2, 3, 6])):
            text[r.randrange(120)] = word()
        rows.append((1000 - i * 3, r.choice([" ", "\n", "\t "]).join(text)))
    return rows + [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (7, "É b c d e"), (8, "é b c d e")]


@pytest.mark.parametrize("block", [2_000, 7])
def test_equals_all_pairs(make_docs, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = made_up_rows()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_dedup.near_duplicate_groups(make_docs(rows)).collect()}
    assert got == brute(rows, 85)


def test_odd_rows(make_docs):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (9, "a b c"), (None, None)]
    kept = near_dedup.drop_near_duplicates(make_docs(rows))
    assert kept.columns == make_docs(rows).columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, ""), (0, "a b c"), (5, "a b c")]
    assert near_dedup.drop_near_duplicates(make_docs([])).count() == 0


def test_one_id_with_several_texts(make_docs):
    """Only texts that resemble another go, whatever ids they share."""
    rows = [(3, "a b c d e f"), (5, "a b c d e f"), (5, "quite another text"), (5, None), (9, "Quite another text")]
    kept = near_dedup.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == [(3, "a b c d e f"), (5, ""), (5, "quite another text")]
