"""Benchmark leaks against a plain edit-distance search."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from ludex.llm import decontaminate as dc


def fewest_edits(passage: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def made_up():
    """Random made-up passages, and texts with whole, edited, halved and no copies of them."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdeñ") for _ in range(r.randrange(2, 8)))
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate((12, 20, 45, 60))]
    rows = []
    for i in range(60):
        text = " ".join(word() for _ in range(r.randrange(40)))
        if i % 4:
            part = list(r.choice(items)[1])
            for _ in range(r.choice([0, 1, 4, 9, 30])):
                k = r.randrange(len(part))
                part[k : k + 1] = r.choice([[], ["x"], [part[k], "y"]])
            text += " \n" + "".join(part[: len(part) // (2 if i % 8 == 7 else 1)]).upper().replace("Ñ", "ñ") + "\t" + word()
        rows.append((i, text))
    return rows, items


def test_equals_plain_search(spark, make_docs, monkeypatch):
    rows, items = made_up()
    want = set()
    for i, t in rows:
        for k, p in items:
            raw = dc.plain(p)
            budget = min(int(len(raw) * 0.1), (len(raw) - dc.Q) // dc.Q)
            edits = fewest_edits(raw, dc.plain(t))
            if len(raw) >= dc.SHORTEST and edits <= budget:
                want.add((i, k, edits))
    bench = spark.createDataFrame(items + [(90, None), (91, ""), (92, "too short"), (1, items[1][1])], "item_id long, text string")
    for size in (16 << 20, 300):
        monkeypatch.setattr(dc, "BLOCK_BYTES", size)
        got = {(r["doc_id"], r["item_id"], r["edits"]) for r in dc.benchmark_leaks(make_docs(rows), bench).collect()}
        assert got == want
    assert len({e for _, _, e in want}) > 3
    # Every q-gram counts as common, and few are counted at a time.
    monkeypatch.setattr(dc, "COMMON", 0)
    monkeypatch.setattr(dc, "MOST_SHARED", 200)
    index, got = dc.PassageIndex([(k, dc.plain(p)) for k, p in items], 0.1), {}
    for i, t in rows:
        for k, edits, _ in index.matches(dc.plain(t)):
            got[i, k] = min(edits, got.get((i, k), edits))
    assert {(*pair, edits) for pair, edits in got.items()} == want


def test_odd_rows(spark, make_docs):
    passage = "these are the made up words of one benchmark passage"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = [(None, passage), (2, None), (3, ""), (4, passage), (4, passage), (5, "clean"), (5, "clean")]
    kept = dc.drop_leaks(make_docs(rows), bench)
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 3, 5, 5]
    assert dc.drop_leaks(make_docs([]), bench).count() == 0
    assert dc.benchmark_leaks(make_docs(rows), bench.limit(0)).count() == 0


def test_alignment_stays_in_its_band():
    text, passage = (np.frombuffer(x, dtype=np.uint8) for x in (b"xxabcdefgh", b"abcdefgh"))
    assert dc.aligned_edits(passage, text, 0, 4) == (0, 10)
    assert dc.aligned_edits(passage, text, 5, 2)[0] > 4


def test_common_phrase_takes_little_memory():
    """Made-up questions that all hold one phrase, and a text that repeats it; some questions occur with edits."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefghijklmnop") for _ in range(r.randrange(3, 9)))
    some = lambda n: " ".join(word() for _ in range(n))
    items = [(k, f"{some(8)} which of the following {some(8)}".encode()) for k in range(3_000)]
    text = " ".join(f"{some(6)} which of the following {some(6)}" for _ in range(500)).encode()
    planted = [items[k][1] if k % 2 else items[k][1].replace(b"which", b"wich") for k in range(40, 60)]
    text += b" " + b" ".join(planted)
    index = dc.PassageIndex(items, 0.1)
    tracemalloc.start()
    found = {(item, edits) for item, edits, _ in index.matches(text)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(k, 1 - k % 2) for k in range(40, 60)}
    assert peak < 100e6


def test_periodic_passage_in_periodic_text(monkeypatch):
    monkeypatch.setattr(dc, "MOST_SHARED", 10_000)
    index = dc.PassageIndex([(7, b"ab" * 50)], 0.1)
    assert min(index.matches(b"xy " * 40 + b"ab" * 2_000 + b"xy " * 40))[:2] == (7, 0)
