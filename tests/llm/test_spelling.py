"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ludex.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 5 and n >= 3}
    form, out = {}, []
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("part", [2048, 3])
def test_equals_every_pair(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    r = random.Random(3)
    made_up = ["".join(r.choice("abtzéÉ") for _ in range(r.randrange(3, 8))) for _ in range(700)] + ["a" * 90, "a" * 91, "b" + "a" * 90]
    words = [w for w in made_up for _ in range(r.choice([1, 2, 3, 4, 9, 30]))]
    got = spelling.spelling_groups(spark.createDataFrame([(w,) for w in words + [None, ""]], "word string"))
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == brute(words)


def test_words_of_texts(make_docs):
    rows = make_docs([(1, "Ab-ÉTÉ x1y Łódź"), (2, None), (3, ""), (None, "KKelvin")])
    assert [tuple(r) for r in spelling.words_of(rows).collect()] == [
        (1, "ab"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (1, "ód"), (None, "k"), (None, "elvin")]


def test_empty_table(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string")).count() == 0
