"""The toxicity network: gradients by differences, windows by hand, and accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np

from ludex.llm import toxicity as tox


def made_up_rows(n, seed):
    """Random made-up texts; the toxic ones hold a rude word or a new form of a rude stem."""
    r = random.Random(seed)
    part = lambda: r.choice(["an", "the", "ou", "ri", "sté", "lo", "me"])
    rows = []
    for i in range(n):
        words = ["".join(part() for _ in range(r.randrange(1, 5))) for _ in range(r.choice([5, 40, 300]))]
        toxic = i % 4 == 0
        for _ in range(r.randrange(1, 4) if toxic else 0):
            words[r.randrange(len(words))] = r.choice(["Blockhead,", "grubbu" + part() + part()])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_gradients():
    r, net = np.random.default_rng(0), tox.Network(3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    inputs = np.vstack([r.standard_normal((40, tox.INPUTS)), np.zeros((1, tox.INPUTS))])
    place = r.integers(0, 41, (5, tox.WINDOW))
    place[:, 0] = 1
    labels = np.array([0, 1, 1, 0, 1.0])

    def loss():
        x = net.forward(inputs, place)
        return np.mean(np.logaddexp(0, x) - labels * x)

    grads = net.gradients(inputs, place, labels)
    for name, value in net.p.items():
        k = tuple(s // 2 for s in value.shape)
        value[k] += 1e-5
        high = loss()
        value[k] -= 2e-5
        assert np.isclose((high - loss()) / 2e-5, grads[name][k], atol=1e-7), name
        value[k] += 1e-5


def test_windows_cover_every_word():
    for n in (1, 31, 32, 33, 48, 49, 200):
        (_, words), = tox.runs([" ".join("x" * n)])
        doc, place = words.windows()
        assert set(place.ravel()) - {n} == set(range(n))
        assert len(doc) == 1 or (place[-1] < n).sum() > tox.STRIDE


def test_held_out_accuracy(spark, make_docs):
    rows = made_up_rows(1200, 1)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(1, None), (None, 1)], "doc_id long, toxic int")
    docs = make_docs([(i, t) for i, t, _ in rows] + [(5000, None), (5001, ""), (5002, " \n"), (None, "the"), (5003, "x" * 100_000)])
    got = {r["doc_id"]: r["score"] for r in tox.toxicity_scores(docs, labels).collect()}
    assert len(got) == 1205 and all(0 <= s <= 1 for s in got.values())
    assert all(got[i] < 0.3 for i in (5000, 5001, 5002))
    right = [(got[i] >= 0.3) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert np.mean(right) > 0.97


def test_odd_rows(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert tox.toxicity_scores(make_docs([(1, "a")]), labels).collect()[0]["score"] == 0.5
    assert tox.drop_toxic(make_docs([]), labels).count() == 0


def test_drops_what_counts_as_toxic(spark, make_docs, monkeypatch):
    scores = spark.createDataFrame([(1, 0.1), (2, 0.29), (3, 0.3), (4, 0.45), (5, 0.9)], "doc_id long, score double")
    monkeypatch.setattr(tox, "toxicity_scores", lambda docs, labels: scores)
    kept = tox.drop_toxic(make_docs([(i, "a") for i in range(1, 6)]), None)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
