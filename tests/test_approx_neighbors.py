"""Approximate neighbours against the exact search, and distances of listed pairs against a plain computation."""

from __future__ import annotations

import numpy as np
import pytest

from ludex.operators import blocked, neighbors, sketches


def test_finds_nearly_all_of_the_nearest(spark):
    """Users with a few ratings among many games, some games far more popular than others."""
    r = np.random.default_rng(3)
    users, games = np.repeat(np.arange(3000), 10), (1500 * r.random(30_000) ** 2).astype(int)
    rows = {(int(u), int(g)): float(v) for u, g, v in zip(users, games, r.integers(1, 11, 30_000))}
    ratings = spark.createDataFrame([(u, g, v) for (u, g), v in rows.items()], "user_id long, item_id long, rating double").coalesce(4)
    members = ratings.select("user_id").distinct()
    exact, found = (
        {(a["user_id"], a["neighbor_id"]): a["distance"] for a in df.collect()}
        for df in (neighbors.cosine_neighbors(ratings, members).where("distance < 1"), sketches.approx_cosine_neighbors(ratings, members)))
    assert len(found) == 3000 * 20
    assert len(exact.keys() & found.keys()) >= 0.95 * len(exact)
    assert all(found[pair] == pytest.approx(exact[pair], abs=2e-9) for pair in exact.keys() & found.keys())


def test_distances_of_listed_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocked, "PAIR_ROWS", 20)
    monkeypatch.setattr(blocked, "PRODUCTS", 50)
    r = np.random.default_rng(1)
    t, c = (np.where(r.random((n, 30)) < 0.2, r.integers(1, 9, (n, 30)), 0).astype(float) for n in (70, 90))
    t[5], c[6] = 0, 0

    def stored(matrix):
        return spark.createDataFrame(
            [(i, np.flatnonzero(row).tolist(), row[row > 0].tolist(), float(np.linalg.norm(row))) for i, row in enumerate(matrix)],
            "id long, keys array<long>, vals array<double>, norm double")

    pairs = [(int(a), int(b)) for a, b in zip(r.integers(0, 65, 400), r.integers(0, 90, 400))] + [(5, 1), (1, 6), (500, 1), (1, 500)]
    got = blocked.pair_distances(spark.createDataFrame(pairs, "user_id long, neighbor_id long"), stored(t), stored(c)).collect()
    norm = np.linalg.norm(t, axis=1)[:, None] * np.linalg.norm(c, axis=1)
    want = np.where(norm > 0, 1 - (t @ c.T) / np.where(norm > 0, norm, 1), 1)
    assert sorted((a["user_id"], a["neighbor_id"]) for a in got) == sorted(pairs[:-2])
    assert all(a["distance"] == pytest.approx(want[a["user_id"], a["neighbor_id"]], abs=1e-9) for a in got)
