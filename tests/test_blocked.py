"""Blocked nearest neighbours against a direct computation over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ludex.operators import blocked

SCHEMA = "id long, key long, value double"


def all_pairs(targets, cands, games, k):
    """The k nearest candidates of every target, straight from the definition."""
    wide = lambda rows: np.array([[row.get(g, 0.0) for g in range(games)] for row in rows.values()])
    t, c, ids = wide(targets), wide(cands), np.array(list(cands))
    norms = np.outer(np.linalg.norm(t, axis=1), np.linalg.norm(c, axis=1))
    distance = np.round(np.where(norms > 0, 1 - t @ c.T / np.where(norms > 0, norms, 1), 1.0), 9)
    found = {}
    for i, target in enumerate(targets):
        order = np.lexsort((ids, ids != target, distance[i]))[:k]
        found[target] = [(int(ids[j]), float(distance[i, j])) for j in order]
    return found


@pytest.fixture(scope="module")
def users():
    r = random.Random(4)
    rated = {u: {min(int(r.expovariate(0.08)), 119): float(r.randint(1, 10)) for _ in range(r.choice([1, 4, 12]))} for u in range(700)}
    # Copies, opposite ratings, zeros, and users without any rating.
    return rated | {u: dict(rated[5]) for u in range(700, 740)} | {740: {3: -2.0, 1: -5.0}, 741: {2: 0.0}}, [800, 801, -3]


def test_small_blocks_find_what_all_pairs_give(spark, monkeypatch, users):
    rated, silent = users
    monkeypatch.setattr(blocked, "TASK_BYTES", 8_000)
    rows = spark.createDataFrame([(u, g, v) for u, row in rated.items() for g, v in row.items()], SCHEMA)
    rows = blocked.sparse_rows(rows, "id", "key", "value")
    others = spark.createDataFrame([(u, [], [], 0.0) for u in silent], rows.schema)
    near = blocked.nearest_neighbors(rows, rows.unionByName(others), 20, block_size=40)
    # Neither side is copied to the blocks of the other.
    assert "Generate" not in near._jdf.queryExecution().optimizedPlan().toString()
    got = {}
    for x in near.orderBy("user_id", "rank").collect():
        got.setdefault(x["user_id"], []).append((x["neighbor_id"], x["distance"]))
    assert got == all_pairs(rated, rated | {u: {} for u in silent}, 120, 20)


def test_fewer_candidates_than_asked_for(spark):
    rows = blocked.sparse_rows(spark.createDataFrame([(1, 1, 2.0), (2, 1, 1.0), (3, 2, 1.0)], SCHEMA), "id", "key", "value")
    got = blocked.nearest_neighbors(rows, rows, 20).orderBy("user_id", "rank").collect()
    assert [(x["user_id"], x["neighbor_id"], x["distance"]) for x in got] == [
        (1, 1, 0.0), (1, 2, 0.0), (1, 3, 1.0), (2, 2, 0.0), (2, 1, 0.0), (2, 3, 1.0), (3, 3, 0.0), (3, 1, 1.0), (3, 2, 1.0)]
