"""Neighbour ratings of unseen games, in small blocks, against a direct count."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ludex.operators import neighbors


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(5)
    # Repeated rows, null ratings, and user 60, whom neighbours list but who rated nothing.
    rated = [(r.randrange(60), min(int(r.expovariate(0.1)), 80), r.choice([None, 3.0, 7.5, 10.0])) for _ in range(1500)]
    listed = [(u, v, k) for u in range(0, 62, 2) for k, v in enumerate(r.sample(range(61), 12), 1)]
    return (rated, listed, spark.createDataFrame(rated, "user_id long, item_id long, rating double"),
            spark.createDataFrame(listed, "user_id long, neighbor_id long, rank long"))


def direct(rated, listed):
    seen, own = {(u, g) for u, g, _ in rated}, defaultdict(list)
    for u, g, x in rated:
        own[u].append((g, x))
    return [(u, v, g, x) for u, v, k in listed if k > 1 for g, x in own[v] if (u, g) not in seen]


def mean(found):
    given = [x for x in found if x is not None]
    return round(sum(given) / len(given), 9) if given else None


def test_each_unseen_rating_comes_once_for_each_neighbour(tables):
    rated, listed, ratings, nb = tables
    found = neighbors.unseen_candidates(nb, ratings)
    assert sorted(map(tuple, found.collect()), key=lambda r: (*r[:3], r[3] or 0)) == sorted(direct(rated, listed), key=lambda r: (*r[:3], r[3] or 0))


def test_support_is_counted_without_joining_rows_by_user_and_game(spark, tables):
    rated, listed, ratings, nb = tables
    found = neighbors.candidate_stats(nb, ratings, min_support=3)
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
    by = defaultdict(list)
    for u, _, g, x in direct(rated, listed):
        by[u, g].append(x)
    got = {(x["user_id"], x["item_id"]): (x["support"], x["mean"] and round(x["mean"], 9)) for x in found.collect()}
    assert got == {k: (len(v), mean(v)) for k, v in by.items() if len(v) >= 3}


def test_games_that_share_a_title_are_counted_together(spark, tables):
    rated, listed, ratings, nb = tables
    games = spark.createDataFrame([(g, g, f"title {g % 7}") for g in range(70)], "item_id long, position long, name string")
    by = defaultdict(list)
    for u, _, g, x in direct(rated, listed):
        if g < 70:
            by[u, f"title {g % 7}"].append(x)
    found = neighbors.candidate_stats_by_name(nb, ratings, games, min_support=5).collect()
    got = {(x["user_id"], x["name"]): (x["support"], x["mean"] and round(x["mean"], 9)) for x in found}
    assert got == {k: (len(v), mean(v)) for k, v in by.items() if len(v) >= 5}
