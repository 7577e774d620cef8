"""Sets of related games against a plain search, and links that form long chains."""

from __future__ import annotations

import os
import random

import pytest

from ludex.operators.game_sets import game_sets, smallest_reachable
from ludex.sources.tables import read_table

GAMES = "position long, item_id long, name string, expansions string, integrations string"


def plain_sets(rows):
    """Set id and size by direct search; ``rows`` are catalog rows with the lowest position per id."""
    by_name, near = {}, {r["item_id"]: set() for r in rows}
    for r in rows:
        if r["name"]:
            by_name.setdefault(r["name"], []).append(r["item_id"])
    for r in rows:
        for listed in filter(None, (r["expansions"], r["integrations"])):
            parts = listed.split(", ")
            for i in range(len(parts)):
                for j in range(i + 1, len(parts) + 1):
                    for other in by_name.get(", ".join(parts[i:j]), ()):
                        near[r["item_id"]].add(other)
                        near[other].add(r["item_id"])
    out = {}
    for start in sorted(near):
        if start not in out:
            found, todo = {start}, [start]
            while todo:
                fresh = near[todo.pop()] - found
                found |= fresh
                todo += fresh
            out.update({i: (start, len(found)) for i in found})
    return out


def check(games):
    first = {}
    for r in sorted(games.collect(), key=lambda r: r["position"]):
        first.setdefault(r["item_id"], r)
    got = game_sets(games).collect()
    assert len(got) == len(first)
    assert {r["item_id"]: (r["set_id"], r["set_size"]) for r in got} == plain_sets(list(first.values()))
    assert all(r["name"] == first[r["item_id"]]["name"] for r in got)
    return got


@pytest.mark.parametrize("part", ["sf0.001", "sf0.01", "odd"])
def test_stored_catalogs(spark, data_root, part):
    games = read_table(spark, os.path.join(data_root, part), "games")
    assert any(r["set_size"] > 1 for r in check(games))


def test_titles_with_commas_shared_titles_and_blanks(spark):
    """Made-up games."""
    rows = [(0, 9, "Sun, Moon", None, None), (1, 5, "Sea", "Rain, Sun, Moon, Fog", ""), (2, 7, "Fog", None, None),
            (3, 3, "Fog", None, "nothing, "), (4, 1, "", "", None), (5, 2, None, ", ", None), (6, 8, "Moon", None, None),
            (7, 4, "sea", None, "SEA"), (8, 9, "again", "sea", None)]
    check(spark.createDataFrame(rows, GAMES))
    assert game_sets(spark.createDataFrame([], GAMES)).count() == 0


def test_long_chains_and_hubs(spark):
    ids = list(range(1, 400))
    random.Random(3).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(1000, n) for n in range(1001, 1300)] + [(5000, 5000)]
    got = {r["id"]: r["root"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 1 for n in range(2, 400)} | {n: 1000 for n in range(1001, 1300)}
