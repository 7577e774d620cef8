"""Typed titles against a whole search of the catalog, and profiles and games built from the matches."""

from __future__ import annotations

import os

from ludex.functions.fuzzy import weighted_ratio
from ludex.operators.matching import match_titles, new_user_profiles
from ludex.operators.similar import similar_games
from ludex.sources.tables import read_table

GAMES = "position long, item_id long, name string"
REQUESTS = "request_id long, slot int, title string, rating string"


def test_blocks_equal_a_whole_search(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    games, requests = read_table(spark, base, "games"), read_table(spark, base, "new_user_requests")
    known = {}
    for r in games.where("name IS NOT NULL").orderBy("position").collect():
        known.setdefault(r["name"], r["item_id"])
    got = match_titles(requests, games, block_titles=len(known) // 3, block_typed=40).collect()
    typed = {r["title"] for r in requests.collect()} - {None}
    assert {r["title"] for r in got} == typed and len(got) == len(typed)
    for row in sorted(got, key=lambda r: r["title"])[:60]:
        scores = {name: weighted_ratio(row["title"], name) for name in known}
        best = max(scores, key=scores.get)
        assert (row["name"], row["item_id"], row["score"]) == (best, known[best], scores[best])


def test_no_catalog_and_no_titles(spark):
    games = spark.createDataFrame([(0, 1, "Chess")], GAMES)
    asked = spark.createDataFrame([("chess",), (None,), ("",)], "title string")
    assert [tuple(r) for r in match_titles(asked, games.limit(0)).orderBy("title").collect()] == [
        ("", None, None, 0), ("chess", None, None, 0)]
    assert match_titles(asked.limit(0), games).count() == 0


def test_profiles_pair_each_title_with_its_own_rating(spark):
    """Made-up form slots: two for one game, one without a rating, one with an unusable rating."""
    games = spark.createDataFrame([(0, 10, "Chess"), (1, 11, "Go Fish"), (2, 12, "Chess")], GAMES)
    slots = [(1, 1, "chess", "7"), (1, 2, "go fish", " 9 "), (1, 3, "Chess!", "4"), (2, 1, "go fish", None), (2, 2, "chess", "7.5")]
    got = new_user_profiles(spark.createDataFrame(slots, REQUESTS), games).orderBy("slot").collect()
    assert [tuple(r) for r in got] == [(1, 2, "go fish", 11, "Go Fish", 100, 9), (1, 3, "Chess!", 10, "Chess", 100, 4)]


def test_similar_games_do_not_depend_on_blocks(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    ratings, games = read_table(spark, base, "game_ratings"), read_table(spark, base, "games")
    whole, cut = (sorted(map(tuple, df.drop("name").collect())) for df in (
        similar_games(ratings, games), similar_games(ratings, games, block_games=40, block_cells=ratings.count() // 3)))
    assert whole == cut and len(whole) > 0
