"""Small hand-worked cases for thresholds, tie-breaks and model arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ludex.functions.fuzzy import weighted_ratio
from ludex.operators import cleaning, factorization, matrix, neighbors, recommend, tags
from ludex.operators.lookups import user_profiles


def test_build_users_and_clean_ratings(spark):
    rows = [(1, "ann", "7", "")] * 6 + [(2, "cy", "5", "")] * 5 + [(3, "bob", "N/A", "")] * 5 + [(4, "dee", "8", "")] * 4
    rows.append((5, None, "9", ""))
    log = spark.createDataFrame(rows, "item_id long, user_name string, rating string, comment string")
    users = cleaning.build_users(log)
    ids = {r["user_name"]: r["user_id"] for r in users.collect()}
    assert ids == {"ann": 0, "bob": 1, "cy": 2, "dee": 3}
    cleaned = cleaning.clean_ratings(log, users, 5).collect()
    assert len(cleaned) == 16
    assert sum(r["rating"] is None for r in cleaned) == 5


def test_repeated_rating_cell(spark):
    r = spark.createDataFrame([(0, 1, 3.0), (0, 1, 8.5)], "user_id long, item_id long, rating double")
    assert matrix.rating_matrix(r).first()["value"] == 11.5
    assert matrix.query_vectors(r).first()["value"] == 8


def _distance_fixture(spark):
    # u0 {1: 8, 2: 6}; u1 {1: 8, 2: 4, 3: 1}; u2 {1: 6, 3: 3, 4: 2}; u3 {4: 5}
    rows = [(0, 1, 8.0), (0, 2, 6.0), (1, 1, 8.0), (1, 2, 4.0), (1, 3, 1.0),
            (2, 1, 6.0), (2, 3, 3.0), (2, 4, 2.0), (3, 4, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    members = spark.createDataFrame([(i, f"u{i}", 1) for i in range(4)], "user_id long, user_name string, num_ratings long")
    games = spark.createDataFrame(
        [(i, i, None, f"g{i}", "", 1, None, None, None, None, None, None, None) for i in range(1, 5)],
        "position long, item_id long, catalog_rank double, name string, link string, num_voters long, "
        "categories string, mechanics string, family string, expansions string, integrations string, "
        "designers string, publishers string",
    )
    return ratings, members, games


def test_cosine_distances(spark):
    ratings, members, _ = _distance_fixture(spark)
    nb = neighbors.cosine_neighbors(ratings, members, k=4).where("user_id = 0").orderBy("rank").collect()
    assert [r["neighbor_id"] for r in nb] == [0, 1, 2, 3]
    assert [r["distance"] for r in nb] == pytest.approx([0.0, 0.022222, 0.314286, 1.0], abs=1e-6)


def test_tie_break_and_support(spark):
    ratings, members, games = _distance_fixture(spark)
    nb = neighbors.cosine_neighbors(ratings, members, k=3)
    recs = recommend.recommend_from_neighbors(nb, ratings, games, True, 1, 10).where("user_id = 0").orderBy("rank")
    assert [(r["item_id"], r["score"]) for r in recs.collect()] == [(3, 2.0), (4, 2.0)]
    recs2 = recommend.recommend_from_neighbors(nb, ratings, games, True, 2, 10).where("user_id = 0")
    assert [r["item_id"] for r in recs2.collect()] == [3]


def test_padding_with_distance_one(spark):
    ratings, members, games = _distance_fixture(spark)
    nb = neighbors.cosine_neighbors(ratings, members, k=4)
    recs = recommend.recommend_from_neighbors(nb, ratings, games, True, 2, 10).where("user_id = 0").orderBy("rank")
    assert [(r["item_id"], r["score"]) for r in recs.collect()] == [(4, 3.5), (3, 2.0)]


def test_nearest_need_not_be_target(spark):
    ratings = spark.createDataFrame([(0, 1, 7.9), (0, 2, 1.9), (1, 1, 7.0), (1, 2, 1.0)],
                                    "user_id long, item_id long, rating double")
    members = spark.createDataFrame([(0, "a", 2), (1, "b", 2)], "user_id long, user_name string, num_ratings long")
    nb = neighbors.cosine_neighbors(ratings, members, k=2).where("user_id = 0").orderBy("rank").collect()
    assert nb[0]["neighbor_id"] == 1


def test_fold_in_is_not_clipping():
    q = np.array([[1.0, 0.0, 1.0], [0.0, 1.0, 1.0]])
    gram = q @ q.T + 0.01 * np.eye(2)
    p = factorization.nnls_batch(gram, (q @ np.array([4.0, 0.0, 0.0]))[None, :])
    assert p[0] == pytest.approx([1.990050, 0.0], abs=1e-6)


def test_error_counts_unrated_cells(spark):
    x = spark.createDataFrame([(0, 0, 1.0), (1, 1, 1.0)], "user_id long, item_id long, value double")
    items = factorization.ItemFactors(np.array([0, 1]), np.array([[1.0], [1.0]]))
    p = spark.createDataFrame([(0, [1.0]), (1, [0.0])], "user_id long, features array<double>")
    err = factorization.reconstruction_error(factorization.user_rows(x), p, items).first()["error"]
    assert err == pytest.approx(math.sqrt(2))


def test_tag_counts_and_weights(spark):
    games = spark.createDataFrame(
        [(0, 1, "A, B", None), (1, 2, "B, B", None), (2, 3, None, None)],
        "position long, item_id long, categories string, mechanics string",
    )
    profile = spark.createDataFrame([(9, 1, 8.5), (9, 2, 2.0), (9, 3, 9.0)], "user_id long, item_id long, rating double")
    counts = {r["tag"]: r["weight"] for r in tags.top_tags(tags.tag_matrix(profile, games)).collect()}
    assert counts == {"B": 2.0, "A": 1.0}
    weighted = {r["tag"]: r["weight"] for r in tags.top_tags(tags.tag_matrix(profile, games, weighted=True)).collect()}
    assert weighted == {"B": 10.5, "A": 8.5}


def test_repair_tags(spark):
    df = spark.createDataFrame([("Deck, Bag, and Pool Building, I Cut, You Choose",)], "s string")
    from ludex.functions.text import split_tags

    out = df.select(tags.repair(split_tags(df["s"])).alias("t")).first()["t"]
    assert out == ["Deck, Bag and Pool Building", "I Cut, You Choose"]


def test_form_slots(spark):
    rows = [(1, 1, "Cabo", "3"), (1, 2, "Ra", " "), (1, 3, " ", "9"), (1, 4, "Ra", "7.5"), (1, 5, None, None)]
    req = spark.createDataFrame(rows, "request_id long, slot int, title string, rating string")
    kept = [(r["title"], r["rating"]) for r in cleaning.clean_new_ratings(req).collect()]
    assert kept == [("Cabo", 3)]


def test_title_scores():
    assert weighted_ratio("CABO", "Cabo") == 100
    assert weighted_ratio("everdel", "Everdell") == 93
    assert weighted_ratio("Railroad Ink", "Ra") == 90


def test_user_profiles_drop_unknown(spark):
    ratings, members, games = _distance_fixture(spark)
    extra = spark.createDataFrame([(7, 1, 5.0), (0, 99, 4.0)], "user_id long, item_id long, rating double")
    prof = user_profiles(ratings.unionByName(extra), members, games)
    assert prof.count() == ratings.count()
