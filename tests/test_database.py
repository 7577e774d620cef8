"""Serving tables that are replaced together, built from a crawl or from stored tables, and the refreshed catalog."""

from __future__ import annotations

import os

import pytest
from ludex.plans import io
from ludex.sources import database
from ludex.sources.tables import GAMES_COLUMNS, read_table


def sorted_rows(df):
    return sorted(map(repr, df.collect()))


def save(df, base, name):
    df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")


def test_typed_tables_equal_their_inputs(spark, data_root, tmp_path):
    base, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "db")
    io.typed_table_load(spark, base, folder)
    for table, source in (("boardgames", "games"), ("users", "members"), ("ratings", "game_ratings")):
        stored = database.loaded_tables(spark, folder)[table]
        assert stored.dtypes == database.TABLE_TYPES[table]
        assert sorted_rows(stored) == sorted_rows(read_table(spark, base, source).select(stored.columns))


def test_a_stopped_load_leaves_the_old_tables(spark, tmp_path):
    """Made-up tables; the second load fails at its last table."""
    folder = str(tmp_path / "db")
    games = spark.range(2).selectExpr("id AS position", "id AS item_id", *[f"NULL AS {c}" for c in GAMES_COLUMNS[2:]])
    users = spark.createDataFrame([(0, "ann", 2)], "user_id long, user_name string, num_ratings long")
    ratings = spark.createDataFrame([(0, 7.0, 0), (1, None, 0)], "item_id long, rating double, user_id long")
    database.load_tables(folder, games, users, ratings)
    broken = ratings.selectExpr("item_id", "CAST(raise_error('stopped') AS double) AS rating", "user_id")
    with pytest.raises(Exception, match="stopped"):
        database.load_tables(folder, games.limit(1), users.limit(0), broken)
    assert [df.count() for df in database.loaded_tables(spark, folder).values()] == [2, 1, 2]
    profile = database.query(spark, folder, database.PROFILE_QUERY)
    assert [tuple(r) for r in profile.orderBy("item_id").collect()] == [
        ("ann", 0, None, None, None, 7.0), ("ann", 1, None, None, None, None)]


def test_violations_keep_the_earlier_tables(spark, tmp_path):
    """Made-up tables, first sound and then with a rating of an unknown game."""
    base, folder = str(tmp_path / "in"), str(tmp_path / "db")
    save(spark.range(2).selectExpr("id AS position", "id AS item_id", *[f"CAST(NULL AS string) AS {c}" for c in GAMES_COLUMNS[2:]]),
         base, "games")
    save(spark.createDataFrame([(0, "ann", 2)], "user_id long, user_name string, num_ratings long"), base, "members")
    save(spark.createDataFrame([(0, 7.0, 0)], "item_id long, rating double, user_id long"), base, "game_ratings")
    assert [tuple(r) for r in io.database_load(spark, base, folder).collect()] == [
        ("games", True, 2, 0), ("members", True, 1, 0), ("game_ratings", True, 1, 0)]
    save(spark.createDataFrame([(0, 7.0, 0), (5, 7.0, 0)], "item_id long, rating double, user_id long"), base, "game_ratings")
    assert [tuple(r) for r in io.database_load(spark, base, folder).collect()] == [
        ("games", False, 0, 0), ("members", False, 0, 0), ("game_ratings", False, 0, 1)]
    assert database.loaded_tables(spark, folder)["ratings"].count() == 1


def catalog_rows(spark, rows):
    """Made-up games (position, id, rank, name, voters, categories)."""
    df = spark.createDataFrame(rows, "position long, item_id long, catalog_rank double, name string, num_voters long, categories string")
    rest = [c for c in GAMES_COLUMNS if c not in df.columns]
    return df.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in rest]).select(*GAMES_COLUMNS)


def test_refresh_continues_from_the_catalog_in_use(spark, data_root, tmp_path):
    base, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "catalog")
    first, second = io.catalog_refresh(spark, base, folder), io.catalog_refresh(spark, base, folder)
    assert first.count() > 0 and second.where("change = 'new'").count() == 0
    assert sorted_rows(first.drop("change")) == sorted_rows(second.drop("change"))
