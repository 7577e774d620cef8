"""Jobs over a table folder: CSV snapshots, the rating log file and database tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import cleaning, crawl
from ludex.operators.quality import constraint_violations
from ludex.session import run_folder
from ludex.sources import csv_files, database
from ludex.sources.tables import GAMES_COLUMNS, Tables
from ludex.sources.versions import current_version, new_version, publish, published


def csv_overwrite(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write members as a headed CSV snapshot twice, replacing the folder; read it back."""
    folder = out or f"{run_folder(spark, 'csv_overwrite')}/members"
    members = Tables(spark, base).members
    csv_files.write_snapshot(members, folder)
    csv_files.write_snapshot(members, folder)
    return csv_files.read_snapshot(spark, folder, csv_files.MEMBERS_SCHEMA)


def append_extracted_ratings(spark: SparkSession, base: str, log_path: str) -> DataFrame:
    """Append the comments of each page's chosen API fetch to the CSV rating log; read it back."""
    responses = Tables(spark, base).api_responses
    parsed = crawl.parse_responses(responses)
    chosen = crawl.chosen_rating_fetches(parsed)
    rows = crawl.ratings_of(parsed.join(chosen, ["batch_id", "page", "fetch_seq"], "left_semi"))
    csv_files.append_rating_log(rows, log_path)
    return csv_files.read_rating_log_csv(spark, log_path)


def typed_table_load(spark: SparkSession, base: str, database_folder: str | None = None) -> DataFrame:
    """Replace boardgames, users and ratings in the database; return the loaded ratings."""
    t = Tables(spark, base)
    folder = database_folder or run_folder(spark, "typed_table_load")
    return database.load_tables(folder, t.games, t.members, t.game_ratings)["ratings"]


def database_table_scan(spark: SparkSession, base: str, database_folder: str | None = None) -> DataFrame:
    """Load the serving tables, then read the app's profile query back from them."""
    folder = database_folder or run_folder(spark, "database_table_scan")
    typed_table_load(spark, base, folder)
    return database.query(spark, folder, database.PROFILE_QUERY)


def database_load(spark: SparkSession, base: str, database_folder: str | None = None) -> DataFrame:
    """Check keys, replace the three tables only when nothing is violated, report per table.

    The violations are written to a folder of this run under ``violations``, whatever they say about the load.
    """
    t = Tables(spark, base)
    folder = database_folder or run_folder(spark, "database_load")
    found = f"{folder}/violations/{uuid.uuid4().hex}"
    constraint_violations(t.games, t.members, t.game_ratings).write.parquet(found)
    per_table = {r["table_name"]: r["count"] for r in spark.read.parquet(found).groupBy("table_name").count().collect()}
    counts = {}
    if not per_table:
        loaded = database.load_tables(folder, t.games, t.members, t.game_ratings)
        counts = {"games": loaded["boardgames"].count(), "members": loaded["users"].count(),
                  "game_ratings": loaded["ratings"].count()}
    rows = [(name, not per_table, counts.get(name, 0), per_table.get(name, 0)) for name in ("games", "members", "game_ratings")]
    return spark.createDataFrame(rows, "table_name string, loaded boolean, rows_loaded long, violations long")


def crawl_to_database(spark: SparkSession, base: str, database_folder: str | None = None) -> DataFrame:
    """Turn the fetched pages of one crawl into the three serving tables; return every loaded rating with its names.

    Only the fetched pages count, so running again over the same pages loads the same tables.  Users with few ratings are
    loaded, their ratings are not.  Ratings of games missing from the catalog are kept beside the tables, in
    ``orphan_ratings`` of the same version, and response bodies that do not parse in ``log/quarantine``.
    """
    t = Tables(spark, base)
    folder = database_folder or run_folder(spark, "crawl_to_database")
    version = new_version(folder)
    log = crawl.RatingsLog(spark, f"{version}/log")
    log.append(t.api_responses)
    crawl.enrich_catalog(crawl.listed_games(t.listing_pages), t.api_responses).write.parquet(f"{version}/catalog")
    games = spark.read.parquet(f"{version}/catalog")
    cleaning.build_users(log.rows()).write.parquet(f"{version}/raters")
    users = spark.read.parquet(f"{version}/raters")
    ratings = cleaning.clean_ratings(log.rows(), users)
    known = games.select("item_id")
    ratings.join(known, "item_id", "left_anti").write.parquet(f"{version}/orphan_ratings")
    database.load_tables(folder, games, users, ratings.join(known, "item_id", "left_semi"), version)
    return database.query(spark, folder, database.PROFILE_QUERY.replace("SELECT", "SELECT u.user_id,", 1)).select(
        "user_id", "user_name", "item_id", "name", "categories", "mechanics", "rating")


def catalog_refresh(spark: SparkSession, base: str, catalog_folder: str | None = None) -> DataFrame:
    """Bring the stored catalog up to date from a new listing crawl, keeping the tags collected earlier.

    The catalog in use under ``catalog_folder`` is replaced in one step.  Before the first refresh there is none, and the
    stored ``games`` are the start.
    """
    t = Tables(spark, base)
    folder = catalog_folder or run_folder(spark, "catalog_refresh")
    stored = spark.read.parquet(f"{current_version(spark, folder)}/games") if published(spark, folder) else t.games
    version = new_version(folder)
    crawl.refresh_catalog(stored.select(*GAMES_COLUMNS), crawl.listed_games(t.listing_pages)).write.parquet(f"{version}/games")
    publish(spark, folder, version)
    return spark.read.parquet(f"{version}/games")
