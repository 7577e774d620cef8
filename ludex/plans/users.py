"""Jobs over a table folder: users, cleaning, lookups and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import cleaning, lookups
from ludex.session import run_folder
from ludex.sources.tables import Tables


def build_users(spark: SparkSession, base: str) -> DataFrame:
    """Users of the raw log, numbered from 0 by activity."""
    return cleaning.build_users(Tables(spark, base).rating_log)


def attach_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each log row with its user's id and activity count."""
    log = Tables(spark, base).rating_log
    return cleaning.attach_user_ids(log, cleaning.build_users(log))


def clean_ratings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the users and cleaned ratings tables; return the cleaned ratings as written."""
    log = Tables(spark, base).rating_log
    folder = out or run_folder(spark, "clean_ratings")
    users = cleaning.build_users(log)
    users.write.mode("overwrite").parquet(f"{folder}/users")
    stored_users = spark.read.parquet(f"{folder}/users")
    cleaning.clean_ratings(log, stored_users, 5).write.mode("overwrite").parquet(f"{folder}/ratings")
    return spark.read.parquet(f"{folder}/ratings")


def clean_new_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Form slots with a title and a whole-number rating."""
    return cleaning.clean_new_ratings(Tables(spark, base).new_user_requests)


def lookup_users(spark: SparkSession, base: str) -> DataFrame:
    """Ids of every user name in the raw log, by exact match."""
    t = Tables(spark, base)
    return lookups.lookup_users(t.members, t.rating_log)


def user_ratings(spark: SparkSession, base: str) -> DataFrame:
    """All stored ratings of every member."""
    t = Tables(spark, base)
    return lookups.user_ratings(t.members, t.game_ratings)


def lookup_items(spark: SparkSession, base: str) -> DataFrame:
    """Names of each user's rated ids, in request order, repeats kept."""
    t = Tables(spark, base)
    return lookups.lookup_items(t.games, lookups.rating_requests(t.game_ratings))


def items_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows whose title equals a typed form title exactly."""
    t = Tables(spark, base)
    return lookups.items_by_name(t.games, t.new_user_requests)


def low_vote_items(spark: SparkSession, base: str) -> DataFrame:
    """The first 100 catalog rows with fewer than 500 voters."""
    return lookups.low_vote_items(Tables(spark, base).games)


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each user's rated catalog games with categories, mechanics and rating."""
    t = Tables(spark, base)
    return lookups.user_profiles(t.game_ratings, t.members, t.games)


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Each known user's rated games with names, highest first."""
    t = Tables(spark, base)
    return lookups.user_history(t.game_ratings, t.members, t.games)


def item_ratings_ranked(spark: SparkSession, base: str) -> DataFrame:
    """Each game's stored ratings, highest first."""
    return lookups.item_ratings_ranked(Tables(spark, base).game_ratings)


def item_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Every rated game by number of raters, then mean rating."""
    t = Tables(spark, base)
    return lookups.item_popularity(t.rating_log, t.games)
