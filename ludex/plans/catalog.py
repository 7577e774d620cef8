"""Jobs over a table folder: catalog profiles, summaries and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.ordering import number_rows
from ludex.operators import game_sets as related
from ludex.operators import matrix, quality
from ludex.operators.cleaning import build_users
from ludex.session import run_folder
from ludex.sources.tables import Tables


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, blanks and missing-looking text per column of the raw log."""
    return quality.null_counts(Tables(spark, base).rating_log)


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows that copy a lower-positioned row apart from position."""
    return quality.duplicate_rows(Tables(spark, base).games)


def dedup_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The catalog with one row per game id, the first in catalog order."""
    return matrix.catalog(Tables(spark, base).games)


def catalog_quality_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Profile the catalog and store it deduplicated by id."""
    games = Tables(spark, base).games
    folder = out or run_folder(spark, "catalog_quality_audit")
    matrix.catalog(games).write.mode("overwrite").parquet(f"{folder}/catalog")
    return quality.catalog_quality(games)


def voter_stats(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, mean, exact median and total of voter counts."""
    return quality.voter_stats(Tables(spark, base).games)


def cumulative_voters(spark: SparkSession, base: str) -> DataFrame:
    """Running voter total in catalog order."""
    return quality.cumulative_voters(Tables(spark, base).games)


def prefix_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Rows and voter share up to each anchor game."""
    return quality.prefix_coverage(Tables(spark, base).games)


def table_head_tail(spark: SparkSession, base: str) -> DataFrame:
    """First and last catalog rows and the twenty lowest ids."""
    return quality.table_head_tail(Tables(spark, base).games)


def sample_users(spark: SparkSession, base: str) -> DataFrame:
    """Ten users drawn by a seeded hash, without replacement."""
    return quality.sample_users(Tables(spark, base).members)


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Every violation of the catalog, users and ratings key rules."""
    t = Tables(spark, base)
    return quality.constraint_violations(t.games, t.members, t.game_ratings)


def activity_curve(spark: SparkSession, base: str, max_user_id: int = 60000) -> DataFrame:
    """Voters by catalog position and rating counts by user rank."""
    t = Tables(spark, base)
    voters = t.games.select(
        F.lit("voters_by_position").alias("series"), F.col("position").alias("x"), F.col("num_voters").alias("y")
    )
    users = build_users(t.rating_log).where(F.col("user_id") <= max_user_id)
    ratings = users.select(
        F.lit("ratings_by_user_rank").alias("series"), F.col("user_id").alias("x"), F.col("num_ratings").alias("y")
    )
    return voters.unionByName(ratings).select("series", F.col("x").cast("long"), F.col("y").cast("long"))


def ordered_slice(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows from the middle row's game onward, in stored order."""
    games = Tables(spark, base).games
    n = games.count()
    anchor = games.where(F.col("position") == n // 2).select("item_id")
    start = games.join(anchor, "item_id").agg(F.min("position").alias("__start"))
    one = F.lit(1).alias("__one")
    rows = (
        games.select("*", one)
        .join(start.select("*", one), "__one")
        .where(F.col("position") >= F.col("__start"))
        .select("position", "item_id", "name")
    )
    return number_rows(rows, [F.col("position").asc()], name="offset").select("offset", "position", "item_id", "name")


def game_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sets of games that expand or integrate with one another, one row per catalog game."""
    return related.game_sets(Tables(spark, base).games)
