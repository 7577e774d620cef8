"""The user-by-game rating matrix in long form, and the catalog view.

The matrix is never densified: a user's row is the set of
``(user_id, item_id, value)`` rows.  Training uses summed untruncated ratings
(``rating_matrix``); queries use the largest rating truncated to a whole number
(``query_vectors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_MATRIX_SQL = """
SELECT user_id, item_id, SUM(rating) AS value
FROM game_ratings WHERE rating IS NOT NULL
GROUP BY user_id, item_id
"""

QUERY_VECTORS_SQL = """
SELECT user_id, item_id, CAST(trunc(MAX(rating)) AS BIGINT) AS value
FROM game_ratings WHERE rating IS NOT NULL
GROUP BY user_id, item_id
"""

MATRIX_EXTENT_SQL = """
SELECT (SELECT MAX(item_id) FROM games) AS max_catalog_item_id,
       MAX(item_id) AS max_rated_item_id, MAX(user_id) AS max_user_id,
       COUNT(*) AS rating_rows, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT item_id) AS items
FROM game_ratings
"""


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Sum of each cell's non-null ratings; cells with only nulls are absent."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.sum("rating").alias("value"))
    )


def query_vectors(ratings: DataFrame) -> DataFrame:
    """Largest non-null rating of each cell, truncated toward zero."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.max("rating").alias("value"))
        .withColumn("value", F.col("value").cast("long"))
    )


def catalog(games: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The catalog: one row per item_id, the games row with the lowest position.

    Naming ``columns`` projects the scan to item_id, position and those
    columns before the aggregation, so only they are read.
    """
    if columns is not None:
        keep = ["item_id", "position"] + [c for c in columns if c not in ("item_id", "position")]
        games = games.select(*keep)
    cols = [c for c in games.columns if c != "item_id"]
    first = F.min_by(F.struct(*cols), "position").alias("__row")
    return games.groupBy("item_id").agg(first).select("item_id", "__row.*").select(*games.columns)


def matrix_extent(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Largest ids and the counts that size the rating matrix (one row)."""
    stats = ratings.agg(
        F.max("item_id").alias("max_rated_item_id"),
        F.max("user_id").alias("max_user_id"),
        F.count(F.lit(1)).alias("rating_rows"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("item_id").alias("items"),
    )
    top = games.agg(F.max("item_id").alias("max_catalog_item_id"))
    # Both sides are single-row aggregates; join them on a constant key.
    one = F.lit(1).alias("__one")
    return top.select("*", one).join(stats.select("*", one), "__one").select(
        "max_catalog_item_id", "max_rated_item_id", "max_user_id", "rating_rows", "users", "items"
    )
