"""Approximate summaries that stay cheap over every game or user at once.

- Distinct raters per game: HyperLogLog++ (``approx_count_distinct``) in one
  map-side-combined pass; games whose estimate is small are recounted
  exactly, so small counts carry no error.
- Rating quantiles per game: Greenwald-Khanna summaries
  (``percentile_approx``), exact when a game has few ratings.
- Cosine neighbours: sparse random projection to a fixed number of components,
  however many games there are, exact blocked search there for a short candidate
  list, then exact re-ranking of those candidates on the full vectors, so every
  reported distance is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.blocked import nearest_neighbors, pair_distances, sparse_rows
from ludex.operators.matrix import query_vectors, rating_matrix
from ludex.operators.neighbors import candidate_users
from ludex.session import written_once


def approx_distinct_raters(log: DataFrame, rsd: float = 0.01, exact_below: int = 500) -> DataFrame:
    """Rows and estimated distinct non-null user names per game."""
    est = log.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_name", rsd).alias("est"),
    )
    small = est.where(F.col("est") < exact_below).select("item_id")
    exact = (
        log.where(F.col("user_name").isNotNull())
        .join(small, "item_id", "left_semi")
        .select("item_id", "user_name")
        .distinct()
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return (
        est.join(exact, "item_id", "left")
        .select(
            "item_id",
            F.col("rows").cast("long"),
            F.when(F.col("est") < exact_below, F.coalesce("exact", F.lit(0))).otherwise(F.col("est")).cast("double").alias(
                "raters_estimate"
            ),
        )
    )


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count, approximate median and 90th percentile of each game's non-null ratings.

    The returned values are ratings of the game at ranks within
    ``count / accuracy`` of ceil(0.5 count) and ceil(0.9 count).
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("ratings"), q.alias("q"))
        .select("item_id", F.col("ratings").cast("long"), F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))
    )


def hashed_rows(values: DataFrame, dims: int, seed: int) -> DataFrame:
    """Sparse rows of ``values`` (user_id, item_id, value) after a random projection that adds each game, with a random sign, to one of ``dims`` components."""
    component = F.pmod(F.xxhash64("item_id", F.lit(seed)), F.lit(dims)).alias("component")
    sign = F.when(F.xxhash64("item_id", F.lit(seed + 1)) < 0, -1.0).otherwise(1.0)
    return sparse_rows(values.groupBy("user_id", component).agg(F.sum(sign * F.col("value")).alias("value")), "user_id", "component", "value")


def approx_cosine_neighbors(
    ratings: DataFrame,
    members: DataFrame,
    k: int = 20,
    dims: int = 4096,
    candidates: int = 60,
    seed: int = 7,
    block_size: int = 2048,
) -> DataFrame:
    """Approximately the k nearest users of every target, with exact distances."""
    q = query_vectors(ratings)
    x = rating_matrix(ratings).join(candidate_users(members, ratings), "user_id", "left_semi")
    short = nearest_neighbors(hashed_rows(q, dims, seed), hashed_rows(x, dims, seed), candidates, block_size)
    targets, stored = (written_once(sparse_rows(rows, "user_id", "item_id", "value"), "approx_neighbors") for rows in (q, x))
    scored = pair_distances(short, targets.withColumnRenamed("user_id", "id"), stored.withColumnRenamed("user_id", "id"))
    w = Window.partitionBy("user_id").orderBy(
        F.col("distance").asc(), (F.col("neighbor_id") != F.col("user_id")).asc(), F.col("neighbor_id").asc()
    )
    return scored.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k).select(
        "user_id", "neighbor_id", "distance", "rank"
    )
