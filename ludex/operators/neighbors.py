"""Cosine nearest neighbours between users and the candidate ratings they yield.

Targets are users with a query vector (truncated ratings); candidates are every
known user, with their summed untruncated rating row, possibly empty.  The
distance is 1 - cos with norms over each whole vector, so users sharing no game
sit at distance 1 and fill short lists in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.ordering import number_rows
from ludex.operators.blocked import nearest_neighbors, sparse_rows
from ludex.operators.candidates import unseen_ratings, unseen_support
from ludex.operators.matrix import catalog, query_vectors, rating_matrix


def candidate_users(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every user id known to the members table or the ratings."""
    return members.select("user_id").union(ratings.select("user_id")).distinct()


def of_users(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    """Rows of the given ``users`` (``user_id``), or all rows when none are given."""
    return rows if users is None else rows.join(users.select("user_id"), "user_id", "left_semi")


def cosine_neighbors(
    ratings: DataFrame, members: DataFrame, k: int = 20, block_size: int = 2048, users: DataFrame | None = None
) -> DataFrame:
    """Exact k nearest users of every user with a query vector, or only of the given ``users``."""
    targets = sparse_rows(query_vectors(of_users(ratings, users)), "user_id", "item_id", "value")
    rows = sparse_rows(rating_matrix(ratings), "user_id", "item_id", "value")
    cands = candidate_users(members, ratings).join(rows, "user_id", "left").select(
        "user_id",
        F.coalesce("keys", F.array().cast("array<long>")).alias("keys"),
        F.coalesce("vals", F.array().cast("array<double>")).alias("vals"),
        F.coalesce("norm", F.lit(0.0)).alias("norm"),
    )
    return nearest_neighbors(targets, cands, k, block_size)


def neighbor_ratings(neighbors: DataFrame, ratings: DataFrame, skip_first: bool = True) -> DataFrame:
    """Every stored rating row of each target's neighbours (rank >= 2 when skipping)."""
    r = ratings.select(F.col("user_id").alias("neighbor_id"), "item_id", "rating")
    return _listed(neighbors, skip_first).select("user_id", "neighbor_id").join(r, "neighbor_id").select(
        "user_id", "neighbor_id", "item_id", "rating"
    )


def _listed(neighbors: DataFrame, skip_first: bool) -> DataFrame:
    return neighbors.where(F.col("rank") >= 2) if skip_first else neighbors


def unseen_candidates(neighbors: DataFrame, ratings: DataFrame, skip_first: bool = True) -> DataFrame:
    """Neighbour ratings of games the target never rated (a null rating counts as rated)."""
    return unseen_ratings(_listed(neighbors, skip_first), ratings)


def candidate_stats(neighbors: DataFrame, ratings: DataFrame, skip_first: bool = True, min_support: int = 6) -> DataFrame:
    """Support and plain mean per (target, unseen game), keeping support >= min_support."""
    found = unseen_support(_listed(neighbors, skip_first), ratings, min_support)
    return found.withColumnRenamed("group_id", "item_id")


def numbered_titles(games: DataFrame) -> DataFrame:
    """Distinct catalog titles ``(name, title)``, numbered in their order."""
    return number_rows(catalog(games, ["name"]).select("name").distinct(), [F.col("name").asc()], name="title")


def candidate_stats_by_title(
    neighbors: DataFrame, ratings: DataFrame, games: DataFrame, titles: DataFrame, skip_first: bool = True, min_support: int = 5
) -> DataFrame:
    """Support and mean per (target, number of a title in ``titles``), pooling catalog games that share a title."""
    named = catalog(games, ["name"]).select("item_id", F.col("name").alias("__name"))
    named = named.join(titles, F.col("__name").eqNullSafe(F.col("name"))).select("item_id", "title")
    # The catalog is bounded, so it may be broadcast to the ratings.
    found = unseen_support(_listed(neighbors, skip_first), ratings.join(F.broadcast(named), "item_id"), min_support, "title")
    return found.withColumnRenamed("group_id", "title")


def candidate_stats_by_name(
    neighbors: DataFrame, ratings: DataFrame, games: DataFrame, skip_first: bool = True, min_support: int = 5
) -> DataFrame:
    """The same with the titles themselves."""
    titles = numbered_titles(games)
    found = candidate_stats_by_title(neighbors, ratings, games, titles, skip_first, min_support)
    return found.join(F.broadcast(titles), "title").select("user_id", "name", "support", "mean")


def _cosine_cte(k: int) -> str:
    """SQL common table expressions giving ``nb``, the exact k nearest neighbours."""
    return f"""
q AS (SELECT user_id, item_id, CAST(trunc(MAX(rating)) AS BIGINT) AS v
      FROM game_ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id),
x AS (SELECT user_id, item_id, SUM(rating) AS v
      FROM game_ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id),
qn AS (SELECT user_id, sqrt(SUM(CAST(v AS DOUBLE) * v)) AS n FROM q GROUP BY user_id),
xn AS (SELECT user_id, sqrt(SUM(v * v)) AS n FROM x GROUP BY user_id),
cands AS (SELECT user_id FROM members UNION SELECT user_id FROM game_ratings),
dots AS (SELECT q.user_id AS t, x.user_id AS c, SUM(q.v * x.v) AS d
         FROM q JOIN x ON q.item_id = x.item_id GROUP BY q.user_id, x.user_id),
pairs AS (
  SELECT qn.user_id AS user_id, cands.user_id AS neighbor_id,
         ROUND(CASE WHEN qn.n > 0 AND xn.n > 0 THEN 1 - COALESCE(dots.d, 0) / (qn.n * xn.n) ELSE 1 END, 9)
           AS distance
  FROM qn CROSS JOIN cands
  LEFT JOIN xn ON xn.user_id = cands.user_id
  LEFT JOIN dots ON dots.t = qn.user_id AND dots.c = cands.user_id),
nb AS (
  SELECT user_id, neighbor_id, distance, rank FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY distance,
             CASE WHEN neighbor_id = user_id THEN 0 ELSE 1 END, neighbor_id) AS rank
    FROM pairs) WHERE rank <= {k})"""


def cosine_sql_prefix(k: int) -> str:
    """``WITH`` clause defining ``nb`` (k nearest neighbours) for SQL checks."""
    return "WITH " + _cosine_cte(k)


COSINE_NEIGHBORS_SQL = cosine_sql_prefix(20) + "\nSELECT user_id, neighbor_id, distance, rank FROM nb"

NEIGHBOR_RATINGS_SQL = cosine_sql_prefix(20) + """
SELECT nb.user_id, nb.neighbor_id, r.item_id, r.rating
FROM nb JOIN game_ratings r ON r.user_id = nb.neighbor_id
WHERE nb.rank >= 2"""

UNSEEN_CANDIDATES_SQL = cosine_sql_prefix(20) + """
SELECT nb.user_id, nb.neighbor_id, r.item_id, r.rating
FROM nb JOIN game_ratings r ON r.user_id = nb.neighbor_id
WHERE nb.rank >= 2
  AND NOT EXISTS (SELECT 1 FROM game_ratings s WHERE s.user_id = nb.user_id AND s.item_id = r.item_id)"""

_UNSEEN_CTE = """,
unseen AS (
  SELECT nb.user_id, nb.neighbor_id, r.item_id, r.rating
  FROM nb JOIN game_ratings r ON r.user_id = nb.neighbor_id
  WHERE nb.rank >= {min_rank}
    AND NOT EXISTS (SELECT 1 FROM game_ratings s WHERE s.user_id = nb.user_id AND s.item_id = r.item_id)),
cat AS (SELECT item_id, arg_min(name, position) AS name FROM games GROUP BY item_id)"""


def unseen_sql_prefix(k: int, skip_first: bool) -> str:
    """``WITH`` clause defining ``nb``, ``unseen`` and the catalog ``cat``."""
    return cosine_sql_prefix(k) + _UNSEEN_CTE.format(min_rank=2 if skip_first else 1)


CANDIDATE_STATS_SQL = unseen_sql_prefix(20, True) + """
SELECT user_id, item_id, COUNT(*) AS support, AVG(rating) AS mean
FROM unseen GROUP BY user_id, item_id HAVING COUNT(*) >= 6"""

CANDIDATE_STATS_BY_NAME_SQL = unseen_sql_prefix(20, True) + """
SELECT u.user_id, cat.name, COUNT(*) AS support, AVG(u.rating) AS mean
FROM unseen u JOIN cat ON cat.item_id = u.item_id
GROUP BY u.user_id, cat.name HAVING COUNT(*) >= 5"""
