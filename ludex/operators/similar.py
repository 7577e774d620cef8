"""Games alike in who rated them and how.

Pairing the games of each user in a join would send (games per user)^2 rows
through a shuffle.  Instead, games and users are cut into blocks, and every pair
of game blocks meets once per block of users.  Such a task adds up the products
of its cells in one dense table and sends on one row per pair of games.  Its
input is bounded by the cells of a user block, and neither a popular game nor a
busy user is ever held whole by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.matrix import catalog, rating_matrix
from ludex.session import ensure_importable, written_once

SIMILAR_GAMES_SQL = """
WITH m AS (SELECT item_id, user_id, SUM(rating) AS v FROM game_ratings WHERE rating IS NOT NULL GROUP BY ALL),
norms AS (SELECT item_id, SQRT(SUM(v * v)) AS norm FROM m GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_id, SUM(a.v * b.v) AS dot, COUNT(*) AS support
  FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY ALL HAVING COUNT(*) >= 6),
scored AS (
  SELECT p.item_id, similar_id, support,
         ROUND(CASE WHEN x.norm * y.norm > 0 THEN dot / (x.norm * y.norm) ELSE 0 END, 9) AS similarity
  FROM pairs p JOIN norms x ON x.item_id = p.item_id JOIN norms y ON y.item_id = similar_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS rank FROM scored)
SELECT item_id, rank, similar_id, (SELECT arg_min(struct_pack(n := name), position).n FROM games g WHERE g.item_id = similar_id) AS name,
       similarity, support
FROM ranked WHERE rank <= 10
"""

#: Products that a task adds up at a time.
PRODUCTS = 4_000_000


def _pair_sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Sum of products and number of shared users of every pair of games, the smaller id first."""
    a_ids, a_at = np.unique(left["item_id"].to_numpy(), return_inverse=True)
    b_ids, b_at = np.unique(right["item_id"].to_numpy(), return_inverse=True)
    order = np.argsort(right["user_id"].to_numpy(), kind="stable")
    users, b_at, b_val = right["user_id"].to_numpy()[order], b_at[order], right["value"].to_numpy()[order]
    first = np.searchsorted(users, left["user_id"].to_numpy())
    partners = np.searchsorted(users, left["user_id"].to_numpy(), side="right") - first
    ends, a_val = np.cumsum(partners), left["value"].to_numpy()
    size = len(a_ids) * len(b_ids)
    dots, support = np.zeros(size), np.zeros(size, np.int64)
    start = 0
    while start < len(left):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PRODUCTS, side="right")))
        n = partners[start:stop]
        a = np.repeat(np.arange(start, stop), n)
        b = np.arange(n.sum()) + np.repeat(first[start:stop] - (ends[start:stop] - n - done), n)
        pair = a_at[a] * len(b_ids) + b_at[b]
        dots += np.bincount(pair, a_val[a] * b_val[b], size)
        support += np.bincount(pair, minlength=size)
        start = stop
    found = np.flatnonzero(support)
    x, y = a_ids[found // len(b_ids)], b_ids[found % len(b_ids)]
    sums = pd.DataFrame({"a": np.minimum(x, y), "b": np.maximum(x, y), "dot": dots[found], "support": support[found]})
    # Within one block every pair turns up in both directions, and each game with itself.
    return sums[x < y] if left["side"].iloc[0] == right["side"].iloc[0] else sums


def _block_sums(cells: pd.DataFrame) -> pd.DataFrame:
    low, high = cells["low"].iloc[0], cells["high"].iloc[0]
    left = cells[cells["side"] == low]
    right = left if low == high else cells[cells["side"] == high]
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": [], "dot": [], "support": []})
    return _pair_sums(left, right)


def similar_games(
    ratings: DataFrame,
    games: DataFrame,
    k: int = 10,
    min_support: int = 6,
    block_games: int = 1024,
    block_cells: int = 4_000_000,
) -> DataFrame:
    """The ``k`` games most similar to each rated game by the cosine of their ratings over all users.

    Only games that at least ``min_support`` users rated both count.  Ties go to the smaller id.  ``name`` is null for games
    missing from the catalog.  ``block_games`` and ``block_cells`` bound a task's table and its input, on average.
    """
    ensure_importable(ratings.sparkSession)
    cells = written_once(rating_matrix(ratings), "similar_games")
    size = cells.agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("item_id").alias("games")).first()
    game_blocks, user_blocks = (max(1, -(-n // most)) for n, most in ((size["games"], block_games), (size["cells"], block_cells)))
    side = F.pmod(F.xxhash64("item_id"), F.lit(game_blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(game_blocks - 1)))
    met = (
        cells.select("*", side.alias("side"), F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).alias("part"))
        .select("*", other.alias("other"))
        .select("item_id", "user_id", "value", "side", "part", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    sums = met.groupBy("low", "high", "part").applyInPandas(_block_sums, "a long, b long, dot double, support long")
    pairs = sums.groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("support").alias("support")).where(F.col("support") >= min_support)
    norms = cells.groupBy("item_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    both = pairs.join(norms.toDF("a", "norm_a"), "a").join(norms.toDF("b", "norm_b"), "b")
    scale = F.col("norm_a") * F.col("norm_b")
    scored = both.select("a", "b", "support", F.round(F.when(scale > 0, F.col("dot") / scale).otherwise(0.0), 9).alias("similarity"))
    directed = scored.select(
        F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("similar_id")),
                          F.struct(F.col("b").alias("item_id"), F.col("a").alias("similar_id")))).alias("p"), "similarity", "support"
    ).select("p.*", "similarity", "support")
    best = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("similar_id").asc())
    top = directed.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    names = catalog(games, ["name"]).select(F.col("item_id").alias("similar_id"), "name")
    return top.join(names, "similar_id", "left").select("item_id", "rank", "similar_id", "name", "similarity", "support")
