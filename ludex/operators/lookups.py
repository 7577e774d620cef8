"""Name and id lookups, profiles and ordered listings of ratings.

Instead of looking up one user or one list of ids per call, these take whole
tables of requests and answer them with joins.  Full per-group rankings use
``rank_within`` so a hot game or a heavy rater never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.ordering import number_rows, rank_within
from ludex.functions.text import parse_decimal
from ludex.operators.matrix import catalog

LOOKUP_USERS_SQL = """
SELECT n.user_name, m.user_id
FROM (SELECT DISTINCT user_name FROM rating_log WHERE user_name IS NOT NULL) n
JOIN members m ON m.user_name = n.user_name
"""

USER_RATINGS_SQL = """
SELECT m.user_name, m.user_id, r.item_id, r.rating
FROM members m JOIN game_ratings r ON r.user_id = m.user_id
"""

_CATALOG_CTE = "cat AS (SELECT item_id, arg_min(name, position) AS name, "
_CATALOG_CTE += "arg_min(categories, position) AS categories, arg_min(mechanics, position) AS mechanics "
_CATALOG_CTE += "FROM games GROUP BY item_id)"

LOOKUP_ITEMS_SQL = "WITH " + _CATALOG_CTE + """,
req AS (SELECT user_id, item_id,
               ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY item_id) AS request_pos
        FROM game_ratings)
SELECT req.user_id, req.request_pos, req.item_id, cat.name
FROM req JOIN cat ON cat.item_id = req.item_id
"""

ITEMS_BY_NAME_SQL = """
SELECT t.title, g.position, g.item_id
FROM (SELECT DISTINCT title FROM new_user_requests WHERE title IS NOT NULL) t
JOIN games g ON g.name = t.title
"""

LOW_VOTE_ITEMS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY position) AS rank, position, item_id, name, num_voters
FROM (SELECT * FROM games WHERE num_voters < 500 ORDER BY position LIMIT 100)
"""

ORDERED_SLICE_SQL = """
WITH a AS (SELECT item_id FROM games WHERE position = (SELECT COUNT(*) // 2 FROM games)),
p AS (SELECT MIN(g.position) AS p FROM games g JOIN a ON g.item_id = a.item_id)
SELECT ROW_NUMBER() OVER (ORDER BY g.position) - 1 AS "offset", g.position, g.item_id, g.name
FROM games g, p WHERE g.position >= p.p
"""

USER_PROFILES_SQL = "WITH " + _CATALOG_CTE + """
SELECT r.user_id, m.user_name, r.item_id, cat.categories, cat.mechanics, r.rating
FROM game_ratings r JOIN members m ON m.user_id = r.user_id JOIN cat ON cat.item_id = r.item_id
"""

USER_HISTORY_SQL = "WITH " + _CATALOG_CTE + """
SELECT r.user_id, m.user_name,
       ROW_NUMBER() OVER (PARTITION BY r.user_id ORDER BY r.rating DESC NULLS LAST, r.item_id) AS rank,
       r.item_id, cat.name, r.rating
FROM game_ratings r JOIN members m ON m.user_id = r.user_id JOIN cat ON cat.item_id = r.item_id
"""

ITEM_RATINGS_RANKED_SQL = """
SELECT item_id,
       ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY rating DESC NULLS LAST, user_id) AS rank,
       user_id, rating
FROM game_ratings
"""


def lookup_users(users: DataFrame, names: DataFrame) -> DataFrame:
    """(user_name, user_id) for every requested name with an exact match."""
    wanted = names.select("user_name").where(F.col("user_name").isNotNull()).distinct()
    return wanted.join(users.select("user_name", "user_id"), "user_name")


def user_ratings(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """All stored ratings of each user row, repeats and null ratings kept."""
    return users.select("user_name", "user_id").join(ratings, "user_id").select(
        "user_name", "user_id", "item_id", "rating"
    )


def lookup_items(games: DataFrame, requests: DataFrame) -> DataFrame:
    """Names of requested ids in request order; unknown ids leave gaps.

    ``requests`` holds ``(user_id, request_pos, item_id)``.
    """
    names = catalog(games, ["name"]).select("item_id", "name")
    return requests.join(names, "item_id").select("user_id", "request_pos", "item_id", "name")


def rating_requests(ratings: DataFrame) -> DataFrame:
    """One name request per rating row, numbered per user by item id."""
    return rank_within(
        ratings.select("user_id", "item_id"), ["user_id"], [F.col("item_id").asc()], name="request_pos"
    )


def items_by_name(games: DataFrame, titles: DataFrame) -> DataFrame:
    """Every games row whose name equals a requested title exactly."""
    wanted = titles.select("title").where(F.col("title").isNotNull()).distinct()
    return wanted.join(games.select("position", "item_id", "name"), F.col("title") == F.col("name")).select(
        "title", "position", "item_id"
    )


def low_vote_items(games: DataFrame, max_voters: int = 500, n: int = 100) -> DataFrame:
    """The first ``n`` rows in catalog order with fewer than ``max_voters`` voters."""
    picked = games.where(F.col("num_voters") < max_voters).orderBy("position").limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy("position")).cast("long")
    return picked.select(rank.alias("rank"), "position", "item_id", "name", "num_voters")


def user_profiles(ratings: DataFrame, members: DataFrame, games: DataFrame) -> DataFrame:
    """Each rating row of a known user for a catalog game, with its tag strings."""
    cat = catalog(games, ["categories", "mechanics"]).select("item_id", "categories", "mechanics")
    return (
        ratings.join(members.select("user_id", "user_name"), "user_id")
        .join(cat, "item_id")
        .select("user_id", "user_name", "item_id", "categories", "mechanics", "rating")
    )


def user_history(ratings: DataFrame, members: DataFrame, games: DataFrame) -> DataFrame:
    """Each known user's catalog ratings, highest first, item id breaking ties."""
    names = catalog(games, ["name"]).select("item_id", "name")
    rows = ratings.join(members.select("user_id", "user_name"), "user_id").join(names, "item_id")
    ranked = rank_within(rows, ["user_id"], [F.col("rating").desc_nulls_last(), F.col("item_id").asc()])
    return ranked.select("user_id", "user_name", "rank", "item_id", "name", "rating")


def item_ratings_ranked(ratings: DataFrame) -> DataFrame:
    """Each game's ratings, highest first, nulls last, user id breaking ties."""
    ranked = rank_within(
        ratings.select("item_id", "user_id", "rating"),
        ["item_id"],
        [F.col("rating").desc_nulls_last(), F.col("user_id").asc()],
    )
    return ranked.select("item_id", "rank", "user_id", "rating")


ITEM_POPULARITY_SQL = r"""
WITH g AS (
  SELECT item_id, COUNT(DISTINCT user_name) AS raters,
         AVG(CASE WHEN isfinite(TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE))
                   AND regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'),
                                      '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS mean_rating
  FROM rating_log GROUP BY item_id),
cat AS (SELECT item_id, arg_min(name, position) AS name FROM games GROUP BY item_id)
SELECT ROW_NUMBER() OVER (ORDER BY raters DESC, ROUND(mean_rating, 9) DESC NULLS LAST, g.item_id) AS rank,
       g.item_id, cat.name, raters, mean_rating
FROM g LEFT JOIN cat ON cat.item_id = g.item_id
"""


def item_popularity(log: DataFrame, games: DataFrame) -> DataFrame:
    """Every game of the rating log, ranked by its number of raters, then by its mean rating.

    A rater counts once however often the log repeats the rating, and also without a rating; rows without a user name
    count for the mean only.  Counting raters first spreads the rows of a very popular game over many tasks.
    """
    rating = parse_decimal(F.col("rating"))
    per_rater = log.groupBy("item_id", "user_name").agg(F.sum(rating).alias("total"), F.count(rating).alias("rated"))
    per_game = per_rater.groupBy("item_id").agg(
        F.count("user_name").alias("raters"), (F.sum("total") / F.when(F.sum("rated") > 0, F.sum("rated"))).alias("mean_rating"))
    order = [F.col("raters").desc(), F.round("mean_rating", 9).desc_nulls_last(), F.col("item_id").asc()]
    ranked = number_rows(per_game, order, name="rank", start=1)
    return ranked.join(catalog(games, ["name"]).select("item_id", "name"), "item_id", "left").select(
        "rank", "item_id", "name", "raters", "mean_rating")
