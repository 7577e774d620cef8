"""Cleaning the raw rating log and the new-user form input.

Users are numbered from 0 by activity (rows in the log, repeats and missing
ratings included); only users with at least ``n`` rows keep their ratings, but
every user keeps a users row.  Names compare exactly: case, white space and
accents matter, and text such as ``NA`` or ``null`` is an ordinary name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.ordering import number_rows
from ludex.functions.text import is_blank, parse_decimal, parse_whole

BUILD_USERS_SQL = """
SELECT user_name, COUNT(*) AS num_ratings,
       ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, user_name) - 1 AS user_id
FROM rating_log WHERE user_name IS NOT NULL GROUP BY user_name
"""

_USERS_CTE = """WITH users AS (
  SELECT user_name, COUNT(*) AS num_ratings,
         ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, user_name) - 1 AS user_id
  FROM rating_log WHERE user_name IS NOT NULL GROUP BY user_name)
"""

ATTACH_USER_IDS_SQL = _USERS_CTE + """
SELECT l.item_id, l.user_name, l.rating, l.comment, u.user_id, u.num_ratings
FROM rating_log l JOIN users u ON u.user_name = l.user_name
"""

CLEAN_RATINGS_SQL = _USERS_CTE + r"""
SELECT l.item_id,
       CASE WHEN isfinite(TRY_CAST(regexp_replace(l.rating, '^\s+|\s+$', '', 'g') AS DOUBLE))
                 AND regexp_matches(regexp_replace(l.rating, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(regexp_replace(l.rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
       u.user_id
FROM rating_log l JOIN users u ON u.user_name = l.user_name
WHERE u.num_ratings >= 5
"""

CLEAN_NEW_RATINGS_SQL = r"""
SELECT DISTINCT request_id, slot, title,
       CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS BIGINT) AS rating
FROM new_user_requests
WHERE title IS NOT NULL AND regexp_replace(title, '^\s+|\s+$', '', 'g') <> ''
  AND regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
"""


def build_users(log: DataFrame, rows_per_partition: int = 1_000_000) -> DataFrame:
    """One row per user name: row count and an id from 0 by count descending, name ascending."""
    counts = log.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("num_ratings")
    )
    numbered = number_rows(
        counts,
        [F.col("num_ratings").desc(), F.col("user_name").asc()],
        name="user_id",
        rows_per_partition=rows_per_partition,
    )
    return numbered.select("user_name", "num_ratings", "user_id")


def attach_user_ids(log: DataFrame, users: DataFrame) -> DataFrame:
    """Each log row with its user's id and activity, by exact name match."""
    return log.join(users, "user_name").select(
        "item_id", "user_name", "rating", "comment", "user_id", "num_ratings"
    )


def clean_ratings(log: DataFrame, users: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Ratings of users with at least ``min_ratings`` log rows, rating text parsed."""
    active = users.where(F.col("num_ratings") >= min_ratings).select("user_name", "user_id")
    return log.select("item_id", "user_name", "rating").join(active, "user_name").select(
        "item_id", parse_decimal(F.col("rating")).alias("rating"), "user_id"
    )


def clean_new_ratings(requests: DataFrame) -> DataFrame:
    """Form slots carrying both a title and a whole-number rating, one per (request, slot)."""
    rating = parse_whole(F.col("rating"))
    return (
        requests.dropDuplicates(["request_id", "slot"])
        .where(F.col("title").isNotNull() & ~is_blank(F.col("title")) & rating.isNotNull())
        .select("request_id", "slot", "title", rating.alias("rating"))
    )
