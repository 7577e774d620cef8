"""Recommenders: neighbour means, factor-model scores, hybrids and random picks.

The neighbour recommenders share one parameterised core:
``(k neighbours, skip the nearest, minimum support, group by id or title, n)``.
Every recommender except the random one excludes games the target has rated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.matrix import catalog
from ludex.operators.neighbors import candidate_stats, candidate_stats_by_title, numbered_titles, of_users
from ludex.operators.ranking import by_score, top_n

RECOMMEND_NEIGHBORS_COLUMNS = ["user_id", "rank", "item_id", "name", "score", "support"]
RECOMMEND_BY_NAME_COLUMNS = ["user_id", "rank", "name", "score", "support"]


def recommend_from_neighbors(
    neighbors: DataFrame,
    ratings: DataFrame,
    games: DataFrame,
    skip_first: bool,
    min_support: int,
    n: int,
    by_name: bool = False,
) -> DataFrame:
    """Top n unseen games (or titles) per target by the neighbours' mean rating."""
    if by_name:
        titles = numbered_titles(games)
        stats = candidate_stats_by_title(neighbors, ratings, games, titles, skip_first, min_support)
        ranked = top_n(stats.withColumnRenamed("mean", "score"), ["user_id"], by_score("score", "title"), n)
        return ranked.join(F.broadcast(titles), "title").select(*RECOMMEND_BY_NAME_COLUMNS)
    stats = candidate_stats(neighbors, ratings, skip_first, min_support)
    ranked = top_n(stats.withColumnRenamed("mean", "score"), ["user_id"], by_score("score", "item_id"), n)
    names = catalog(games, ["name"]).select("item_id", "name")
    return ranked.join(names, "item_id", "left").select(*RECOMMEND_NEIGHBORS_COLUMNS)


def _neighbors_by_id_sql(k: int, skip_first: bool, min_support: int, n: int) -> str:
    from ludex.operators.neighbors import unseen_sql_prefix

    return unseen_sql_prefix(k, skip_first) + f""",
stats AS (SELECT user_id, item_id, COUNT(*) AS support, AVG(rating) AS score
          FROM unseen GROUP BY user_id, item_id HAVING COUNT(*) >= {min_support}),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY ROUND(score, 9) DESC NULLS LAST, item_id) AS rank FROM stats)
SELECT r.user_id, r.rank, r.item_id, cat.name, r.score, r.support
FROM ranked r LEFT JOIN cat ON cat.item_id = r.item_id WHERE r.rank <= {n}"""


def _neighbors_by_name_sql(k: int, skip_first: bool, min_support: int, n: int) -> str:
    from ludex.operators.neighbors import unseen_sql_prefix

    return unseen_sql_prefix(k, skip_first) + f""",
stats AS (SELECT u.user_id, cat.name, COUNT(*) AS support, AVG(u.rating) AS score
          FROM unseen u JOIN cat ON cat.item_id = u.item_id
          GROUP BY u.user_id, cat.name HAVING COUNT(*) >= {min_support}),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
             ORDER BY ROUND(score, 9) DESC NULLS LAST, name) AS rank FROM stats)
SELECT user_id, rank, name, score, support FROM ranked WHERE rank <= {n}"""


RECOMMEND_NEIGHBORS_SQL = _neighbors_by_id_sql(20, True, 6, 10)
RECOMMEND_NEIGHBORS_ANY_SUPPORT_SQL = _neighbors_by_id_sql(10, True, 1, 20)
RECOMMEND_NEIGHBORS_BY_NAME_SQL = _neighbors_by_name_sql(10, False, 1, 20)


NMF_COLUMNS = ["user_id", "rank", "item_id", "name", "score"]


def recommend_nmf(
    ratings: DataFrame, games: DataFrame, factors: DataFrame, n: int = 15, users: DataFrame | None = None
) -> DataFrame:
    """Top n unseen catalog games per user, or per given user, by the folded-in model's score.

    The candidate set is the catalog, so ranking happens after restricting to
    it; catalog games without factors score 0.
    """
    from ludex.operators.factorization import fold_in, gather_item_factors, top_scores, user_rows
    from ludex.operators.matrix import query_vectors

    ratings = of_users(ratings, users)
    items = gather_item_factors(factors)
    cat = catalog(games, ["name"]).select("item_id", "name")
    cat_ids = np.asarray([r["item_id"] for r in cat.select("item_id").collect()], dtype=np.int64)
    q = user_rows(query_vectors(ratings))
    p = fold_in(q, items)
    seen = ratings.groupBy("user_id").agg(F.collect_set("item_id").alias("keys"))
    ranked = top_scores(seen, p, items, cat_ids, n)
    return ranked.join(cat, "item_id", "left").select(*NMF_COLUMNS)


def recommend_nmf_profile(
    ratings: DataFrame,
    members: DataFrame,
    games: DataFrame,
    factors: DataFrame,
    n: int = 15,
    users: DataFrame | None = None,
) -> DataFrame:
    """Top n model scores over the model's games, looked up in the catalog afterwards.

    Ranks are kept, so games missing from the catalog leave gaps.  ``users``
    limits the work to the given ones.
    """
    from ludex.operators.factorization import fold_in, gather_item_factors, top_scores, user_rows
    from ludex.operators.lookups import user_profiles

    items = gather_item_factors(factors)
    profiles = user_profiles(of_users(ratings, users), members, games)
    q = user_rows(
        profiles.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.max("rating").cast("long").alias("value"))
    )
    p = fold_in(q, items)
    seen = profiles.groupBy("user_id").agg(F.collect_set("item_id").alias("keys"))
    ranked = top_scores(seen, p, items, items.ids, n)
    cat = catalog(games, ["name"]).select("item_id", "name")
    return ranked.join(cat, "item_id").select(*NMF_COLUMNS)


def recommend_random(members: DataFrame, games: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """n uniform draws with replacement from the catalog per user, by a seeded md5.

    Draw j of user u takes catalog row (first 16 hex digits of
    md5('seed:u:j') as an unsigned integer) mod C, rows numbered by position.
    """
    from ludex.functions.ordering import number_rows

    cat = number_rows(catalog(games, ["name"]).select("item_id", "name", "position"), [F.col("position").asc()], name="row")
    size = cat.count()
    if size == 0:
        return members.sparkSession.createDataFrame([], "user_id long, draw long, item_id long, name string")
    draws = members.select("user_id").withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(n)).cast("array<long>")))
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("draw").cast("string")))
    # Unsigned 64-bit value of the first 16 hex digits, reduced modulo the
    # catalog size exactly through a decimal.
    unsigned = F.conv(F.substring(h, 1, 16), 16, 10).cast("decimal(20,0)")
    row = F.pmod(unsigned, F.lit(size).cast("decimal(20,0)")).cast("long")
    picked = draws.withColumn("row", row)
    # The catalog is fixed-size (bounded), so it may be broadcast to the draws.
    return picked.join(F.broadcast(cat.select("row", "item_id", "name")), "row").select(
        "user_id", "draw", "item_id", "name"
    )


def new_user_report(requests: DataFrame, games: DataFrame, factors: DataFrame, n: int = 15) -> DataFrame:
    """Picks from the saved model and top tags of the matched games, per form request.

    Each request's profile is folded into the fixed item factors (no refit);
    the top n model games outside the profile are ranked first and looked up
    in the catalog afterwards, as for known users.
    """
    from ludex.operators.factorization import fold_in, gather_item_factors, top_scores, user_rows
    from ludex.operators.matching import new_user_profiles
    from ludex.operators.tags import tag_matrix, top_tags

    items = gather_item_factors(factors)
    profiles = new_user_profiles(requests, games).withColumnRenamed("request_id", "user_id")
    q = user_rows(profiles.select("user_id", "item_id", F.col("rating").alias("value")))
    p = fold_in(q, items)
    seen = profiles.groupBy("user_id").agg(F.collect_set("item_id").alias("keys"))
    ranked = top_scores(seen, p, items, items.ids, n)
    cat = catalog(games, ["name"]).select("item_id", "name")
    picks = ranked.join(cat, "item_id")
    top = top_tags(tag_matrix(profiles.select("user_id", "item_id", F.col("rating").cast("double")), games))

    def ordered(df: DataFrame, value: str, alias: str) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", value))), lambda s: s[value]).alias(alias)
        )

    empty = F.array().cast("array<string>")
    # Every submission gets an answer, also one without a usable slot.
    base = requests.select(F.col("request_id").alias("user_id")).distinct()
    return (
        base.join(ordered(picks, "name", "recommendations"), "user_id", "left")
        .join(ordered(top.where(F.col("column_name") == "categories"), "tag", "top_categories"), "user_id", "left")
        .join(ordered(top.where(F.col("column_name") == "mechanics"), "tag", "top_mechanics"), "user_id", "left")
        .select(
            F.col("user_id").alias("request_id"),
            F.coalesce("recommendations", empty).alias("recommendations"),
            F.coalesce("top_categories", empty).alias("top_categories"),
            F.coalesce("top_mechanics", empty).alias("top_mechanics"),
        )
    )


RECOMMEND_RANDOM_SQL = """
WITH cat AS (SELECT item_id, arg_min(name, position) AS name, MIN(position) AS position FROM games GROUP BY item_id),
num AS (SELECT item_id, name, ROW_NUMBER() OVER (ORDER BY position) - 1 AS row FROM cat),
c AS (SELECT COUNT(*) AS n FROM num),
d AS (SELECT m.user_id, j.draw FROM members m, range(1, 11) j(draw))
SELECT d.user_id, d.draw, num.item_id, num.name
FROM d CROSS JOIN c
JOIN num ON num.row = (('0x' || substr(md5('42:' || CAST(d.user_id AS VARCHAR) || ':' || CAST(d.draw AS VARCHAR)), 1, 16))::UBIGINT % c.n)
"""
