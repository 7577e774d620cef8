"""Jobs over a table folder that use the saved factor model ``game_factors``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import factorization as fz
from ludex.operators import recommend, tags
from ludex.operators.blocked import dense_rows, nearest_neighbors
from ludex.operators.extract import extract_ratings
from ludex.operators.lookups import user_profiles
from ludex.operators.matrix import query_vectors, rating_matrix
from ludex.operators.neighbors import of_users
from ludex.plans.neighbors import neighbor_model_training
from ludex.sources import models
from ludex.session import ensure_checkpoint_dir, run_folder, written_once
from ludex.sources.tables import Tables


def _stored_user_factors(t: Tables, items: fz.ItemFactors) -> DataFrame:
    return fz.fold_in(fz.user_rows(rating_matrix(t.game_ratings)), items)


def nmf_transform(spark: SparkSession, base: str) -> DataFrame:
    """Fold every user of the rating matrix into the saved item factors."""
    t = Tables(spark, base)
    return _stored_user_factors(t, fz.gather_item_factors(t.game_factors))


def nmf_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score of every model game for every folded-in user, unclipped."""
    t = Tables(spark, base)
    items = fz.gather_item_factors(t.game_factors)
    return fz.scores(_stored_user_factors(t, items), items)


def nmf_error(spark: SparkSession, base: str) -> DataFrame:
    """Frobenius reconstruction error of the saved model over all cells."""
    t = Tables(spark, base)
    items = fz.gather_item_factors(t.game_factors)
    x = fz.user_rows(rating_matrix(t.game_ratings))
    return fz.reconstruction_error(x, fz.fold_in(x, items), items)


def latent_neighbors_of(t: Tables, items: fz.ItemFactors, k: int = 20, users: DataFrame | None = None) -> DataFrame:
    """k nearest stored users of every query vector, or only of the given ``users``, by cosine in factor space."""
    targets = fz.fold_in(fz.user_rows(query_vectors(of_users(t.game_ratings, users))), items)
    stored = _stored_user_factors(t, items)
    return nearest_neighbors(dense_rows(targets, "user_id", "features"), dense_rows(stored, "user_id", "features"), k)


def latent_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest stored users of every user in the model's factor space."""
    t = Tables(spark, base)
    nb = latent_neighbors_of(t, fz.gather_item_factors(t.game_factors))
    return nb.select("user_id", "neighbor_id", "distance", "rank")


def recommend_hybrid(spark: SparkSession, base: str) -> DataFrame:
    """Top 15 unseen games by mean rating of latent neighbours 2-20, support >= 5."""
    t = Tables(spark, base)
    nb = latent_neighbors_of(t, fz.gather_item_factors(t.game_factors))
    return recommend.recommend_from_neighbors(nb, t.game_ratings, t.games, skip_first=True, min_support=5, n=15)


def recommend_hybrid_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Top 15 unseen titles by mean rating of all 20 latent neighbours, support >= 5."""
    t = Tables(spark, base)
    nb = latent_neighbors_of(t, fz.gather_item_factors(t.game_factors))
    return recommend.recommend_from_neighbors(
        nb, t.game_ratings, t.games, skip_first=False, min_support=5, n=15, by_name=True
    )


def recommend_nmf(spark: SparkSession, base: str) -> DataFrame:
    """Top 15 unseen catalog games by the saved model's score."""
    t = Tables(spark, base)
    return recommend.recommend_nmf(t.game_ratings, t.games, t.game_factors)


def recommend_nmf_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top 15 model scores over the model's games, catalog lookup afterwards."""
    t = Tables(spark, base)
    return recommend.recommend_nmf_profile(t.game_ratings, t.members, t.games, t.game_factors)


def named_users(names: DataFrame, members: DataFrame) -> DataFrame:
    """User ids of ``names`` (``user_name``) by exact match; unknown names drop out, shared names keep every id."""
    asked = names.select("user_name").where(F.col("user_name").isNotNull()).distinct()
    return members.select("user_name", "user_id").join(asked, "user_name", "left_semi").distinct()


def recommend_to(names: DataFrame, t: Tables, neighbor_model: str) -> DataFrame:
    """Picks of three recommenders for each of ``names`` (``user_name``): saved neighbours, factor model, hybrid.

    Reads only the parts of the ``neighbor_model`` folder that hold these users.  Neighbours come from all users, so a
    user's picks do not depend on who else is asked for.
    """
    known = written_once(named_users(names, t.members), "named_users")
    saved = models.load_neighbors(t.spark, neighbor_model, known, k=20)
    latent = latent_neighbors_of(t, fz.gather_item_factors(t.game_factors), users=known)
    picks = {
        "neighbors": recommend.recommend_from_neighbors(saved, t.game_ratings, t.games, skip_first=True, min_support=6, n=10),
        "nmf": recommend.recommend_nmf(t.game_ratings, t.games, t.game_factors, users=known),
        "hybrid": recommend.recommend_from_neighbors(latent, t.game_ratings, t.games, skip_first=True, min_support=5, n=15),
    }
    rows = [df.select("user_id", F.lit(name).alias("recommender"), "rank", "item_id", "name", "score") for name, df in picks.items()]
    return known.join(rows[0].unionByName(rows[1]).unionByName(rows[2]), "user_id").select(
        "user_name", "user_id", "recommender", "rank", "item_id", "name", "score")


def recommend_named_users(spark: SparkSession, base: str, neighbor_model: str | None = None) -> DataFrame:
    """Picks for every user who commented in the latest crawl; without a saved neighbour model, one is made first."""
    t = Tables(spark, base)
    if neighbor_model is None:
        neighbor_model = run_folder(spark, "neighbor_model")
        neighbor_model_training(spark, base, out=neighbor_model)
    return recommend_to(extract_ratings(t.api_responses), t, neighbor_model)


def recommend_random(spark: SparkSession, base: str) -> DataFrame:
    """Ten seeded uniform catalog draws per member, with replacement."""
    t = Tables(spark, base)
    return recommend.recommend_random(t.members, t.games)


def user_report(spark: SparkSession, base: str) -> DataFrame:
    """Model picks in rank order plus top five categories and mechanics per user."""
    t = Tables(spark, base)
    picks = recommend.recommend_nmf_profile(t.game_ratings, t.members, t.games, t.game_factors)
    top = tags.top_tags(tags.tag_matrix(user_profiles(t.game_ratings, t.members, t.games), t.games))
    return report(t.game_ratings, t.members, picks, top)


def report(ratings: DataFrame, members: DataFrame, picks: DataFrame, top: DataFrame) -> DataFrame:
    """One row per user with a non-null rating: names of picks and top tags, in rank order."""
    users = ratings.where(F.col("rating").isNotNull()).select("user_id").distinct()
    users = users.join(members.select("user_id", "user_name"), "user_id", "left")

    def ordered(df: DataFrame, value: str, alias: str) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", value))), lambda s: s[value]).alias(alias)
        )

    recs = ordered(picks, "name", "recommendations")
    cats = ordered(top.where(F.col("column_name") == "categories"), "tag", "top_categories")
    mechs = ordered(top.where(F.col("column_name") == "mechanics"), "tag", "top_mechanics")
    empty = F.array().cast("array<string>")
    return (
        users.join(recs, "user_id", "left")
        .join(cats, "user_id", "left")
        .join(mechs, "user_id", "left")
        .select(
            "user_id",
            "user_name",
            F.coalesce("recommendations", empty).alias("recommendations"),
            F.coalesce("top_categories", empty).alias("top_categories"),
            F.coalesce("top_mechanics", empty).alias("top_mechanics"),
        )
    )


def model_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save the item factors with rank and alpha, then load them back."""
    t = Tables(spark, base)
    folder = out or run_folder(spark, "model_roundtrip")
    models.save_model(t.game_factors, folder, rank=fz.RANK, alpha=fz.ALPHA)
    loaded, params = models.load_model(spark, folder)
    if params != {"rank": fz.RANK, "alpha": fz.ALPHA}:
        raise ValueError(f"saved parameters read back as {params}")
    return loaded


def nmf_init(spark: SparkSession, base: str) -> DataFrame:
    """NNDSVD starting factors of the zero-filled rating matrix."""
    from ludex.operators.training import nndsvd_start

    return nndsvd_start(rating_matrix(Tables(spark, base).game_ratings))


def _fit(spark: SparkSession, base: str, sweeps: int) -> tuple[DataFrame, DataFrame]:
    from ludex.operators.training import fit_nmf, nndsvd_start

    ensure_checkpoint_dir(spark)
    x = rating_matrix(Tables(spark, base).game_ratings).checkpoint()
    users, items, _ = fit_nmf(x, nndsvd_start(x).checkpoint(), max_iter=sweeps)
    return users, items


def _both_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    return users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features").unionByName(
        items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "features")
    )


def nmf_fit(spark: SparkSession, base: str, sweeps: int = 600) -> DataFrame:
    """Fitted non-negative factors from the NNDSVD start, as (side, id, features)."""
    return _both_sides(*_fit(spark, base, sweeps))


def nmf_model_training(spark: SparkSession, base: str, sweeps: int = 600, out: str | None = None) -> DataFrame:
    """Fit the model, with every user folded into the fitted item factors, save both tables and read them back."""
    users, items = _fit(spark, base, sweeps)
    folder = out or run_folder(spark, "nmf_model_training")
    models.save_model(items, folder, rank=fz.RANK, alpha=fz.ALPHA, user_factors=users)
    return _both_sides(models.load_user_factors(spark, folder), models.load_model(spark, folder)[0])
