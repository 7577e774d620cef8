"""Jobs over a table folder: tag vocabularies, repairs and per-user tag matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import lookups, tags
from ludex.sources.tables import Tables


def tag_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct tags of each tag column, with game counts."""
    return tags.tag_vocabulary(Tables(spark, base).games)


def repair_tags(spark: SparkSession, base: str) -> DataFrame:
    """Categories and mechanics of each catalog game with split tags rejoined."""
    return tags.repair_tags(Tables(spark, base).games)


def _profiles(t: Tables) -> DataFrame:
    return lookups.user_profiles(t.game_ratings, t.members, t.games)


def tag_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Multi-hot tag matrix of each user's rated games, weighted by row count."""
    t = Tables(spark, base)
    return tags.tag_matrix(_profiles(t), t.games)


def tag_matrix_weighted(spark: SparkSession, base: str) -> DataFrame:
    """Tag matrix weighted by the untruncated ratings."""
    t = Tables(spark, base)
    return tags.tag_matrix(_profiles(t), t.games, weighted=True)


def top_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each user's five most frequent categories and mechanics."""
    t = Tables(spark, base)
    return tags.top_tags(tags.tag_matrix(_profiles(t), t.games))
