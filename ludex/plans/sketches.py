"""Jobs over a table folder: approximate summaries and neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import sketches
from ludex.sources.tables import Tables


def approx_distinct_raters(spark: SparkSession, base: str) -> DataFrame:
    """Rows and approximate distinct raters of every game in the raw log."""
    return sketches.approx_distinct_raters(Tables(spark, base).rating_log)


def approx_rating_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of each game's ratings."""
    return sketches.approx_rating_quantiles(Tables(spark, base).game_ratings)


def approx_cosine_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Approximately the 20 nearest users of every user, with exact distances."""
    t = Tables(spark, base)
    return sketches.approx_cosine_neighbors(t.game_ratings, t.members)
