"""Jobs over a table folder: title matching and new-user profiles and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import matching, recommend
from ludex.sources.tables import Tables


def match_titles(spark: SparkSession, base: str) -> DataFrame:
    """Best catalog title for every distinct typed form title."""
    t = Tables(spark, base)
    return matching.match_titles(t.new_user_requests, t.games)


def new_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Matched games and typed ratings of every form request."""
    t = Tables(spark, base)
    return matching.new_user_profiles(t.new_user_requests, t.games)


def new_user_report(spark: SparkSession, base: str) -> DataFrame:
    """Model picks and top tags for every form request, without refitting."""
    t = Tables(spark, base)
    return recommend.new_user_report(t.new_user_requests, t.games, t.game_factors)
