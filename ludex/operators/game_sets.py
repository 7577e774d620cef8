"""Sets of games that expand or integrate with one another, directly or through others.

The catalog names related games by title.  Titles may hold the separator
themselves, so runs of consecutive parts are looked up as well.  Links then
shrink to stars around the smallest id of each set, in few rounds even for long
chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.matrix import catalog
from ludex.session import ensure_checkpoint_dir

SEPARATOR = ", "


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``(id, root)``, without ids that reach no smaller one.

    ``links`` holds pairs ``(a, b)`` of ids and counts in both directions.  Every round first hangs the larger neighbours of
    an id on its smallest neighbour, then the smaller ones (alternating large and small stars), until nothing changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.toDF("id", "root")
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = small.union(least).distinct().checkpoint()


def title_links(games: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect every game with all games whose title it names.

    Games that share a named title are all linked with the smallest id among them, so a common title makes one link a game.
    """
    named = F.explode(F.array("expansions", "integrations")).alias("listed")
    titles = games.where("name <> ''").select("item_id", "name")
    # The numbers of parts that titles have; only runs of such lengths can be titles.
    lengths = titles.agg(F.collect_set(F.size(F.split("name", SEPARATOR, -1))).alias("n")).first()["n"]
    parts = games.select("item_id", named).where("listed <> ''").select("item_id", F.split("listed", SEPARATOR, -1).alias("parts"))
    runs = parts.select("*", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n")).where(F.size("parts") >= F.col("n"))
    starts = runs.select("*", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("n") + 1)).alias("at"))
    mentions = starts.select("item_id", F.array_join(F.slice("parts", F.col("at"), F.col("n")), SEPARATOR).alias("name")).distinct()
    smallest = titles.groupBy("name").agg(F.min("item_id").alias("b")).join(mentions.select("name").distinct(), "name", "left_semi")
    return mentions.union(titles).join(smallest, "name").select(F.col("item_id").alias("a"), "b")


def game_sets(games: DataFrame) -> DataFrame:
    """The set of every catalog game: its smallest id and its number of games.  A game without links is a set of its own."""
    cat = catalog(games, ["name", "expansions", "integrations"])
    roots = smallest_reachable(title_links(cat)).withColumnRenamed("id", "item_id")
    placed = cat.select("item_id", "name").join(roots, "item_id", "left").select(
        "item_id", "name", F.coalesce("root", "item_id").alias("set_id"))
    sizes = placed.groupBy("set_id").agg(F.count(F.lit(1)).alias("set_size"))
    return placed.join(sizes, "set_id").select("item_id", "name", "set_id", "set_size")
