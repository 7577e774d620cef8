"""Resolving loosely typed titles to catalog games, and new-user profiles.

Distinct typed titles and distinct catalog titles (each with its lowest
position) are cut into blocks of bounded size.  Every block of typed titles
meets every catalog block in a task of its own, which finds the block's best
title exactly (see ``ludex.functions.fuzzy.TitleIndex``); an aggregation keeps
the best over all blocks.  There is no cutoff and no limit on titles.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.fuzzy import TitleIndex
from ludex.operators.cleaning import clean_new_ratings
from ludex.operators.matrix import catalog
from ludex.session import ensure_importable, written_once

#: Tasks that share the pairs of blocks; more pairs than this take turns.
MAX_TASKS = 20_000


def title_table(games: DataFrame) -> DataFrame:
    """Distinct catalog titles, each with the lowest position and its game id."""
    cat = catalog(games, ["name"]).where(F.col("name").isNotNull())
    return cat.groupBy("name").agg(F.min_by(F.struct("position", "item_id"), "position").alias("t")).select(
        "name", F.col("t.position").alias("position"), F.col("t.item_id").alias("item_id")
    )


def _best_of_block(typed: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """The best title of one catalog block for each typed title."""
    block = block.sort_values("position", kind="stable").reset_index(drop=True)
    index = TitleIndex(block["name"].tolist())
    found = [index.best(title) for title in typed["title"]]
    rows = block.reindex([i for i, _ in found]).reset_index(drop=True)
    return pd.DataFrame({
        "title": typed["title"].to_numpy(),
        "name": rows["name"],
        "item_id": rows["item_id"].astype("Int64"),
        "position": rows["position"].astype("Int64"),
        "score": [score for _, score in found],
    })


def _blocks(df: DataFrame, size: int) -> int:
    """How many blocks of about ``size`` rows the table makes."""
    return max(1, -(-df.count() // size))


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def match_titles(titles: DataFrame, games: DataFrame, block_titles: int = 20_000, block_typed: int = 128) -> DataFrame:
    """Best catalog title for every distinct typed title: ``(title, name, item_id, score)``.

    Ties go to the title listed first.  Without any catalog title, name and id are null and the score is 0.
    """
    ensure_importable(titles.sparkSession)
    typed = written_once(titles.select("title").where(F.col("title").isNotNull()).distinct(), "typed_titles")
    known = written_once(title_table(games), "catalog_titles")
    t, k = _blocks(typed, block_typed), _blocks(known, block_titles)
    # A fixed number of tasks: the rows are few but take long, and would otherwise be put together in one task.
    tasks = min(t * k, MAX_TASKS)
    asked = typed.select("title", _block("title", t).alias("t"), _every(k).alias("k")).repartition(tasks, "t", "k")
    offered = known.select("name", "position", "item_id", _block("name", k).alias("k"), _every(t).alias("t")).repartition(tasks, "t", "k")
    found = asked.groupBy("t", "k").cogroup(offered.groupBy("t", "k")).applyInPandas(
        _best_of_block, "title string, name string, item_id long, position long, score long")
    best = F.max_by(F.struct("name", "item_id", "score"), F.struct("score", -F.col("position")))
    return found.groupBy("title").agg(best.alias("best")).select("title", "best.*")


def new_user_profiles(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Matched games of each request's cleaned slots, with the typed ratings.

    Slots pair a title with its own rating; a title shared by several games
    resolves to the one listed first; when two slots land on one game the
    later slot wins.
    """
    slots = clean_new_ratings(requests)
    matched = slots.join(match_titles(slots, games), "title")
    latest = matched.groupBy("request_id", "item_id").agg(
        F.max_by(F.struct("slot", "title", "name", "score", "rating"), "slot").alias("m")
    )
    return latest.select(
        "request_id",
        F.col("m.slot").alias("slot"),
        F.col("m.title").alias("title"),
        "item_id",
        F.col("m.name").alias("name"),
        F.col("m.score").alias("score"),
        F.col("m.rating").alias("rating"),
    )
