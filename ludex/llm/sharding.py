"""Shards of equal row counts on a consistent-hash ring with bounded loads.

Every shard owns many points on a ring.  A row belongs to the first point clockwise of its own hash.  A full shard
passes further rows on clockwise, to the next shard that has room.  Each shard's room is its exact share of the rows, so
counts differ by one at most, and few rows move when rows or shards are added.

The ring has a fixed number of cells.  Only the rows per cell are counted centrally; which ranks of a cell go to which
shard comes back as a small table.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 4_096
POINTS = 64


def ring(spark: SparkSession, shards: int) -> list[tuple[int, int]]:
    """Cell and shard of every point, clockwise."""
    points = spark.range(shards * POINTS).select(
        F.pmod(F.xxhash64(F.lit("ring"), "id"), F.lit(CELLS)).cast("int").alias("cell"), (F.col("id") / POINTS).cast("int").alias("shard"))
    return sorted((r["cell"], r["shard"]) for r in points.collect())


def allot(counts: dict[int, int], points: list[tuple[int, int]], shards: int) -> Iterator[dict[str, int]]:
    """Ranges of ranks of each cell, with their shard and first slot there."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    cells = [c for c, _ in points]
    for cell in sorted(counts):
        left, rank, at = counts[cell], 1, bisect_left(cells, cell)
        while left:
            shard = points[at % len(points)][1]
            take = min(left, room[shard] - filled[shard])
            if take:
                yield {"cell": cell, "low": rank, "high": rank + take - 1, "shard": shard, "first": filled[shard]}
                filled[shard] += take
                rank, left = rank + take, left - take
            at += 1


def assign_shards(docs: DataFrame, shards: int = 8, keep: Sequence[str] = ("*",), scatter: bool = False) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the ``shard`` of every row and its ``slot`` there, counted from 0.

    Returns ``row`` (the columns ``keep`` of the input), ``shard`` and ``slot``.  A row without an id is placed by its text.  Equal rows
    are separate rows.  Slots follow the ring, so the same rows give the same shards.  Rows that share an id stand side by
    side there; with ``scatter`` each has a place of its own, and every shard is in random order.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    spot = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"))).otherwise(F.xxhash64(F.lit("text"), text))
    rows = docs.select(spot.alias("spot"), F.xxhash64(text).alias("version"), F.struct(*keep).alias("row"))
    if scatter:
        turn = F.row_number().over(Window.partitionBy("spot", "version").orderBy("spot"))
        rows = rows.withColumn("spot", F.xxhash64("spot", "version", turn))
    rows = rows.withColumn("cell", F.pmod("spot", F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["n"] for r in rows.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    ranges = json.dumps(list(allot(counts, ring(spark, shards), shards)))
    # At most one range for each cell and one more for each time that a shard fills up.
    table = spark.range(1).select(F.inline(F.from_json(
        F.lit(ranges), "array<struct<cell:int,low:long,high:long,shard:int,first:long>>")))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("spot", "version"))
    return (
        rows.withColumn("rank", rank).join(F.broadcast(table), "cell").where("rank BETWEEN low AND high")
        .select("row", "shard", (F.col("first") + F.col("rank") - F.col("low")).alias("slot"))
    )
