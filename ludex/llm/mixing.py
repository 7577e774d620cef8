"""Mixing sources to target weights, with exact block quotas for every output shard.

Each source's documents are dealt into blocks by hash.  A source's target is met by whole passes over its blocks and
one last partial pass over permuted blocks.  The drawn blocks are split among the output shards by a tree: at each
node a random half of the blocks goes left, so the numbers of blocks from each source follow the multivariate
hypergeometric distribution, every block lands in exactly one shard, and shards hold equal numbers of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.frames import SPACE_CLASS, stored

BLOCKS = 256
BLOCK_ROWS = 64
#: Documents before and after the end of a source's last pass that fill its last words, the largest that fits first.
BACK, AHEAD = 64, 256
MOST_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Words to take from each source: shares by weight, none above three times what the source has."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).withColumn("weight", weight)
    # Sources reach their cap in this order; the level at which the rest share is the highest on the way.
    cap = MOST_PASSES * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        table.withColumn("level", (F.sum("source_size").over(everything) - capped) / sharing)
        .withColumn("target", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .withColumn("blocks", F.least(F.lit(BLOCKS), F.ceil(F.col("n") / BLOCK_ROWS)).cast("int"))
        .drop("level", "weight", "n")
    )


def split_tree(drawn: DataFrame, levels: int, seed: int) -> DataFrame:
    """Move each drawn block from ``shard`` 0 to one of 2 ** levels, by halving the blocks at random again and again."""
    for level in range(levels):
        luck = F.xxhash64("origin", "block", "turn", F.lit(seed + level))
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(luck, "origin", "block", "turn"))
        drawn = drawn.withColumn("right", (2 * rank > F.count("*").over(node)).cast("int"))
        drawn = drawn.withColumn("shard", 2 * F.col("shard") + F.col("right")).drop("right")
    return drawn


def _fill(left: Column, rows: Column) -> Column:
    """Places of the rows that fit into ``left`` words, trying the largest first."""
    start = F.struct(left.cast("long").alias("left"), F.array().cast("array<int>").alias("places"))
    return F.aggregate(
        F.sort_array(rows, asc=False), start,
        lambda a, x: F.when(x["size"] <= a["left"], F.struct((a["left"] - x["size"]).alias("left"),
                                                              F.concat(a["places"], F.array(x["place"])).alias("places"))).otherwise(a),
        lambda a: a["places"])


def _units(docs: DataFrame) -> list[Column]:
    """What tells rows apart.  Inside a struct, nulls equal each other, so it serves as a join key."""
    source, text = F.col("source").cast("string"), F.col("text").cast("string")
    return [F.struct(source.alias("source")).alias("origin"),
            F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), source.alias("source")).alias("unit")]


def mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), levels: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``), and into which shards.

    ``weights`` repeat over the sources in code-point order, the null source last.  Returns for each distinct row
    ``unit`` (its id, text hash and source), ``copies`` (equal rows, which share their fate), ``size`` (words, 0 for a
    null text), ``source_size``, ``target`` (of its source), and ``shards``: one of 2 ** ``levels`` shards for each time
    that the row is taken.  The same input gives the same mix.
    """
    text = F.concat(F.lit(" "), F.col("text").cast("string"))
    words = F.coalesce(F.regexp_count(text, F.lit(f"{SPACE_CLASS}[^{SPACE_CLASS[1:]}")), F.lit(0)).cast("long")
    units = stored(docs.select(*_units(docs), words.alias("words")).groupBy("origin", "unit").agg(
        F.first("words").alias("size"), F.count("*").alias("copies")), "mixing")
    targets = stored(source_targets(units.select("origin.source", (F.col("size") * F.col("copies")).alias("size")), weights)
                     .withColumn("origin", F.struct("source")).drop("source").coalesce(1), "mixing")
    luck = F.xxhash64("unit", F.lit(seed))
    rows = units.join(targets, "origin").withColumn("block", F.pmod(luck, "blocks").cast("int"))
    load = F.col("size") * F.col("copies")

    # Whole passes first; the last pass takes blocks in random order up to the one that its words end in.
    in_source = Window.partitionBy("origin").orderBy(F.xxhash64("origin", "block", F.lit(seed)), "block")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    blocks = (
        rows.groupBy("origin", "block", "source_size", "target").agg(F.sum(load).alias("words"))
        .withColumn("turns", whole)
        .withColumn("left", F.round(F.col("target") - F.col("turns") * F.col("source_size")).cast("long")
                    - F.sum("words").over(in_source) + F.col("words"))
        .withColumn("split", (F.col("left") > 0) & (F.col("left") < F.col("words")))
        .withColumn("turns", F.col("turns") + F.when((F.col("left") > 0) & (F.col("left") >= F.col("words")), 1).otherwise(0))
        .select("origin", "block", "turns", "left", "split")
    )
    blocks = stored(blocks, "mixing")
    drawn = blocks.select("origin", "block", F.posexplode(F.array_repeat(F.lit(0), F.col("turns") + F.col("split").cast("int"))).alias("turn", "shard"))
    shards = split_tree(drawn, levels, seed).groupBy("origin", "block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("shards"))
    rows = rows.join(blocks.join(shards, ["origin", "block"], "left"), ["origin", "block"]).withColumn("load", load)

    # In the block that a pass ends in, rows follow each other up to a few before its end; the rest is filled to measure.
    in_block = Window.partitionBy("origin").orderBy(luck, "unit")
    edge = rows.where("split").withColumn("place", F.row_number().over(in_block)).withColumn("end", F.sum("load").over(in_block))
    stop = edge.where(F.col("end") > F.col("left")).groupBy("origin").agg(
        F.greatest(F.min("place") - BACK, F.lit(1)).alias("stop"))
    later = edge.join(stop, "origin").where(F.col("place").between(F.col("stop"), F.col("stop") + BACK + AHEAD))
    room = later.groupBy("origin").agg(F.min_by(F.col("left") - F.col("end") + F.col("load"), "place").alias("room"))
    later = later.join(room, "origin")
    fits = later.groupBy("origin", "stop", "room").agg(F.collect_list(F.struct(F.col("load").alias("size"), "place")).alias("rows")).select(
        "origin", "stop", _fill(F.col("room"), F.col("rows")).alias("fits"))
    taken = (F.col("place") < F.col("stop")) | F.array_contains("fits", F.col("place"))
    edge = edge.join(fits, "origin").withColumn("turns", F.col("turns") + taken.cast("int"))
    out = ["unit", "copies", "size", "source_size", "target",
           F.coalesce(F.slice("shards", F.lit(1), F.col("turns")), F.array().cast("array<int>")).alias("shards")]
    return rows.where("NOT split").select(*out).unionByName(edge.select(*out))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), levels: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, shuffled by shard inside each partition.

    Same columns as ``docs``.  Rows without words are left out, since no target counts them.
    """
    plan = mixture(docs, weights, levels, seed).where("size > 0 AND size(shards) > 0").select("unit", "shards")
    rows = docs.select(_units(docs)[1], F.struct("*").alias("row")).join(plan, "unit")
    rows = rows.select("row", F.posexplode("shards").alias("turn", "shard"), F.xxhash64("unit", F.lit(seed)).alias("luck"))
    return rows.sortWithinPartitions("shard", F.xxhash64("luck", "turn")).select("row.*")
