"""Data-quality profiles, key checks and catalog summaries.

Everything is one or two passes of aggregation; running totals and offsets in
catalog order use the range-partitioned helpers in ``ludex.functions.ordering``
rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.ordering import number_rows, running_aggregate
from ludex.functions.text import is_blank
from ludex.sources.tables import TAG_COLUMNS

NA_LIKE = ["NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None", "#N/A", "<NA>"]

NULL_COUNTS_SQL = r"""
SELECT * FROM (VALUES ('item_id', (SELECT COUNT(*) - COUNT(item_id) FROM rating_log), 0, 0)) t(column_name, nulls, blanks, na_like)
UNION ALL
SELECT 'user_name', COUNT(*) - COUNT(user_name),
       COUNT(*) FILTER (WHERE regexp_matches(user_name, '^\s*$')),
       COUNT(*) FILTER (WHERE user_name IN ('NA','N/A','n/a','null','NULL','nan','NaN','None','#N/A','<NA>'))
FROM rating_log
UNION ALL
SELECT 'rating', COUNT(*) - COUNT(rating),
       COUNT(*) FILTER (WHERE regexp_matches(rating, '^\s*$')),
       COUNT(*) FILTER (WHERE rating IN ('NA','N/A','n/a','null','NULL','nan','NaN','None','#N/A','<NA>'))
FROM rating_log
UNION ALL
SELECT 'comment', COUNT(*) - COUNT(comment),
       COUNT(*) FILTER (WHERE regexp_matches(comment, '^\s*$')),
       COUNT(*) FILTER (WHERE comment IN ('NA','N/A','n/a','null','NULL','nan','NaN','None','#N/A','<NA>'))
FROM rating_log
"""

DUPLICATE_ROWS_SQL = """
SELECT position, item_id, first_position FROM (
  SELECT position, item_id,
         MIN(position) OVER (PARTITION BY item_id, catalog_rank, name, link, num_voters, categories,
                             mechanics, family, expansions, integrations, designers, publishers)
           AS first_position
  FROM games) WHERE position > first_position
"""

DEDUP_CATALOG_SQL = """
SELECT * FROM games g
WHERE g.position = (SELECT MIN(position) FROM games h WHERE h.item_id = g.item_id)
"""

VOTER_STATS_SQL = """
SELECT MIN(num_voters) AS min_voters, AVG(num_voters) AS mean_voters,
       MEDIAN(num_voters) AS median_voters, SUM(num_voters) AS sum_voters
FROM games
"""

CUMULATIVE_VOTERS_SQL = """
SELECT position, item_id, num_voters,
       SUM(num_voters) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_voters
FROM games
"""

PREFIX_COVERAGE_SQL = """
WITH anchors AS (SELECT DISTINCT item_id FROM games WHERE position % 100 = 0),
p AS (SELECT a.item_id AS anchor_id, MIN(g.position) AS anchor_position
      FROM anchors a JOIN games g ON g.item_id = a.item_id GROUP BY a.item_id)
SELECT p.anchor_id, p.anchor_position, COUNT(*) AS rows, SUM(g.num_voters) AS voters,
       SUM(g.num_voters) / (SELECT SUM(num_voters) FROM games) AS share
FROM p JOIN games g ON g.position <= p.anchor_position
GROUP BY p.anchor_id, p.anchor_position
"""

TABLE_HEAD_TAIL_SQL = """
SELECT 'head' AS part, ROW_NUMBER() OVER (ORDER BY position) AS rank, position, item_id
FROM (SELECT * FROM games ORDER BY position LIMIT 5)
UNION ALL
SELECT 'tail', ROW_NUMBER() OVER (ORDER BY position), position, item_id
FROM (SELECT * FROM games ORDER BY position DESC LIMIT 5)
UNION ALL
SELECT 'lowest_ids', ROW_NUMBER() OVER (ORDER BY item_id), position, item_id
FROM (SELECT item_id, MIN(position) AS position FROM games GROUP BY item_id ORDER BY item_id LIMIT 20)
"""

SAMPLE_USERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY k, user_id) AS rank, user_id, user_name
FROM (SELECT user_id, user_name, md5('42:' || CAST(user_id AS VARCHAR)) AS k FROM members
      ORDER BY k, user_id LIMIT 10)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'games' AS table_name, 'item_id' AS column_name, 'null' AS kind, CAST(NULL AS BIGINT) AS value,
       COUNT(*) AS rows FROM games WHERE item_id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'games', 'item_id', 'duplicate', item_id, COUNT(*) FROM games
WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'members', 'user_id', 'null', NULL, COUNT(*) FROM members WHERE user_id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'members', 'user_id', 'duplicate', user_id, COUNT(*) FROM members
WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'game_ratings', 'item_id', 'orphan', r.item_id, COUNT(*) FROM game_ratings r
WHERE r.item_id IS NOT NULL AND r.item_id NOT IN (SELECT item_id FROM games WHERE item_id IS NOT NULL)
GROUP BY r.item_id
UNION ALL
SELECT 'game_ratings', 'user_id', 'orphan', r.user_id, COUNT(*) FROM game_ratings r
WHERE r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM members WHERE user_id IS NOT NULL)
GROUP BY r.user_id
"""


def null_counts(log: DataFrame) -> DataFrame:
    """True nulls, blanks and missing-looking text per column, in one pass."""
    exprs = []
    for c in log.columns:
        col = F.col(c)
        exprs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        if dict(log.dtypes)[c] == "string":
            exprs.append(F.count_if(is_blank(col)).alias(f"{c}__blanks"))
            exprs.append(F.count_if(col.isin(NA_LIKE)).alias(f"{c}__na"))
        else:
            exprs.append(F.lit(0).cast("long").alias(f"{c}__blanks"))
            exprs.append(F.lit(0).cast("long").alias(f"{c}__na"))
    wide = log.agg(*exprs)
    stacked = ", ".join(f"'{c}', `{c}__nulls`, `{c}__blanks`, `{c}__na`" for c in log.columns)
    return wide.selectExpr(f"stack({len(log.columns)}, {stacked}) AS (column_name, nulls, blanks, na_like)")


def _copy_columns(games: DataFrame) -> list[str]:
    return [c for c in games.columns if c != "position"]


def duplicate_rows(games: DataFrame) -> DataFrame:
    """Rows equal to a lower-positioned row in every column but position."""
    cols = _copy_columns(games)
    firsts = games.groupBy(*cols).agg(F.min("position").alias("first_position")).select(
        *[F.col(c).alias(f"__k{i}") for i, c in enumerate(cols)], "first_position"
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__k{i}")) for i, c in enumerate(cols)]
    joined = games.join(firsts, cond).select("position", "item_id", "first_position")
    return joined.where(F.col("position") > F.col("first_position"))


def duplicate_ids(games: DataFrame) -> DataFrame:
    """Rows whose item_id already occurred at a lower position."""
    firsts = games.groupBy("item_id").agg(F.min("position").alias("first_position"))
    return games.join(firsts, "item_id").where(F.col("position") > F.col("first_position"))


def catalog_quality(games: DataFrame) -> DataFrame:
    """Per column: missing values (blank tag strings count), plus table-wide repeat counts."""
    exprs = []
    for c in games.columns:
        col = F.col(c)
        missing = (col.isNull() | is_blank(col)) if c in TAG_COLUMNS else col.isNull()
        exprs.append(F.count_if(missing).alias(c))
    wide = games.agg(F.count(F.lit(1)).alias("__rows"), *exprs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in games.columns)
    per_column = wide.selectExpr("__rows AS rows", f"stack({len(games.columns)}, {stacked}) AS (column_name, null_count)")
    dup_rows = duplicate_rows(games).agg(F.count(F.lit(1)).alias("duplicate_rows"))
    dup_ids = duplicate_ids(games).agg(F.count(F.lit(1)).alias("duplicate_ids"))
    one = F.lit(1).alias("__one")
    return (
        per_column.select("*", one)
        .join(dup_rows.select("*", one), "__one")
        .join(dup_ids.select("*", one), "__one")
        .select("column_name", "null_count", "rows", "duplicate_rows", "duplicate_ids")
    )


def voter_stats(games: DataFrame) -> DataFrame:
    """Minimum, mean, exact median and total voter count."""
    return games.agg(
        F.min("num_voters").alias("min_voters"),
        F.avg("num_voters").alias("mean_voters"),
        F.median("num_voters").cast("double").alias("median_voters"),
        F.sum("num_voters").alias("sum_voters"),
    )


def cumulative_voters(games: DataFrame) -> DataFrame:
    """Running voter total down the catalog in position order."""
    out = running_aggregate(
        games.select("position", "item_id", "num_voters"), [F.col("position").asc()], "num_voters", "cumulative_voters"
    )
    return out.select("position", "item_id", "num_voters", F.col("cumulative_voters").cast("long"))


def prefix_coverage(games: DataFrame, every: int = 100) -> DataFrame:
    """Rows and voter share up to each anchor game (ids at positions divisible by ``every``)."""
    running = running_aggregate(
        games.select("position", "num_voters"), [F.col("position").asc()], "num_voters", "voters"
    )
    running = number_rows(running, [F.col("position").asc()], name="__n", start=1)
    anchors = games.where(F.col("position") % every == 0).select("item_id").distinct()
    firsts = games.join(anchors, "item_id").groupBy("item_id").agg(F.min("position").alias("anchor_position"))
    total = games.agg(F.sum("num_voters").alias("__total"))
    one = F.lit(1).alias("__one")
    return (
        firsts.join(running, F.col("anchor_position") == F.col("position"))
        .select("*", one)
        .join(total.select("*", one), "__one")
        .select(
            F.col("item_id").alias("anchor_id"),
            "anchor_position",
            F.col("__n").cast("long").alias("rows"),
            F.col("voters").cast("long").alias("voters"),
            (F.col("voters") / F.col("__total")).alias("share"),
        )
    )


def table_head_tail(games: DataFrame, n: int = 5, lowest: int = 20) -> DataFrame:
    """First and last ``n`` rows by position and the ``lowest`` smallest ids."""
    head = games.orderBy(F.col("position").asc()).limit(n).select("position", "item_id")
    tail = games.orderBy(F.col("position").desc()).limit(n).select("position", "item_id")
    low = (
        games.groupBy("item_id").agg(F.min("position").alias("position"))
        .orderBy("item_id").limit(lowest).select("position", "item_id")
    )
    # Each part holds at most ``lowest`` rows, so ordered windows over them are cheap.
    by_pos = Window.partitionBy("part").orderBy("position")
    by_id = Window.partitionBy("part").orderBy("item_id")
    parts = head.withColumn("part", F.lit("head")).unionByName(tail.withColumn("part", F.lit("tail")))
    ranked = parts.withColumn("rank", F.row_number().over(by_pos))
    low_ranked = low.withColumn("part", F.lit("lowest_ids")).withColumn("rank", F.row_number().over(by_id))
    return ranked.unionByName(low_ranked).select("part", F.col("rank").cast("long"), "position", "item_id")


def sample_users(members: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` distinct users with the smallest md5('seed:user_id') keys."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    picked = members.select("user_id", "user_name", key.alias("__key")).orderBy("__key", "user_id").limit(n)
    rank = F.row_number().over(Window.orderBy("__key", "user_id")).cast("long")
    return picked.select(rank.alias("rank"), "user_id", "user_name")


def constraint_violations(games: DataFrame, members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Null or repeated primary keys and ratings pointing at unknown games or users."""
    def nulls(df: DataFrame, table: str, column: str) -> DataFrame:
        return (
            df.where(F.col(column).isNull())
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 0)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("null").alias("kind"), F.lit(None).cast("long").alias("value"), "rows")
        )

    def dups(df: DataFrame, table: str, column: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("duplicate").alias("kind"), F.col(column).cast("long").alias("value"), "rows")
        )

    def orphans(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
        keys = ref.where(F.col(ref_column).isNotNull()).select(F.col(ref_column).alias(column)).distinct()
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .join(keys, column, "left_anti")
            .select(F.lit("game_ratings").alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit("orphan").alias("kind"), F.col(column).cast("long").alias("value"), "rows")
        )

    parts = [
        nulls(games, "games", "item_id"),
        dups(games, "games", "item_id"),
        nulls(members, "members", "user_id"),
        dups(members, "members", "user_id"),
        orphans(ratings, "item_id", games, "item_id"),
        orphans(ratings, "user_id", members, "user_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
