"""Tag features: vocabularies, repaired tag lists and per-user tag matrices.

Tag strings are stored joined with ', '.  A few tag values themselves contain
', ', so a plain split breaks them; ``repair_tags`` rejoins the two known ones
under the labels the serving app shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import split_tags
from ludex.operators.matrix import catalog
from ludex.operators.ranking import top_n
from ludex.sources.tables import TAG_COLUMNS

# Split tags to rejoin: (fragment that marks the broken tag, label to show,
# other fragments to drop).  The label drops the comma before "and", as shown
# to users.
REPAIRS = [
    ("Deck", "Deck, Bag and Pool Building", ["Bag", "and Pool Building"]),
    ("I Cut", "I Cut, You Choose", ["You Choose"]),
]

PROFILE_TAG_COLUMNS = ("categories", "mechanics")

TAG_VOCABULARY_SQL = """
WITH cat AS (SELECT * FROM games g WHERE position = (SELECT MIN(position) FROM games h WHERE h.item_id = g.item_id)),
tags AS (
  SELECT DISTINCT c.column_name, c.item_id, t.tag FROM (
    SELECT 'categories' AS column_name, item_id, categories AS s FROM cat UNION ALL
    SELECT 'mechanics', item_id, mechanics FROM cat UNION ALL
    SELECT 'family', item_id, family FROM cat UNION ALL
    SELECT 'expansions', item_id, expansions FROM cat UNION ALL
    SELECT 'integrations', item_id, integrations FROM cat UNION ALL
    SELECT 'designers', item_id, designers FROM cat UNION ALL
    SELECT 'publishers', item_id, publishers FROM cat) c,
  unnest(string_split(c.s, ', ')) AS t(tag)
  WHERE c.s IS NOT NULL AND c.s <> '')
SELECT column_name, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY tag) AS rank, tag, COUNT(*) AS games
FROM tags GROUP BY column_name, tag
"""


def _relabel(marker: str, label: str):
    return lambda x: F.when(x == F.lit(marker), F.lit(label)).otherwise(x)


def _keep_unless(fragments: list[str]):
    return lambda x: ~x.isin(fragments)


def repair(tags: Column) -> Column:
    """Rejoin the known split tags in an array, dropping their stray fragments."""
    out = tags
    for marker, label, fragments in REPAIRS:
        fixed = F.filter(F.transform(out, _relabel(marker, label)), _keep_unless(fragments))
        out = F.when(F.array_contains(out, marker), fixed).otherwise(out)
    return out


def tag_vocabulary(games: DataFrame) -> DataFrame:
    """Distinct tags of each tag column over the catalog, with game counts and rank."""
    cat = catalog(games, list(TAG_COLUMNS))
    stacked = ", ".join(f"'{c}', `{c}`" for c in TAG_COLUMNS)
    long = cat.selectExpr("item_id", f"stack({len(TAG_COLUMNS)}, {stacked}) AS (column_name, s)")
    tags = long.select("column_name", "item_id", F.explode(F.array_distinct(split_tags(F.col("s")))).alias("tag"))
    counts = tags.groupBy("column_name", "tag").agg(F.count(F.lit(1)).alias("games"))
    # The vocabulary of one column is bounded by the catalog, so one ordered
    # window per column is small.
    ranked = top_n(counts, ["column_name"], [F.col("tag").asc()], None)
    return ranked.select("column_name", "rank", "tag", "games")


def repair_tags(games: DataFrame, columns=PROFILE_TAG_COLUMNS) -> DataFrame:
    """Repaired tag list of each catalog game for each requested column."""
    cat = catalog(games, list(columns))
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = cat.selectExpr("item_id", f"stack({len(columns)}, {stacked}) AS (column_name, s)")
    return long.select("item_id", "column_name", repair(split_tags(F.col("s"))).alias("tags"))


def _game_tags(games: DataFrame) -> DataFrame:
    """(item_id, column_name, tag) for categories and mechanics, each tag once per game."""
    cat = catalog(games, list(PROFILE_TAG_COLUMNS))
    stacked = ", ".join(f"'{c}', `{c}`" for c in PROFILE_TAG_COLUMNS)
    long = cat.selectExpr("item_id", f"stack({len(PROFILE_TAG_COLUMNS)}, {stacked}) AS (column_name, s)")
    return long.where(F.col("s").isNotNull()).select(
        "item_id", "column_name", F.explode(F.array_distinct(repair(split_tags(F.col("s"))))).alias("tag")
    )


def tag_matrix(profiles: DataFrame, games: DataFrame, weighted: bool = False) -> DataFrame:
    """Long multi-hot matrix (user, column, game, tag) of each user's profile rows.

    The weight counts the user's profile rows for the game, or with
    ``weighted`` sums their non-null ratings (null when all are null).
    """
    cells = profiles.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.sum("rating").alias("total"),
    )
    weight = F.col("total") if weighted else F.col("rows")
    return cells.join(_game_tags(games), "item_id").select(
        "user_id", "column_name", "item_id", "tag", weight.cast("double").alias("weight")
    )


def top_tags(matrix: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` heaviest tags per column, ties by tag."""
    sums = matrix.groupBy("user_id", "column_name", "tag").agg(F.sum("weight").alias("weight"))
    ranked = top_n(sums, ["user_id", "column_name"], [F.col("weight").desc(), F.col("tag").asc()], n)
    return ranked.select("user_id", "column_name", "rank", "tag", "weight")


def _repair_sql(expr: str) -> str:
    out = expr
    for marker, label, fragments in REPAIRS:
        frag = ", ".join(f"'{f}'" for f in fragments)
        out = (
            f"CASE WHEN list_contains({out}, '{marker}') THEN list_filter(list_transform({out}, "
            f"lambda x: CASE WHEN x = '{marker}' THEN '{label}' ELSE x END), lambda x: x NOT IN ({frag})) ELSE {out} END"
        )
    return out


_SPLIT_SQL = "CASE WHEN s IS NULL OR s = '' THEN []::VARCHAR[] ELSE string_split(s, ', ') END"

_PROFILE_TAGS_SQL = f"""
cat AS (SELECT * FROM games g WHERE position = (SELECT MIN(position) FROM games h WHERE h.item_id = g.item_id)),
rep AS (
  SELECT item_id, column_name, s, {_repair_sql("(" + _SPLIT_SQL + ")")} AS tags FROM (
    SELECT item_id, 'categories' AS column_name, categories AS s FROM cat UNION ALL
    SELECT item_id, 'mechanics', mechanics FROM cat))"""

REPAIR_TAGS_SQL = "WITH " + _PROFILE_TAGS_SQL + "\nSELECT item_id, column_name, tags FROM rep"

_TAG_MATRIX_CTE = "WITH " + _PROFILE_TAGS_SQL + """,
prof AS (SELECT r.user_id, r.item_id, COUNT(*) AS rows, SUM(r.rating) AS total
         FROM game_ratings r JOIN members m ON m.user_id = r.user_id JOIN cat ON cat.item_id = r.item_id
         GROUP BY r.user_id, r.item_id),
gt AS (SELECT DISTINCT item_id, column_name, t.tag FROM rep, unnest(rep.tags) AS t(tag) WHERE s IS NOT NULL),
tm AS (SELECT prof.user_id, gt.column_name, prof.item_id, gt.tag, CAST({weight} AS DOUBLE) AS weight
       FROM prof JOIN gt ON gt.item_id = prof.item_id)"""

TAG_MATRIX_SQL = _TAG_MATRIX_CTE.format(weight="prof.rows") + "\nSELECT * FROM tm"
TAG_MATRIX_WEIGHTED_SQL = _TAG_MATRIX_CTE.format(weight="prof.total") + "\nSELECT * FROM tm"
TOP_TAGS_SQL = _TAG_MATRIX_CTE.format(weight="prof.rows") + """
SELECT user_id, column_name, rank, tag, weight FROM (
  SELECT user_id, column_name, tag, SUM(weight) AS weight,
         ROW_NUMBER() OVER (PARTITION BY user_id, column_name ORDER BY SUM(weight) DESC, tag) AS rank
  FROM tm GROUP BY user_id, column_name, tag) WHERE rank <= 5"""
