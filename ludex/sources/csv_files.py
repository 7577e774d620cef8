"""CSV snapshots and the headerless rating log.

Values may hold quotes, commas and newlines, so every read uses
``multiLine=True`` with '"' doubling as the escape; such files cannot be split
inside, so a folder of several part files is what keeps reads parallel.
Convert to Parquet once for repeated use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import parse_decimal

CATALOG_SCHEMA = (
    "position long, item_id long, catalog_rank double, name string, link string, num_voters long, "
    "categories string, mechanics string, family string, expansions string, integrations string, "
    "designers string, publishers string"
)
RATING_LOG_SCHEMA = "item_id long, user_name string, rating string, comment string"
MEMBERS_SCHEMA = "user_id long, user_name string, num_ratings long"

# An unquoted empty field is null and a quoted "" is ''.  Spark compares parsed
# text with nullValue, so nullValue must be text that cannot occur (a NUL) for
# the two to stay apart.
_READ = {"multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE", "nullValue": "\u0000"}
# Written so that '' and null stay apart (null is an empty field, '' is "") and so
# that white space around a value stays.
WRITE_OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed catalog CSV with the declared schema; empty fields read as null."""
    return spark.read.options(**_READ).csv(path, schema=CATALOG_SCHEMA, header=True)


def read_rating_log_csv(spark: SparkSession, path: str, schema: str = RATING_LOG_SCHEMA) -> DataFrame:
    """Read the headerless rating log (item_id, user_name, rating, comment) as text."""
    return spark.read.options(**_READ).csv(path, schema=schema, header=False)


def scan_raw_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Game, user and numeric rating of every log record; the comment is not kept.

    User names are text (``NA`` or ``null`` are names); only an empty field is
    null.  Ratings that are empty, 'N/A' or not a number read as null.
    """
    log = read_rating_log_csv(spark, path)
    return log.select("item_id", "user_name", parse_decimal(F.col("rating")).alias("rating"))


def append_rating_log(rows: DataFrame, path: str) -> None:
    """Append rows to the headerless log without rewriting earlier parts.

    Appending is not idempotent: appending the same rows twice stores them twice.
    """
    rows.select("item_id", "user_name", "rating", "comment").write.mode("append").options(**WRITE_OPTIONS).csv(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace whatever ``path`` held with ``df`` as a headed CSV folder."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path, header=True)


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV snapshot back with its declared types."""
    return spark.read.options(**_READ).csv(path, schema=schema, header=True)
