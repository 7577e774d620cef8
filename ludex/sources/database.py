"""The relational tables the serving app reads: typed load, key checks and scans.

The three tables are Parquet tables of one shared folder, so any engine that
reads Parquet can serve them, and a load replaces all three in one step.  ``read_jdbc`` reads the same
tables from an external database over JDBC, split into parallel range reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.sources.versions import current_version, new_version, publish

# Declared column types of the three serving tables, in column order.
TABLE_TYPES = {
    "boardgames": [
        ("position", "bigint"), ("item_id", "bigint"), ("catalog_rank", "double"), ("name", "string"),
        ("link", "string"), ("num_voters", "bigint"), ("categories", "string"), ("mechanics", "string"),
        ("family", "string"), ("expansions", "string"), ("integrations", "string"), ("designers", "string"),
        ("publishers", "string"),
    ],
    "users": [("user_id", "bigint"), ("user_name", "string"), ("num_ratings", "bigint")],
    "ratings": [("item_id", "bigint"), ("rating", "double"), ("user_id", "bigint")],
}

PROFILE_QUERY = """
SELECT u.user_name, r.item_id, b.name, b.categories, b.mechanics, r.rating
FROM {ratings} r
JOIN {users} u ON u.user_id = r.user_id
JOIN {boardgames} b ON b.item_id = r.item_id
"""


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to the declared column types of ``table``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TABLE_TYPES[table]])


def _read(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    return {
        table: spark.read.schema(", ".join(f"`{c}` {t}" for c, t in columns)).parquet(f"{version}/{table}")
        for table, columns in TABLE_TYPES.items()
    }


def load_tables(
    folder: str, games: DataFrame, users: DataFrame, ratings: DataFrame, version: str | None = None
) -> dict[str, DataFrame]:
    """Replace the three tables of the database under ``folder`` together; returns the loaded tables.

    The new tables are written beside the old ones and then switched in one step.  A load that stops earlier leaves the
    old three in use, never a mixture.  ``version`` names a folder from ``new_version`` that holds other parts already.
    """
    spark, version = games.sparkSession, version or new_version(folder)
    for table, rows in (("boardgames", games), ("users", users), ("ratings", ratings)):
        typed(rows, table).write.parquet(f"{version}/{table}")
    publish(spark, folder, version)
    return _read(spark, version)


def loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables in use of the database under ``folder``, all three of one load."""
    return _read(spark, current_version(spark, folder))


def query(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run a query over the tables in use; it names them ``{boardgames}``, ``{users}`` and ``{ratings}``."""
    tables = loaded_tables(spark, folder)
    return spark.sql(sql, **{name: df for name, df in tables.items() if f"{{{name}}}" in sql})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table or ``(query) alias`` over JDBC in ``partitions`` parallel range reads."""
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
