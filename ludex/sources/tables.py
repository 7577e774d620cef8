"""Reading the stored tables of a data set folder.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reading goes
through ``spark.read.parquet`` so column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listing_pages",
    "games",
    "game_factors",
    "members",
    "game_ratings",
    "rating_log",
    "new_user_requests",
    "api_responses",
)

TAG_COLUMNS = ("categories", "mechanics", "family", "expansions", "integrations", "designers", "publishers")

GAMES_COLUMNS = ("position", "item_id", "catalog_rank", "name", "link", "num_voters") + TAG_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).games`` reads ``games`` on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]


def read_table_stream(spark: SparkSession, base: str, name: str, bytes_per_trigger: int = 128 << 20) -> DataFrame:
    """Read one stored table as a stream: a micro-batch takes the files that have arrived, up to ``bytes_per_trigger``.

    Every micro-batch has a fixed cost, so their number should follow the size of the table and not the number of its files.

    New Parquet files landing beside the table (matching ``<name>.parquet*``)
    are picked up in arrival order.
    """
    schema = read_table(spark, base, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(table_path(base, name) + "*")
    )
