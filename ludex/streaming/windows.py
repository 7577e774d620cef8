"""Hourly fetch counts with a two-hour allowance for late rows.

``fetch_status_windows`` gives the exact result of processing rows one at a
time in fetch_seq order: the watermark is the latest fetch time seen so far
minus the allowance, and a row older than the watermark at its arrival is
dropped.  The running maximum is computed across range partitions (no
single-partition window).  ``start_fetch_status_stream`` is the live form with
Structured Streaming's watermark, which advances per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.ordering import running_aggregate


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.count_if((F.col("status") != 200) & (F.col("status") != 429)).alias("failed"),
    ).select(F.col("w.start").alias("window_start"), "fetches", "throttled", "failed")


def late_flags(responses: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Each fetch with ``late`` set when it falls below the watermark at its arrival."""
    rows = responses.select("fetch_seq", "fetched_at", "status", F.unix_micros("fetched_at").alias("__t"))
    seen = running_aggregate(rows, [F.col("fetch_seq").asc()], "__t", "__max_before", how="max", exclusive=True)
    watermark = F.col("__max_before") - F.lit(allowance_hours * 3600 * 1_000_000)
    return seen.withColumn("late", F.coalesce(F.col("__t") < watermark, F.lit(False))).drop("__t", "__max_before")


def fetch_status_windows(responses: DataFrame, allowance_hours: int = 2) -> tuple[DataFrame, DataFrame]:
    """(hourly counts of counted rows, one-row count of dropped late rows)."""
    flagged = late_flags(responses, allowance_hours).persist()
    counted = _counts(flagged.where(~F.col("late")))
    dropped = flagged.agg(F.count_if(F.col("late")).alias("dropped_late_rows"))
    return counted, dropped


def start_fetch_status_stream(responses: DataFrame, sink: str, checkpoint: str, allowance: str = "2 hours"):
    """Live hourly counts; windows are emitted once the watermark passes them."""
    counted = _counts(responses.withWatermark("fetched_at", allowance))
    return (
        counted.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
