"""A running per-batch view of crawl progress as API responses arrive.

State per batch (largest declared page-1 total, pages fetched successfully,
failed fetches, latest fetch time) is kept by a streaming aggregation; each
trigger rewrites the progress table in complete mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.text import page_count
from ludex.operators.extract import parse_responses

PROGRESS_COLUMNS = ["batch_id", "expected_pages", "done_pages", "owed_pages", "failed_fetches", "last_fetched_at"]


def fetch_facts(responses: DataFrame) -> DataFrame:
    """Per fetch: usable flag, the largest page-1 total it declares, and failure flag."""
    parsed = parse_responses(responses)
    totals = F.array_max(F.transform(F.col("doc.item"), lambda i: i["comments"]["_totalitems"].try_cast("long")))
    return parsed.select(
        "batch_id",
        "page",
        "fetched_at",
        "usable",
        F.when(F.col("usable") & (F.col("page") == 1), totals).alias("page1_total"),
        (~F.col("usable")).alias("failed"),
    )


def progress_state(facts: DataFrame) -> DataFrame:
    """Aggregate per batch; valid on a batch table or a stream."""
    return facts.groupBy("batch_id").agg(
        F.max("page1_total").alias("t"),
        F.collect_set(F.when(F.col("usable"), F.col("page"))).alias("done"),
        F.count_if(F.col("failed")).alias("failed_fetches"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def progress_view(state: DataFrame) -> DataFrame:
    """Expected, done and owed pages per batch from the aggregated state."""
    expected = F.greatest(F.lit(1), page_count(F.coalesce(F.col("t"), F.lit(0))))
    expected_done = F.size(F.filter("done", lambda p: p <= expected))
    return state.select(
        "batch_id",
        expected.cast("long").alias("expected_pages"),
        F.size("done").cast("long").alias("done_pages"),
        (expected - expected_done).cast("long").alias("owed_pages"),
        F.col("failed_fetches").cast("long"),
        "last_fetched_at",
    )


def start_crawl_progress(responses: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep ``table`` (Parquet) equal to the progress view of all responses seen."""
    state = progress_state(fetch_facts(responses))

    def each(batch: DataFrame, _epoch: int) -> None:
        progress_view(batch).write.mode("overwrite").parquet(table)

    writer = state.writeStream.outputMode("complete").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
