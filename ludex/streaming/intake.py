"""Streaming intake of new-user form slots and answers to each request.

Repeated deliveries are dropped by a stateful ``dropDuplicates`` on
(request_id, slot) without a watermark, because a copy may arrive arbitrarily
late; the seen keys live in the checkpointed state store and survive restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.text import is_blank, parse_whole


def cleaned_slots(requests: DataFrame) -> DataFrame:
    """Distinct (request, slot) rows carrying a title and a whole-number rating."""
    rating = parse_whole(F.col("rating"))
    return (
        requests.dropDuplicates(["request_id", "slot"])
        .where(F.col("title").isNotNull() & ~is_blank(F.col("title")) & rating.isNotNull())
        .select("request_id", "slot", "title", rating.alias("rating"))
    )


def start_request_intake(requests: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append cleaned slots to the Parquet folder ``sink`` as they arrive."""
    writer = (
        cleaned_slots(requests).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_new_user_reports(
    requests: DataFrame, games: DataFrame, factors: DataFrame, sink: str, checkpoint: str, available_now: bool = True
):
    """Answer form requests with picks and top tags as their slots arrive, each time from all slots seen so far.

    ``sink`` gets two growing tables: ``slots``, every slot received, and
    ``reports``, every answer with the micro-batch that gave it.  Read them with
    ``read_new_user_reports``: later slots replace an earlier answer, and a
    batch that runs again after a stop changes nothing.
    """
    from ludex.operators.recommend import new_user_report

    deduped = requests.dropDuplicates(["request_id", "slot"])

    def each(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("micro_batch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{sink}/slots")
        seen = batch.sparkSession.read.parquet(f"{sink}/slots").where(F.col("micro_batch") <= epoch)
        due = seen.where(F.col("micro_batch") == epoch).select(F.col("request_id").alias("due")).distinct()
        slots = seen.join(due, F.col("request_id").eqNullSafe(F.col("due")), "left_semi")
        report = new_user_report(slots.drop("micro_batch").dropDuplicates(["request_id", "slot"]), games, factors)
        report.withColumn("micro_batch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{sink}/reports")

    writer = deduped.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_new_user_reports(spark: SparkSession, sink: str) -> DataFrame:
    """The latest answer to each request that ``start_new_user_reports`` wrote to ``sink``."""
    reports = spark.read.parquet(f"{sink}/reports")
    answer = F.struct(*[c for c in reports.columns if c != "micro_batch"])
    return reports.groupBy("request_id").agg(F.max_by(answer, "micro_batch").alias("answer")).select("answer.*")
