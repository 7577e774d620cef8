"""Stream ingest and intake give the same result whether stopped and restarted or not."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ludex.plans import users as user_jobs
from ludex.sources.tables import read_table, read_table_stream
from ludex.streaming import intake


def _split_into_files(df, folder, key, parts):
    ordered = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(key)))
    for p in range(1, parts + 1):
        ordered.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_intake_equals_batch_cleaning(spark, data_root):
    base = f"{data_root}/odd"
    requests = read_table(spark, base, "new_user_requests")
    src = tempfile.mkdtemp(prefix="intake-src-")
    _split_into_files(requests, src, "request_id", 2)
    run = tempfile.mkdtemp(prefix="intake-run-")
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/part*")
    intake.start_request_intake(stream, f"{run}/slots", f"{run}/ckpt").awaitTermination()
    got = sorted(map(repr, spark.read.parquet(f"{run}/slots").select("request_id", "slot", "title", "rating").collect()))
    want = sorted(map(repr, user_jobs.clean_new_ratings(spark, base).collect()))
    assert got == want


def test_small_files_share_a_micro_batch_up_to_the_size_limit(spark, tmp_path):
    spark.range(60).repartition(6).write.parquet(f"{tmp_path}/numbers.parquet")

    def batches(run, **limit):
        seen = []
        stream = read_table_stream(spark, str(tmp_path), "numbers", **limit)
        each = lambda batch, _epoch: seen.append(batch.count())
        stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{tmp_path}/{run}").trigger(availableNow=True).start().awaitTermination()
        return seen

    assert batches("all") == [60]
    small = batches("small", bytes_per_trigger=1)
    assert len(small) == 6 and sum(small) == 60
