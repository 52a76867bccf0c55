"""Streaming jobs end equal to their batch versions and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rows import line, raw_df
from tallyclean.operators import clean as C
from tallyclean.operators import quality as Q
from tallyclean.plans import jobs
from tallyclean.schema import RAW_SCHEMA
from tallyclean.sources.workspace import job_dir
from tallyclean.streaming.clean_stream import start_clean
from tallyclean.streaming.profile_stream import current_profile, start_profile


def stream_of(spark, root, name, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/{name}.parque[t]")


def test_stream_clean_equals_batch_and_restarts(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = stream_of(spark, root, "order_lines_raw", RAW_SCHEMA)
    start_clean(raw, f"{scratch}/clean", f"{scratch}/cp").awaitTermination()
    start_clean(raw, f"{scratch}/clean", f"{scratch}/cp").awaitTermination()
    got = spark.read.parquet(f"{scratch}/clean")
    batch_raw = spark.read.parquet(f"{root}/order_lines_raw.parquet")
    assert got.count() == got.select("row_id").distinct().count() == C.clean(batch_raw).count()
    assert got.subtract(C.clean_rows(batch_raw)).count() == 0


def test_stream_profile_is_right_after_every_batch(spark, data_dir, scratch):
    """Files arrive one by one, the last a copy of the first; each restart goes on from the one
    before, and a restart without new files changes nothing."""
    rows = spark.read.parquet(f"{data_dir}/odd/order_lines_raw.parquet")
    parts = [rows.where(F.pmod(F.xxhash64("order_id", "sales"), F.lit(3)) == i) for i in range(3)]
    for part in [*parts, parts[0], None]:
        if part is not None:
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/raw")
        start_profile(stream, f"{scratch}/counts", f"{scratch}/cp").awaitTermination()
        assert sorted(current_profile(spark, f"{scratch}/counts").collect()) == sorted(Q.profile(spark.read.parquet(f"{scratch}/raw")).collect())


def test_streams_read_every_part_and_late_files(spark, data_dir, scratch):
    """A table of several part files, one of them dated years after the others, is read whole,
    and a second call goes on from the first."""
    small = f"{data_dir}/sf0.001"
    feed = spark.read.parquet(f"{small}/feed_records.parquet")
    late = F.when(F.crc32("file_name") % 3 == 0, F.col("received_at") + F.expr("interval 3 years")).otherwise(F.col("received_at"))
    feed.withColumn("received_at", late).repartition(3, "file_name").write.parquet(f"{scratch}/feed_records.parquet")
    spark.read.parquet(f"{small}/order_lines_raw.parquet").repartition(3).write.parquet(f"{scratch}/order_lines_raw.parquet")
    for _ in range(2):
        assert jobs.stream_load_feed(spark, scratch).count() == jobs.load_raw_csv(spark, scratch).count() > 0
        assert jobs.stream_clean_order_lines(spark, scratch).count() == jobs.dedup_by_row_id(spark, scratch).join(
            C.clean(spark.read.parquet(f"{scratch}/order_lines_raw.parquet")).select("row_id"), "row_id").count()
        assert sorted(jobs.stream_quality_profile(spark, scratch).collect()) == sorted(jobs.profile_raw_quality(spark, scratch).collect())


def test_small_files_share_a_batch(spark, scratch):
    """Five small part files take one batch of a stream, not five."""
    raw_df(spark, [line(i % 7) for i in range(20)]).repartition(5).write.parquet(f"{scratch}/order_lines_raw.parquet")
    for job in (jobs.stream_quality_profile, jobs.stream_clean_order_lines):
        job(spark, scratch).collect()
        commits = job_dir(spark, job.__name__, scratch).removeprefix("file:") + "/checkpoint/commits"
        assert [f for f in os.listdir(commits) if f.isdigit()] == ["0"]
