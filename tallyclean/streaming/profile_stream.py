"""Keeping the ten quality counts current while raw lines arrive.

One streaming query tests each arriving row and, in its deduplication state, remembers every
row_id seen so far. A row adds 1 to the duplicates and a row_id's first appearance takes 1 back,
so after each batch the sums cover all rows up to it. Each batch publishes the new totals whole,
with its number: a batch repeated after a restart finds them there and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyclean.operators.quality import DEFECT_TYPES, ROW_CHECKS
from tallyclean.sources.stage import published_versions, read_stage, save_stage

TOTALS = "quality_totals"


def counted_changes(raw: DataFrame) -> DataFrame:
    """What each arriving row, and each row_id seen for the first time, adds to the ten counts."""
    flags = [F.when(test(), 1).otherwise(0).alias(name) for name, (test, _) in ROW_CHECKS.items()]
    rows = raw.select(*flags, F.lit(1).alias("duplicate_rows"))
    keys = raw.where("row_id is not null").select("row_id").dropDuplicates(["row_id"])
    return rows.unionByName(keys.select(*[F.lit(0).alias(name) for name in ROW_CHECKS], F.lit(-1).alias("duplicate_rows")))


def start_profile(raw: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query; the totals are published under ``root``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in DEFECT_TYPES])
        if published_versions(spark, root, TOTALS):
            before = read_stage(spark, root, TOTALS)
            if before.first().batch_id >= batch_id:
                return
            new = new.unionByName(before.drop("batch_id")).agg(*[F.sum(c).alias(c) for c in DEFECT_TYPES])
        save_stage(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, TOTALS)

    writer = counted_changes(raw).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    """The ten (defect_type, issue_count, detected) rows over all batches so far."""
    if published_versions(spark, root, TOTALS):
        totals = read_stage(spark, root, TOTALS)
    else:
        totals = spark.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in DEFECT_TYPES])
    return totals.unpivot([], DEFECT_TYPES, "defect_type", "issue_count").select("defect_type", "issue_count", F.col("issue_count").alias("detected"))
