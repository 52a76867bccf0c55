"""Which defects make up the gap between dirty and clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.operators.clean import clean_rows, reject_reason, text_hash
from tallyclean.operators.reports import EXACT, dirty_amount
from tallyclean.schema import TEXT_COLUMNS

DEFECTS = ["unparseable", "bad_dates", "duplicate", "padded_sales", "negative_sales"]


def sales_impact_by_defect(raw: DataFrame) -> DataFrame:
    """Five rows (defect, raw_rows, sales_impact) whose impacts add up to dirty minus clean sales.

    Every raw row's dirty amount is what it adds to the dirty total; its clean amount is its
    sales if it is the row its row_id keeps, else 0. Rows that are not kept count for why they
    are not. A kept row counts as 'padded_sales' if the dirty total leaves it out, as
    'negative_sales' if its sign was wrong, and otherwise not at all. Of rows that clean alike,
    the one with the highest dirty amount counts as kept.

    Passing rows are summed per row_id and clean content first, so that neither copies nor
    rows of a common row_id are ever gathered.
    """
    amount = dirty_amount("sales")
    failing = raw.select(reject_reason().alias("defect"), amount.alias("_dirty")).where("defect is not null").groupBy("defect").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum("_dirty").alias("impact"))

    marked = raw.withColumn("_raw", F.struct(text_hash().alias("text"), F.coalesce(amount, F.lit(0)).cast(EXACT).alias("dirty"), amount.isNull().alias("padded")))
    passing = clean_rows(marked, keep=("_raw",)).select("row_id", "sales", "_raw.*", F.xxhash64(*TEXT_COLUMNS).alias("content"))
    alike = passing.groupBy("row_id", "content").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("dirty").alias("dirty"), F.min("text").alias("text"),
        F.max(F.struct("dirty", "padded", "sales")).alias("best"))
    keys = alike.groupBy("row_id").agg(F.sum("rows").alias("rows"), F.sum("dirty").alias("dirty"), F.min_by("best", "text").alias("kept"))
    gap = F.col("kept.dirty") - F.col("kept.sales")
    own = F.when(F.col("kept.padded"), F.lit("padded_sales")).when(F.col("kept.dirty") < 0, F.lit("negative_sales"))
    parts = F.array(
        F.struct(F.lit("duplicate").alias("defect"), (F.col("rows") - 1).alias("raw_rows"), (F.col("dirty") - F.col("kept.dirty")).alias("impact")),
        F.struct(own.alias("defect"), F.lit(1).cast("bigint").alias("raw_rows"), gap.alias("impact")),
    )
    counted = keys.select(F.inline(parts)).unionByName(failing).groupBy("defect").agg(F.sum("raw_rows").alias("raw_rows"), F.sum("impact").alias("impact"))
    every = raw.sparkSession.createDataFrame([(d,) for d in DEFECTS], "defect string")
    return every.join(counted, "defect", "left").select(
        "defect", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"), F.coalesce("impact", F.lit(0)).cast(EXACT).alias("sales_impact"))
