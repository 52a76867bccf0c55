"""Keeping the clean table current while raw lines arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyclean.operators import clean as C
from tallyclean.operators.validate import row_rules
from tallyclean.schema import REQUIRED_COLUMNS
from tallyclean.guards import fail_when


def _broken() -> Column:
    rules = [~pred for pred in row_rules().values()]
    nulls = [F.col(c).isNull() for c in REQUIRED_COLUMNS]
    out = None
    for cond in rules + nulls:
        cond = F.coalesce(cond, F.lit(False))
        out = cond if out is None else (out | cond)
    return out


def clean_stream(raw: DataFrame) -> DataFrame:
    """Each arriving raw row tested and repaired as the batch cleaning does, one row per
    row_id (the first passing row kept; later ones dropped by the dedup state). A kept
    row breaking a constraint fails its micro-batch before anything of it is committed.

    Raw rows are hash-partitioned on row_id first: that is the exchange the dedup state
    needs anyway, and it spreads the parsing over every partition.
    """
    rows = C.clean_rows(raw.repartition(F.col("row_id")))
    kept = rows.dropDuplicates(["row_id"])
    return fail_when(kept, _broken(), F.concat(F.lit("constraint broken by row_id "), F.col("row_id").cast("string")))


def start_clean(raw: DataFrame, clean_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Insert cleaned rows of new row keys into the Parquet clean table at ``clean_path``."""
    writer = (
        clean_stream(raw).writeStream.format("parquet")
        .option("path", clean_path).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
