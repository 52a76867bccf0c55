"""Loading export records continuously into the raw line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyclean.sources.feed import parse_records


def start_feed_load(records: DataFrame, raw_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append parsed records to the Parquet raw table at ``raw_path``.

    The file sink commits each micro-batch once in its log, and the checkpoint holds the
    source offsets, so a restart neither repeats nor skips a record, however late its file
    arrives. Headers are skipped as in the batch load. A malformed record fails its batch, which is then not committed.
    """
    writer = (
        parse_records(records).writeStream.format("parquet")
        .option("path", raw_path).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
