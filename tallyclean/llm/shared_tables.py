"""Bounds on what Python tasks hold, and a bounded filter for looking up few rows of a large table."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def short_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> None:
    """Let the session hand rows to Python in batches of about ``most_bytes``, unless it sets
    a bound of its own: a batch counted in rows alone grows with the length of the texts."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(most_bytes))


def released(rows: Iterator) -> Iterator:
    """Pass a task's ``rows`` on, then give the memory it has freed back to the system: Spark keeps
    Python workers, with all they hold, for the tasks of later stages."""
    yield from rows
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim:
        trim(0)


def marked(df: DataFrame, ids: DataFrame, column: str, name: str, slots: int = 1 << 24) -> DataFrame:
    """``df`` with a boolean column ``name`` that is true for every row whose ``column`` is in
    ``ids`` (a table of that column), and for few others.

    The ids set bits in a map of ``slots`` bits, at most ``slots`` / 32 rows whatever their
    number, which is sent to every task; so large rows can be passed over without a shuffle.
    """
    slot = F.pmod(F.xxhash64(F.lit(41), column), F.lit(slots))
    bits = ids.select(slot.alias("s")).groupBy(F.expr("s div 32").alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(s % 32 as int))")).alias("_bits"))
    found = df.withColumn("_slot", slot).join(F.broadcast(bits), F.expr("_slot div 32 = _word"), "left")
    bit: Column = F.expr("shiftright(_bits, cast(_slot % 32 as int)) & 1") == 1
    return found.withColumn(name, F.coalesce(bit, F.lit(False))).drop("_slot", "_word", "_bits")
