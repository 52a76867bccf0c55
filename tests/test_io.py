"""Sources and sinks: the feed parser, CSV round trips, published stages, clustered layout."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rows import line, raw_df
from tallyclean.schema import CSV_HEADER, RAW_COLUMNS
from tallyclean.sources import stage as S
from tallyclean.sources.clustered import write_clustered

HEADER = ",".join(CSV_HEADER)
# One made-up export record, field by field.
FIELDS = ["7", "US-2024-1", "2024-03-01", "2024-03-05", "Next Day", "AB-1", "Test Buyer", "Retail", "Testland",
          "Alpha", "North", "01234", "West", "FUR-TA-1", "Furniture", "Tables", "Desk", "1.5", "2", "0", "0.1"]


def feed_df(spark, records: list[tuple[str, int, str]]):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(f, n, when, r) for f, n, r in records],
                                 "file_name string, record_no long, received_at timestamp_ntz, record string")


def record(**changes) -> str:
    values = dict(zip(RAW_COLUMNS, FIELDS))
    values.update(changes)
    return ",".join(values[c] for c in RAW_COLUMNS)


class JoiningFileSystem:
    """A stand-in for a file system that joins files by itself, over the local one."""

    def __init__(self, fs):
        self.fs, self.joined = fs, 0

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def hasPathCapability(self, path, capability):
        return capability == "fs.capability.paths.concat"

    def concat(self, first, parts):
        self.joined = len(parts)
        with open(first.toUri().getPath(), "ab") as out:
            for part in parts:
                with open(part.toUri().getPath(), "rb") as data:
                    out.write(data.read())
        os.remove(os.path.join(os.path.dirname(first.toUri().getPath()), f".{first.getName()}.crc"))


def test_stage_publishes_whole_or_not_at_all(spark, scratch):
    a = spark.range(3).toDF("x")
    S.save_stage(a, scratch, "t")
    S.save_stage(spark.range(5).toDF("x"), scratch, "t")
    assert S.read_stage(spark, scratch, "t").count() == 5

    def refuse(df):
        raise RuntimeError("check failed")

    with pytest.raises(RuntimeError):
        S.save_stage(spark.range(9).toDF("x"), scratch, "t", check=refuse)
    assert S.read_stage(spark, scratch, "t").count() == 5
    with pytest.raises(Exception):
        S.save_stage(spark.range(2).select(F.raise_error(F.lit("boom")).alias("x")), scratch, "t")
    assert S.read_stage(spark, scratch, "t").count() == 5
    assert len(os.listdir(f"{scratch}/t")) == 1


def test_versions_of_other_processes_stay(spark, scratch, monkeypatch):
    S.save_stage(spark.range(3).toDF("x"), scratch, "t")
    monkeypatch.setattr(S, "_created", set())
    S.save_stage(spark.range(5).toDF("x"), scratch, "t")
    assert S.read_stage(spark, scratch, "t").count() == 5 and len(os.listdir(f"{scratch}/t")) == 2


def test_clustered_layout_prunes_months(spark, scratch):
    rows = [line(i, order_date=f"2024-0{1 + i % 3}-01", ship_date="2024-04-01", order_id=f"US-2024-{9 - i}")
            for i in range(9)]
    from tallyclean.operators import clean as C
    clean = C.clean(raw_df(spark, rows))
    write_clustered(clean, f"{scratch}/c")
    months = sorted(n for n in os.listdir(f"{scratch}/c") if n.startswith("order_month="))
    assert months == ["order_month=2024-01", "order_month=2024-02", "order_month=2024-03"]
    back = spark.read.parquet(f"{scratch}/c")
    feb = back.where(F.col("order_month") == "2024-02")
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert feb.count() == 3 and back.count() == 9
    ids = [r.order_id for r in spark.read.parquet(f"{scratch}/c/order_month=2024-01").collect()]
    assert ids == sorted(ids)
