"""Whole runs, restarts and the file-by-file merge."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F
from tallyclean.plans.run import RunStopped, clean_and_report
from tallyclean.sources.stage import read_stage

OUTPUTS = ["raw", "dq_summary", "clean_orders", "kpi_summary", "sales_by_region", "profitability_by_category",
           "top_products", "discount_performance", "monthly_trend", "business_summary", "run_summary"]


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/feed_records.parquet")


def snapshot(spark, out):
    return {n: sorted(map(repr, read_stage(spark, out, n).collect())) for n in OUTPUTS}


def test_rerun_after_halt_equals_one_run(spark, feed, scratch):
    for step in ["raw", "clean_orders", "reports"]:
        with pytest.raises(RunStopped):
            clean_and_report(feed, f"{scratch}/a", halt_after=step)
    clean_and_report(feed, f"{scratch}/a")
    clean_and_report(feed, f"{scratch}/b")
    assert snapshot(spark, f"{scratch}/a") == snapshot(spark, f"{scratch}/b")


def test_run_stopped_in_a_write_leaves_one_clean_run(spark, feed, scratch, monkeypatch):
    """The second run fails while it writes a report; after a third, the files are those of one run."""
    from tallyclean.plans import run
    def files(out):
        found = [os.path.relpath(os.path.join(d, f), out) for d, _, names in os.walk(out) for f in names if not f.endswith(".crc")]
        return sorted("/".join("v" if p.startswith("v=") else p.split("-")[0] for p in f.split("/")) for f in found)
    clean_and_report(feed, f"{scratch}/once")
    clean_and_report(feed, f"{scratch}/again")
    monkeypatch.setitem(run.REPORTS, "top_products", lambda c: c.select(F.raise_error(F.lit("stopped")).alias("x")))
    with pytest.raises(Exception, match="stopped"):
        clean_and_report(feed, f"{scratch}/again")
    monkeypatch.undo()
    clean_and_report(feed, f"{scratch}/again")
    assert files(f"{scratch}/again") == files(f"{scratch}/once")
