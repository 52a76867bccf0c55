"""The whole cleaning run: load the export feed, profile, clean, validate, report, export.

Each output is published whole or not at all (see ``sources.stage``), in this order:
raw table, quality summary, clean table (only if every constraint holds), the seven
reports, then the exports. The first failing step stops the run; a failed constraint
check publishes no clean table and no report. A rerun on the same input publishes new
versions that replace the previous run's for every reader, so a run stopped part way
and started again ends with exactly the outputs of one uninterrupted run.

Reports read the written clean table, so the cleaning work is done once per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.operators import clean as C
from tallyclean.operators import quality as Q
from tallyclean.operators import reports as A
from tallyclean.operators import validate as V
from tallyclean.operators.render import clean_as_text
from tallyclean.sources.feed import load_feed
from tallyclean.sources.files import write_csv
from tallyclean.sources.stage import publish, read_stage, save_stage

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpi_summary": A.kpi_summary,
    "sales_by_region": lambda c: A.sales_by(c, "region"),
    "profitability_by_category": A.profitability,
    "top_products": A.top_products,
    "discount_performance": A.discount_performance,
    "monthly_trend": A.monthly_trend,
}


def export_orders() -> dict:
    """Exported tables: output name -> sort order of the export."""
    return {
        "dq_summary": [F.col("defect_type").asc()],
        "business_summary": [F.col("metric_name").asc()],
        "kpi_summary": [],
        "sales_by_region": [F.col("total_sales").desc_nulls_first(), F.col("region").asc_nulls_last()],
        "profitability_by_category": [F.col("total_profit").asc_nulls_last(), F.col("category").asc_nulls_last(),
                                      F.col("sub_category").asc_nulls_last()],
    }


class RunStopped(RuntimeError):
    """Raised when a run is halted on purpose after a named step."""


def _export(spark: SparkSession, out: str, name: str, df: DataFrame, order, single_file: bool = True) -> None:
    def write(folder: str) -> None:
        write_csv(df, f"{folder}/{name}.csv", order_by=order or None, single_file=single_file)
    publish(spark, out, f"exports/{name}", write)


def clean_and_report(feed: DataFrame, out: str, halt_after: str | None = None) -> DataFrame:
    """Run every step over ``feed`` and publish under ``out``; returns the run summary,
    read from the published tables. ``halt_after`` stops the run after that step, to
    rehearse recovery."""
    spark = feed.sparkSession

    def step_done(step: str) -> None:
        if halt_after == step:
            raise RunStopped(f"run halted after {step}")

    save_stage(load_feed(feed), out, "raw")
    raw = read_stage(spark, out, "raw")
    step_done("raw")

    save_stage(Q.profile(raw), out, "dq_summary")
    dq = read_stage(spark, out, "dq_summary")
    step_done("dq_summary")

    save_stage(C.clean(raw), out, "clean_orders", check=V.enforce)
    clean = read_stage(spark, out, "clean_orders")
    step_done("clean_orders")

    tables = {"dq_summary": dq}
    for name, build in REPORTS.items():
        save_stage(build(clean), out, name)
        tables[name] = read_stage(spark, out, name)
    save_stage(A.business_summary(raw, clean), out, "business_summary")
    tables["business_summary"] = read_stage(spark, out, "business_summary")
    step_done("reports")

    # The clean table is exported as ordered part files (written in parallel, each with
    # the header); the small reports as one file each.
    _export(spark, out, "clean_orders", clean_as_text(clean), [F.col("row_id").asc()], single_file=False)
    for name, order in export_orders().items():
        _export(spark, out, name, tables[name], order)
    step_done("exports")

    save_stage(A.run_summary(raw, clean, dq), out, "run_summary")
    return read_stage(spark, out, "run_summary")
