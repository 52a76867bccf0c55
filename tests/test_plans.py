"""Plan shape of the lazy query jobs: no Python UDF anywhere, every window partitioned,
pushed filters and pruned columns on the raw scan."""

from __future__ import annotations

import re

import pytest

from tallyclean.operators import clean as C
from tallyclean.operators import quality as Q
from tallyclean.operators import reports as A
from tallyclean.plans import jobs

LAZY = [
    "dq_negative_sales", "dq_duplicate_rows", "dq_summary_by_file",
    "filter_parseable_rows", "filter_valid_dates", "dedup_by_row_id", "normalize_labels", "parse_money",
    "check_primary_key", "check_not_null", "check_row_constraints", "post_clean_audit", "kpi_summary",
    "approx_kpi_summary", "top_products", "discount_performance",
    "monthly_trend", "approx_monthly_orders", "run_summary",
    "clean_idempotence", "render_canonical_text", "inject_defects_by_rate", "label_variants", "reject_summary",
]
# Jobs that publish their result are checked through the operators they run.
OPERATORS = {
    "profile": lambda raw: Q.profile(raw),
    "flagged_rows": lambda raw: Q.flagged_rows(raw),
    "sales_by_region": lambda raw: A.sales_by(C.clean(raw)),
    "profitability": lambda raw: A.profitability(C.clean(raw)),
    "business_summary": lambda raw: A.business_summary(raw, C.clean(raw)),
    "rejects": lambda raw: C.rejects(raw),
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_partitioned_windows(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_operators_without_python(spark, data_dir, name):
    raw = jobs.raw_table(spark, f"{data_dir}/sf0.001")
    plan = plan_of(OPERATORS[name](raw))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


def test_listing_reads_only_its_columns(spark, data_dir):
    plan = plan_of(jobs.dq_malformed_order_id(spark, f"{data_dir}/sf0.01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<row_id:bigint,order_id:string>" in scan


def test_profile_reads_only_checked_columns(spark, data_dir):
    plan = plan_of(Q.profile(jobs.raw_table(spark, f"{data_dir}/sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("product_name", "profit", "quantity", "discount", "city"):
        assert unused not in scan.split("ReadSchema")[1]
