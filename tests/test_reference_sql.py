"""Every query with reference SQL returns exactly the rows that SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from tallyclean.operators.reference_sql import available, reference_sql
from tallyclean.plans import jobs
from helpers import duck_rows, rows_of, same_multiset

TABLES = ["order_lines_raw", "order_lines_source", "feed_records"]
ORDERED = {"sales_by_region", "profitability_by_category", "top_products", "discount_performance",
           "monthly_trend", "business_summary"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    # The published clean table refuses to exist when constraints break (the odd rows
    # hold null order ids), so its rows are compared before the gate.
    gated = {"clean_order_lines": jobs.clean_table, "stage_refresh": jobs.clean_table}
    if folder == "odd" and name in gated:
        df = gated[name](spark, root)
    else:
        df = jobs.clean_table(spark, root) if name == "clean_order_lines" else getattr(jobs, name)(spark, root)
    cols, expected = duck_rows(reference_sql(name), {t: f"{root}/{t}.parquet" for t in TABLES})
    assert df.columns == cols
    got = rows_of(df)
    ok, why = same_multiset(got, expected)
    assert ok, why
    if name in ORDERED:
        assert got == expected
