"""Reports on hand-made clean rows: band edges, rounding ties, empty input."""

from __future__ import annotations

from decimal import Decimal

from rows import line, raw_df
from tallyclean.operators import clean as C
from tallyclean.operators import reports as A
from tallyclean.operators import quality as Q


def clean_of(spark, rows):
    return C.clean(raw_df(spark, rows))


def test_discount_bands_and_order(spark):
    rows = [line(0, discount="0"), line(1, discount="0.1"), line(2, discount="0.1001"), line(3, discount="0.2"),
            line(4, discount="0.2001"), line(5, discount="0.05")]
    got = [(r.discount_band, r.line_items) for r in A.discount_performance(clean_of(spark, rows)).collect()]
    assert got == [("No discount", 1), ("Low (0-10%)", 2), ("Medium (10-20%)", 2), ("High (>20%)", 1)]


def test_rounding_is_half_away_from_zero(spark):
    rows = [line(0, sales="0.005", profit="-0.005", ship_date="2024-03-01"),
            line(1, sales="0.010", profit="0.000", ship_date="2024-03-02")]
    k = A.kpi_summary(clean_of(spark, rows)).collect()[0]
    assert k.total_sales == Decimal("0.02") and k.total_profit == Decimal("-0.01")
    assert k.avg_fulfillment_days == Decimal("0.5")
    assert k.profit_margin_pct == Decimal("-33.33")


def test_mean_days_rounded_once(spark):
    # days 0, 0, 0, 1 -> mean 0.25 -> 0.3; an avg rounded twice would give 0.2 or 0.3 by luck
    rows = [line(i, ship_date="2024-03-01") for i in range(3)] + [line(3, ship_date="2024-03-02")]
    assert A.kpi_summary(clean_of(spark, rows)).collect()[0].avg_fulfillment_days == Decimal("0.3")


def test_empty_input(spark):
    empty = clean_of(spark, [])
    k = A.kpi_summary(empty).collect()
    assert len(k) == 1 and k[0].total_orders == 0 and k[0].unique_customers == 0 and k[0].total_sales is None
    for rep in (A.sales_by(empty), A.profitability(empty), A.top_products(empty), A.discount_performance(empty),
                A.monthly_trend(empty)):
        assert rep.count() == 0
    biz = A.business_summary(raw_df(spark, []), empty).collect()
    assert [r.metric_name for r in biz] == ["total_line_items", "total_profit", "total_sales"]
    assert biz[0].dirty_value == 0 and biz[0].relative_impact_pct is None and biz[1].dirty_value is None


def test_null_region_is_its_own_group(spark):
    rows = [line(0, region=None), line(1, region="West"), line(2, region="WEST")]
    got = {r.region: r.line_items for r in A.sales_by(clean_of(spark, rows)).collect()}
    assert got == {None: 1, "West": 2}


def test_orders_not_additive(spark):
    rows = [line(0, region="West"), line(1, region="East")]
    got = A.sales_by(clean_of(spark, rows)).collect()
    assert sum(r.orders for r in got) == 2
    assert A.kpi_summary(clean_of(spark, rows)).collect()[0].total_orders == 1


def test_top_products_limit_and_order(spark):
    rows = [line(i, product_name=f"P{i:02d}", sales=str(100 + i)) for i in range(15)]
    got = A.top_products(clean_of(spark, rows)).collect()
    assert [r.product_name for r in got] == [f"P{i:02d}" for i in range(14, 4, -1)]


def test_run_summary_dirty_sales(spark):
    rows = [line(0, sales="$1,000.50"), line(1, sales=" 1e3 "), line(2, sales=".5"), line(3, sales=None)]
    raw = raw_df(spark, rows)
    clean = C.clean(raw)
    s = A.run_summary(raw, clean, Q.profile(raw)).collect()[0]
    assert s.dirty_sales == Decimal("2001.00") and s.clean_rows == 1
    raw_bad = raw_df(spark, rows + [line(4, sales="abc")])
    assert A.run_summary(raw_bad, C.clean(raw_bad), Q.profile(raw_bad)).collect()[0].dirty_sales is None


def test_business_summary_skips_padded_dirty_values(spark):
    rows = [line(0, sales=" 12.5 "), line(1, sales="-10")]
    raw = raw_df(spark, rows)
    got = {r.metric_name: r for r in A.business_summary(raw, C.clean(raw)).collect()}
    assert got["total_sales"].dirty_value == Decimal("-10.0000")
    assert got["total_sales"].clean_value == Decimal("22.5000")
    assert got["total_sales"].absolute_impact == Decimal("-32.50")
    assert got["total_line_items"].relative_impact_pct == Decimal("0.00")


def test_approximate_counts_within_two_percent(spark, data_dir):
    from tallyclean.plans import jobs
    for folder in ["sf0.01", "odd"]:
        root = f"{data_dir}/{folder}"
        exact = jobs.kpi_summary(spark, root).collect()[0]
        approx = jobs.approx_kpi_summary(spark, root).collect()[0]
        for col in ["total_orders", "unique_customers", "average_order_value"]:
            assert abs(float(approx[col]) - float(exact[col])) <= 0.02 * float(exact[col])
        for col in ["total_sales", "total_profit", "profit_margin_pct", "total_units_sold", "avg_fulfillment_days"]:
            assert approx[col] == exact[col]
        months = {r.month: r for r in jobs.monthly_trend(spark, root).collect()}
        approx_months = jobs.approx_monthly_orders(spark, root).collect()
        assert sorted(r.month for r in approx_months) == sorted(months)
        for r in approx_months:
            m = months[r.month]
            assert abs(r.orders - m.orders) <= 0.02 * m.orders
            assert (r.line_items, r.total_sales, r.total_profit) == (m.line_items, m.total_sales, m.total_profit)


def test_approximate_kpis_on_empty_input(spark):
    k = A.kpi_summary(clean_of(spark, []), approximate=True).collect()[0]
    assert k.total_orders == 0 and k.unique_customers == 0 and k.total_sales is None
