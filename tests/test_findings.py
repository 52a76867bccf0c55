"""Reports that explain the data: changed cells, impact of defects, customers, repeated lines,
baskets. The rows are made up for these tests."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from rows import line, raw_df
from tallyclean.operators import clean as C
from tallyclean.operators import customers, order_lines, reports
from tallyclean.operators.change_log import change_log
from tallyclean.operators.sales_impact import sales_impact_by_defect


def test_every_changed_cell_is_logged(spark):
    rows = [
        line(0), line(1, sales="4.5", profit="-10.25", discount="0.20", quantity="2"), line(2, sales="-4.5", quantity="-3"),
        line(3, sales=" 4.5", discount="$0.2") | {"discount": " 0.2"}, line(4, sales="$4.50", profit="1.23456"), line(4, sales="$4.50", profit="1.23456"),
        line(4, sales="5", city=" Beta "), line(5, region="WEST", order_date="03/01/2024", postal_code="12.0"), line(6, sales="4.50000000", quantity="007"),
        line(7, sales="abc", region="WEST"), line(8, ship_date="2020-01-01", region="WEST"), line(9, region=None, state_province="N/A", product_name="café "),
    ]
    got = Counter(map(tuple, change_log(raw_df(spark, rows)).collect()))
    key = lambda i: line(i)["row_id"]
    assert got == Counter([
        (key(2), "sales", "-4.5", "4.5000"), (key(2), "quantity", "-3", "3"), (key(3), "sales", " 4.5", "4.5000"),
        (key(3), "discount", " 0.2", "0.2000"), (key(4), "sales", "$4.50", "4.5000"), (key(4), "profit", "1.23456", "1.2346"),
        (key(4), "city", " Beta ", "Beta"), (key(5), "region", "WEST", "West"), (key(5), "order_date", "03/01/2024", "2024-03-01"),
        (key(5), "postal_code", "12.0", "12"), (key(9), "product_name", "café ", "café"),
    ])


def test_impacts_of_single_rows(spark):
    rows = [
        line(0, sales="10"), line(1, sales="-10"), line(2, sales=" 7"), line(3, sales="$1,000"), line(4, sales="1e3"), line(5, sales="3", quantity="x"),
        line(6, sales="20", ship_date="2020-01-01"), line(7, sales="-5"), line(7, sales="5"), line(8, sales="8"), line(8, sales="8"), line(8, sales=" 8"),
        line(9, row_id=None, sales="2"),
    ]
    got = {r.defect: (r.raw_rows, r.sales_impact) for r in sales_impact_by_defect(raw_df(spark, rows)).collect()}
    assert got == {
        "unparseable": (3, Decimal(5)), "bad_dates": (1, Decimal(20)), "duplicate": (3, Decimal(3)),
        "padded_sales": (1, Decimal(-7)), "negative_sales": (1, Decimal(-20)),
    }
    assert all(r.raw_rows == r.sales_impact == 0 for r in sales_impact_by_defect(raw_df(spark, [])).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_impacts_add_up_to_the_gap(spark, data_dir, folder):
    raw = spark.read.parquet(f"{data_dir}/{folder}/order_lines_raw.parquet")
    impact = {r.defect: r for r in sales_impact_by_defect(raw).collect()}
    total = {r.metric_name: r for r in reports.business_summary(raw, C.clean(raw)).collect()}["total_sales"]
    assert sum(r.sales_impact for r in impact.values()) == total.dirty_value - total.clean_value
    rejected = Counter(r.reject_reason for r in C.rejects(raw).collect())
    assert {d: impact[d].raw_rows for d in ("unparseable", "bad_dates", "duplicate")} == {d: rejected[d] for d in ("unparseable", "bad_dates", "duplicate")}


def test_retention_keeps_every_month_whole(spark, data_dir):
    clean = C.clean(spark.read.parquet(f"{data_dir}/sf0.01/order_lines_raw.parquet"))
    got = customers.customer_retention(clean).collect()
    active = defaultdict(int)
    for r in got:
        active[r.order_month] += r.active_customers
        assert r.order_month >= r.cohort_month and (r.order_month > r.cohort_month or r.retention_pct == 100)
    month = F.date_format("order_date", "yyyy-MM").alias("m")
    assert active == {r.m: r.n for r in clean.groupBy(month).agg(F.count_distinct("customer_id").alias("n")).collect()}


def test_lines_entered_twice(spark):
    rows = [line(0), line(0), line(1, sales="-100.50", region=" west "), line(2, city="Beta"), line(3, city="Beta", region=None), line(4, region=None), line(5, region=None)]
    got = order_lines.double_entered(C.clean_rows(raw_df(spark, rows))).collect()
    key = lambda i: line(i)["row_id"]
    assert sorted((r.row_ids, r.surplus_sales) for r in got) == [([key(0), key(1)], Decimal("100.5")), ([key(4), key(5)], Decimal("100.5"))]


def test_baskets_by_hand(spark):
    orders = {"US-1": "ABC", "US-2": "AB", "US-3": "A", "US-4": "BD", "US-5": "AAB"}
    rows = [line(n, order_id=f" {o.lower()}", product_id=p) for n, (o, p) in enumerate((o, p) for o, ps in orders.items() for p in ps)]
    rows += [line(90, order_id=None, product_id="A"), line(91, order_id="US-3", product_id=None)]
    sets = [set(p) for p in orders.values()]
    single, both = Counter(p for s in sets for p in s), Counter(c for s in sets for c in combinations(sorted(s), 2))
    want = {(a, b, n, single[a], single[b], n * 5 / (single[a] * single[b])) for (a, b), n in both.items()}
    assert {tuple(r) for r in order_lines.bought_together(C.clean_rows(raw_df(spark, rows))).collect()} == want


def test_conflicts(spark):
    rows = [line(0), line(1, region="EAST "), line(2, customer_id="B-1"), line(3, customer_id="b-1", region=" west"), line(4, customer_id="C-1", region=None),
            line(5, customer_id="C-1", region=None, segment="x"), line(6, customer_id=None, region="q")]
    assert set(rows_of(customers.customer_conflicts(C.clean(raw_df(spark, rows))))) == {
        ("AB-10001", ("East", "West"), ("Retail",)), ("C-1", (), ("Retail", "X"))}
