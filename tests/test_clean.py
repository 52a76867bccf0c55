"""Cleaning on edge rows: what is kept, how it is repaired, what fails the job."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import line, raw_df
from tallyclean.operators import clean as C

CASES = {
    "base": {},
    "neg_sales": {"sales": "-100.50"},
    "currency": {"sales": "$1,349.85"},
    "neg_currency": {"sales": "-$5"},
    "currency_neg": {"sales": "$-5"},
    "double_minus": {"sales": "-1-2"},
    "half": {"sales": ".5"},
    "plus": {"sales": "+5"},
    "exp": {"sales": "1e3"},
    "null_sales": {"sales": None},
    "dot": {"sales": "5."},
    "five_places": {"sales": "1.00005"},
    "padded": {"sales": " 12.5 "},
    "profit_currency": {"profit": "-$1,000.5"},
    "negatives": {"quantity": "-3", "discount": "-0.1"},
    "qty_float": {"quantity": "3.0"},
    "no_discount": {"discount": "0"},
    "medium_edge": {"discount": "0.1001"},
    "high_edge": {"discount": "0.2001"},
    "marker": {"customer_name": "N/A"},
    "null_postal": {"postal_code": None},
    "float_postal": {"postal_code": "1234.0"},
    "alt_dates": {"order_date": "03/01/2024", "ship_date": "2024/03/05"},
    "wrong_order_alt": {"order_date": "2024/03/01"},
    "wrong_ship_alt": {"ship_date": "03/05/2024"},
    "ships_before": {"ship_date": "2024-02-29"},
    "same_day": {"ship_date": "2024-03-01"},
    "padded_mode": {"ship_mode": "  second class  "},
    "same_day_mode": {"ship_mode": "same-day"},
    "upper_region": {"region": "WEST"},
    "null_region": {"region": None},
    "padded_id": {"order_id": " us-2024-100001 "},
    "bad_ids": {"order_id": "2024-1", "customer_id": "A-1", "product_id": "X-1"},
    "negative_key": {"row_id": -1},
}
DROPPED = {"double_minus", "half", "plus", "exp", "null_sales", "qty_float", "wrong_order_alt", "wrong_ship_alt",
           "ships_before", "negative_key"}


@pytest.fixture(scope="module")
def edge(spark):
    rows = [line(i, **changes) for i, changes in enumerate(CASES.values())]
    names = {line(i)["row_id"]: n for i, n in enumerate(CASES)}
    # two identical rows, and two rows sharing one key where one has unparseable sales
    rows += [line(100), line(100), line(101), line(101, sales="abc"), line(102, row_id=None)]
    return raw_df(spark, rows), names


def test_kept_and_dropped(spark, edge):
    raw, names = edge
    kept = {r.row_id for r in C.clean(raw).collect()}
    expected = {k for k, n in names.items() if n not in DROPPED and k >= 0} | {9000000100, 9000000101}
    assert kept == expected


def test_repairs(spark, edge):
    raw, names = edge
    got = {names.get(r.row_id, r.row_id): r for r in C.clean(raw).collect()}
    assert got["neg_sales"].sales == Decimal("100.5000")
    assert got["currency"].sales == Decimal("1349.8500")
    assert got["neg_currency"].sales == Decimal("5.0000") and got["currency_neg"].sales == Decimal("5.0000")
    assert got["dot"].sales == Decimal("5.0000") and got["five_places"].sales == Decimal("1.0001")
    assert got["padded"].sales == Decimal("12.5000")
    assert got["profit_currency"].profit == Decimal("-1000.5000")
    assert (got["negatives"].quantity, got["negatives"].discount) == (3, Decimal("0.1000"))
    assert got["marker"].customer_name == "N/A" and got["null_postal"].postal_code is None
    assert got["float_postal"].postal_code == "1234" and got["base"].postal_code == "01234"
    assert (got["alt_dates"].order_date, got["alt_dates"].ship_date) == (dt.date(2024, 3, 1), dt.date(2024, 3, 5))
    assert got["same_day"].ship_date == dt.date(2024, 3, 1)
    assert got["padded_mode"].ship_mode == "Second Class" and got["same_day_mode"].ship_mode == "Same-Day"
    assert got["upper_region"].region == "West" and got["null_region"].region is None
    assert got["padded_id"].order_id == "US-2024-100001"
    assert (got["bad_ids"].order_id, got["bad_ids"].customer_id, got["bad_ids"].product_id) == ("2024-1", "A-1", "X-1")
    assert got["base"].product_name == 'Desk, 48" wide'
    assert got[9000000101].sales == Decimal("100.5000")


def test_rejects_partition_the_raw_rows(spark, edge):
    raw, names = edge
    rejects = C.rejects(raw)
    reasons = {}
    for r in rejects.collect():
        reasons.setdefault(names.get(r.row_id, r.row_id), []).append(r.reject_reason)
    assert reasons["half"] == ["unparseable"] and reasons["ships_before"] == ["bad_dates"]
    assert reasons["null_sales"] == ["unparseable"] and reasons["wrong_ship_alt"] == ["bad_dates"]
    assert reasons[9000000100] == ["duplicate"] and reasons[9000000101] == ["unparseable"]
    assert reasons[None] == ["unparseable"]
    assert rejects.count() + C.clean(raw).count() == raw.count()


def test_result_ignores_partitioning(spark, edge):
    raw, _ = edge
    a = sorted(C.clean(raw).collect())
    b = sorted(C.clean(raw.repartition(5).orderBy(F.rand(7))).collect())
    assert a == b


@pytest.mark.parametrize("changes", [{"order_date": "2024-02-30"}, {"discount": "100"}])
def test_impossible_values_fail(spark, changes):
    with pytest.raises(Exception):
        C.clean(raw_df(spark, [line(0, **changes)])).collect()


def test_hot_row_key(spark):
    # one key holding most rows: identical copies and variants of it
    rows = [line(0)] * 300 + [line(0, city=f"C{i:03d}") for i in range(100)] + [line(i) for i in range(1, 50)]
    raw = raw_df(spark, rows)
    clean = C.clean(raw.repartition(6))
    assert clean.count() == 50
    kept = [c.where(F.col("row_id") == 9000000000).first() for c in (clean, C.clean(raw.repartition(3)))]
    assert kept[0] == kept[1] and kept[0] in C.clean_rows(raw).collect()
    rejects = C.rejects(raw)
    assert rejects.count() == 399 and rejects.where(F.col("reject_reason") != "duplicate").count() == 0
    numbered = raw.withColumn("n", F.monotonically_increasing_id()).repartition(6)
    assert C.rejects(numbered, identity=["n"]).count() == 399


def test_overflow_behind_bad_dates_is_no_failure(spark):
    raw = raw_df(spark, [line(0), line(1, sales="9" * 30, ship_date="2020-01-01")])
    assert C.clean(raw).count() == 1
    assert [r.reject_reason for r in C.rejects(raw).collect()] == ["bad_dates"]


def test_reject_summary(spark, edge):
    raw, _ = edge
    got = {r.reject_reason: r.rows for r in C.reject_summary(C.rejects(raw), raw).collect()}
    reasons = [r.reject_reason for r in C.rejects(raw).collect()]
    assert got == {k: reasons.count(k) for k in set(reasons)}


def test_deduplication_reads_short_pieces(spark, scratch):
    """Tasks that sort their rows take few files each, however many files the table has."""
    raw_df(spark, [line(i) for i in range(400)]).repartition(200).write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    assert C.clean(raw).count() == 400
    assert raw.rdd.getNumPartitions() >= 20
