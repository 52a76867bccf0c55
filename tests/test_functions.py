"""Column builders on hand-made values, including the awkward ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyclean.functions import numbers as N
from tallyclean.functions import text as T
from tallyclean.functions.dates import parse_order_date, parse_ship_date


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case(spark):
    values = ["  same-day courier  ", "WEST", "a_b", "o'neil", "two-day air", "", None, "état-major", "a--b", "1st-class"]
    expected = ["Same-Day Courier", "West", "A_B", "O'Neil", "Two-Day Air", "", None, "État-Major", "A--B", "1st-Class"]
    assert one_col(spark, values, T.normalize_label) == expected


def test_title_case_twice_changes_nothing(spark):
    values = ["same-day courier", "o'neil", "x y-z", "ñandú_b"]
    once = one_col(spark, values, T.normalize_label)
    assert one_col(spark, once, T.normalize_label) == once


def test_trim_only_spaces(spark):
    assert one_col(spark, [" a\t ", " b ", None, "  "], T.strip_spaces) == ["a\t", " b", None, ""]


def test_postal_code(spark):
    assert one_col(spark, ["1234.0", "1234.0.0", " 01234 ", "N/A", None], T.normalize_postal) == [
        "1234", "1234.0", "01234", "N/A", None]


def test_ids(spark):
    assert one_col(spark, [" mt-880000001 ", "x-1", None], T.normalize_id) == ["MT-880000001", "X-1", None]


def test_null_markers(spark):
    values = ["N/A", " none ", "NULL", "", None, "n.a.", "\tna", "unknown", "Na"]
    assert one_col(spark, values, T.is_null_marker) == [True, True, True, True, True, False, False, False, True]


def test_money(spark):
    values = ["-100.50", "$1,349.85", "-$5", "$-5", "5.", "1.00005", " 12.5 ", "-$1,000.5", ".5", "+5", "1e3", "-1-2", "", None, "abc"]
    got = one_col(spark, values, lambda c: N.parse_money(c, absolute=False))
    assert got[:8] == [Decimal("-100.5000"), Decimal("1349.8500"), Decimal("-5.0000"), Decimal("-5.0000"),
                       Decimal("5.0000"), Decimal("1.0001"), Decimal("12.5000"), Decimal("-1000.5000")]
    assert got[8:] == [None] * 7
    assert one_col(spark, ["-$5"], lambda c: N.parse_money(c, absolute=True)) == [Decimal("5.0000")]


def test_money_overflow_fails(spark):
    with pytest.raises(Exception):
        one_col(spark, ["12345678901"], lambda c: N.parse_money(c, absolute=True))


def test_quantity_and_discount(spark):
    assert one_col(spark, ["-3", "0", "3.0", "+3", "", None, " 7 "], N.parse_quantity) == [3, 0, None, None, None, None, 7]
    assert one_col(spark, ["-0.1", "0.20005", "1.5", "x"], N.parse_discount) == [
        Decimal("0.1000"), Decimal("0.2001"), Decimal("1.5000"), None]
    with pytest.raises(Exception):
        one_col(spark, ["99.99995"], N.parse_discount)
    with pytest.raises(Exception):
        one_col(spark, ["3000000000"], N.parse_quantity)


def test_dates(spark):
    import datetime as dt
    assert one_col(spark, ["2024-03-01", " 03/01/2024 ", "2024/03/01", "", None], parse_order_date) == [
        dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None]
    assert one_col(spark, ["2024-03-05", "2024/03/05", "03/05/2024"], parse_ship_date) == [
        dt.date(2024, 3, 5), dt.date(2024, 3, 5), None]


@pytest.mark.parametrize("bad", ["2024-02-30", "13/01/2024", "2023-02-29"])
def test_impossible_date_fails(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad], parse_order_date)


def test_plain_double_text(spark):
    df = spark.createDataFrame([(v,) for v in [124.5, 0.0, 3932.0, 0.0001, 12345678.0, -2.5, None, 1349.845]], "v double")
    got = [r[0] for r in df.select(N.plain_double_text("v")).collect()]
    assert got == ["124.5", "0.0", "3932.0", "0.0001", "12345678.0", "-2.5", None, "1349.845"]
    assert all(float(g) == v for g, v in zip(got, [124.5, 0.0, 3932.0, 0.0001, 12345678.0, -2.5]) if g)


@pytest.mark.parametrize("value,fn", [
    ("2024-02-30", parse_order_date),
    ("12345678901", lambda c: N.parse_money(c, absolute=True)),
    ("3000000000", N.parse_quantity),
    ("100", N.parse_discount),
])
def test_impossible_values_fail_without_ansi_casts(spark, value, fn):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            one_col(spark, [value], fn)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
