"""Values at the edge of what the jobs accept: each has one defined answer. The rows are
made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyclean.functions.numbers import plain_double_text
from tallyclean.operators import clean as C
from tallyclean.operators.inject import _apply


@pytest.mark.parametrize("value, text", [
    (1.7763568394002505e-15, "0.0000000000000017763568394002505"), (0.00012345678901234567, "0.00012345678901234567"),
    (1e22, "10000000000000000000000.0"), (-2.5e-7, "-0.00000025"), (12345678.5, "12345678.5"), (124.50, "124.5"), (0.0, "0.0"),
])
def test_rendered_doubles_keep_every_digit(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(plain_double_text("x")).first()[0]
    assert got == text and float(got) == value


def test_currency_rounds_once(spark):
    row = spark.createDataFrame([("1349.8449999999998",)], "s string").select(_apply("currency", F.col("s"), 1, "k"))
    assert row.first()[0] == "$1,349.84"


def test_impossible_ship_date_fails_beside_an_empty_order_date(spark):
    rows = spark.createDataFrame([("", "2024-02-30")], "order_date string, ship_date string")
    with pytest.raises(Exception, match="2024-02-30"):
        C.keep_valid_dates(rows).collect()
