"""Column builders against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyclean.functions import numbers as N
from tallyclean.functions import text as T
from tallyclean.functions.dates import parse_order_date

LABEL_CHARS = "abcXYZ09 -'_.éÉñß"
MONEY_CHARS = "0123456789.-$, "


def title_case_py(value: str) -> str:
    out, prev_word = [], False
    for ch in value.strip(" ").lower():
        word = ch.isalnum()
        out.append(ch.upper() if word and not prev_word else ch)
        prev_word = word
    return "".join(out)


def money_py(value: str, absolute: bool):
    digits = value.replace("$", "").replace(",", "").strip(" ")
    if not re.fullmatch(r"-?[0-9]+\.?[0-9]*", digits):
        return None
    number = Decimal(digits).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return abs(number) if absolute else number


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", fn(F.col("v"))).collect())]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=LABEL_CHARS, max_size=14), min_size=50, max_size=80))
def test_title_case_matches_python(spark, values):
    assert spark_values(spark, values, T.normalize_label) == [title_case_py(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=MONEY_CHARS, max_size=9), min_size=50, max_size=80))
def test_money_matches_python(spark, values):
    assert spark_values(spark, values, lambda c: N.parse_money(c, absolute=False)) == [money_py(v, False) for v in values]
    assert spark_values(spark, values, lambda c: N.parse_money(c, absolute=True)) == [money_py(v, True) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates().map(lambda d: (d, d.strftime("%m/%d/%Y"), d.isoformat())), min_size=20, max_size=40))
def test_dates_round_trip(spark, triples):
    from datetime import date
    triples = [t for t in triples if t[0] >= date(1000, 1, 1)]
    assert spark_values(spark, [t[1] for t in triples], parse_order_date) == [t[0] for t in triples]
    assert spark_values(spark, [t[2] for t in triples], parse_order_date) == [t[0] for t in triples]
