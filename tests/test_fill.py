"""Missing values filled from agreeing rows, against a plain loop over all rows."""

from __future__ import annotations

from collections import Counter

from rows import line, raw_df
from tallyclean.operators import clean as C
from tallyclean.operators.fill import FILLED_FROM, fill_missing
from tallyclean.schema import NULL_MARKERS


def missing(value) -> bool:
    return value is None or value.strip(" ").lower() in NULL_MARKERS


def filled(rows: list[dict]) -> set[tuple]:
    counts: dict[tuple, Counter] = {}
    match = lambda r, c: (c, *(r[m] for m in FILLED_FROM[c]))
    for r in rows:
        for c in FILLED_FROM:
            if not missing(r[c]):
                counts.setdefault(match(r, c), Counter())[r[c]] += 1
    out = set()
    for r in rows:
        new, names = dict(r), []
        for c, by in FILLED_FROM.items():
            if missing(r[c]):
                found = counts.get(match(r, c), Counter()) if not any(missing(r[m]) for m in by) else Counter()
                new[c] = next((v for v, n in found.items() if 2 * n > found.total()), None)
                names += [c] if new[c] is not None else []
        out.add((*new.values(), tuple(names)))
    return out


def compare(rows) -> None:
    got = [(*r[:-1], tuple(r[-1])) for r in map(tuple, fill_missing(rows).collect())]
    assert len(got) == rows.count() and set(got) == filled([r.asDict() for r in rows.collect()])


def test_ties_markers_and_chains(spark):
    """Made-up lines: a tie fills nothing, and no value is filled from one that was itself filled."""
    names = ["Ann", "Ann", "Bob", "N/A", " null ", None]
    rows = [line(i, customer_name=n) for i, n in enumerate(names)]
    rows += [line(10 + i, customer_id="CD-2", customer_name=n) for i, n in enumerate(["Ann", "Bob", "none"])]
    rows += [line(20, customer_id="na", customer_name="Eve"), line(21, customer_id="na", customer_name=""), line(22, customer_id=None, customer_name=None)]
    rows += [line(30, city="Beta", postal_code="7", state_province="na"), line(31, city="Beta", postal_code="NULL", state_province="South"),
             line(32, city="Beta", postal_code="7", state_province="South"), line(33, city="Beta", postal_code=None, state_province=None)]
    compare(C.clean_rows(raw_df(spark, rows)))


def test_no_rows(spark):
    assert fill_missing(C.clean_rows(raw_df(spark, []))).count() == 0
