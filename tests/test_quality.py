"""Quality checks against a brute-force count in Python over the same rows."""

from __future__ import annotations

import re

from rows import line, raw_df
from tallyclean.operators import quality as Q

MDY = re.compile(r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
YMD = re.compile(r"[0-9]{4}/[0-9]{2}/[0-9]{2}")


def brute(rows: list[dict]) -> dict[str, int]:
    def t(v):
        return v.strip(" ") if v is not None else None

    def marker(v):
        return (t(v) if v is not None else "").lower() in {"", "null", "n/a", "na", "none"}

    def noisy(v):
        return v is not None and (t(v) != v or v == v.lower())

    def bad(v, p):
        return v is not None and not re.fullmatch(p, t(v).upper(), flags=re.S)

    out = dict.fromkeys(Q.DEFECT_TYPES, 0)
    for r in rows:
        s = t(r["sales"])
        out["negative_sales"] += bool(s and s.startswith("-") and re.fullmatch(r"[0-9]+\.?[0-9]*", re.sub(r"[$,\-]", "", s)))
        out["currency_formatted_sales"] += bool(s and s.startswith("$") and len(s) > 1)
        out["null_customer_name"] += marker(r["customer_name"])
        out["null_postal_code"] += marker(r["postal_code"])
        o, sh = t(r["order_date"]), t(r["ship_date"])
        out["mixed_date_formats"] += bool((o and MDY.fullmatch(o)) or (sh and YMD.fullmatch(sh)))
        out["whitespace_case_labels"] += any(noisy(r[c]) for c in ("ship_mode", "category", "region"))
        out["malformed_order_id"] += bad(r["order_id"], r"[A-Z]{2}-[0-9]{4}-[0-9]+")
        out["malformed_customer_id"] += bad(r["customer_id"], r"[A-Z]{2}-[0-9]+")
        out["malformed_product_id"] += bad(r["product_id"], r".{2,}-.{2}-[0-9]+")
    keys = [r["row_id"] for r in rows]
    out["duplicate_rows"] = len(keys) - len({k for k in keys if k is not None})
    return out


ROWS = [
    line(0), line(1, sales="-100.50"), line(2, sales="$1,349.85"), line(3, sales="-$5"), line(4, sales="$-5"),
    line(5, sales="-1-2"), line(6, sales="-"), line(7, sales="$"), line(8, sales="-.5"), line(9, sales=None),
    line(10, customer_name=" none "), line(11, customer_name="\tna"), line(12, customer_name=None),
    line(13, postal_code="1234.0"), line(14, postal_code="NULL"),
    line(15, order_date="02/30/2024"), line(16, ship_date="2024/03/05", order_date="03/01/2024"),
    line(17, order_date="2024/03/01"), line(18, ship_mode="  second class  "), line(19, region="WEST"),
    line(20, category=""), line(21, region="123"), line(22, ship_mode=None, category="x"),
    line(23, order_id=" av-2023-100523 "), line(24, order_id="AV-23-1"), line(25, order_id=""),
    line(26, customer_id="MT880000001"), line(27, customer_id=None), line(28, product_id="AB-CD-EF-12"),
    line(29, product_id="HOM-LA-X-1"), line(30, product_id="HOM-LA-"), line(31, product_id="ab-c\nd-1"),
    line(32), line(32), line(33, row_id=None), line(34, row_id=None),
    line(35, order_id="US-2024-1\n"),
]


def test_profile_matches_brute_force(spark):
    got = {r.defect_type: (r.issue_count, r.detected) for r in Q.profile(raw_df(spark, ROWS)).collect()}
    want = brute(ROWS)
    assert got == {k: (v, v) for k, v in want.items()}
    assert all(v > 0 for v in want.values())


def test_listings_and_flags_agree_with_profile(spark):
    raw = raw_df(spark, ROWS)
    prof = {r.defect_type: r.issue_count for r in Q.profile(raw).collect()}
    flags = {}
    for r in Q.flagged_rows(raw).collect():
        flags[r.defect_type] = flags.get(r.defect_type, 0) + 1
    for name in Q.ROW_CHECKS:
        assert Q.flagged(raw, name).count() == prof[name] == flags.get(name, 0)
    surplus = sum(r.surplus for r in Q.duplicate_keys(raw).collect())
    assert surplus == prof["duplicate_rows"]


def test_empty_input_gives_ten_zero_rows(spark):
    got = Q.profile(raw_df(spark, [])).collect()
    assert len(got) == 10 and all(r.issue_count == 0 and r.detected == 0 for r in got)


def test_one_scan(spark):
    plan = Q.profile(raw_df(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1 and "BatchEvalPython" not in plan


def test_label_variants_against_python(spark):
    rows = [line(0), line(1, ship_mode="  second class  "), line(2, ship_mode="second class"), line(3, region=None),
            line(4, region="WEST"), line(5)]
    got = {(r.column_name, r.raw_value): (r.normalized, r.rows) for r in Q.label_variants(raw_df(spark, rows)).collect()}
    assert got[("ship_mode", "Second Class")] == ("Second Class", 4)
    assert got[("ship_mode", "second class")] == ("Second Class", 1)
    assert got[("ship_mode", "  second class  ")] == ("Second Class", 1)
    assert got[("region", None)] == (None, 1) and got[("region", "WEST")] == ("West", 1)
    assert sum(v[1] for k, v in got.items() if k[0] == "segment") == len(rows)
