"""Defect injection: exact counts, repeatable picks, the manifest and the round trip."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyclean.operators import clean as C
from tallyclean.operators import inject as G
from tallyclean.operators import quality as Q


@pytest.fixture(scope="module")
def source(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/order_lines_source.parquet")


def changed(a, b, col):
    j = a.select("row_id", F.col(col).alias("x")).join(b.select("row_id", F.col(col).alias("y")), "row_id")
    return j.where(~F.col("x").eqNullSafe(F.col("y"))).count()


def test_canonical_numbers_read_back_exactly(spark, source):
    text = G.render_canonical_text(source)
    j = source.select("row_id", "sales", "profit", "discount").join(
        text.select("row_id", F.col("sales").alias("ts"), F.col("profit").alias("tp"), F.col("discount").alias("td")), "row_id")
    bad = j.where((F.col("ts").cast("double") != F.col("sales")) | (F.col("tp").cast("double") != F.col("profit"))
                  | (F.col("td").cast("double") != F.col("discount")) | ~F.col("ts").contains(".")
                  | F.col("ts").contains("E"))
    assert bad.count() == 0


def test_exact_counts(spark, source):
    canonical = G.render_canonical_text(source)
    dirty = G.corrupt(canonical).where(F.col("row_id").isNotNull())
    once = dirty.dropDuplicates()
    assert dirty.count() == canonical.count() + 60
    assert changed(canonical, once, "quantity") == 45
    assert changed(canonical, once, "discount") == 30
    assert changed(canonical, once, "sales") == 110
    for col, n in [("order_id", 40), ("customer_id", 40), ("product_id", 40), ("ship_mode", 50),
                   ("category", 50), ("region", 50), ("order_date", 50), ("ship_date", 50)]:
        assert changed(canonical, once, col) == n, col
    assert once.where(F.col("sales").startswith("$")).count() == 50
    assert once.where(F.col("sales").startswith("-$")).count() == 0


def test_picks_ignore_partitioning(spark, source):
    a = sorted(G.draw_picks(G.render_canonical_text(source)).collect())
    b = sorted(G.draw_picks(G.render_canonical_text(source.repartition(7).orderBy(F.rand(3)))).collect())
    assert a == b


def test_pick_exact(spark, source):
    picks = G.pick(source, "row_id", 60, 42, "negative_sales", F.col("sales") > 0)
    assert picks.count() == 60 == picks.distinct().count()
    other = G.pick(source, "row_id", 60, 42, "other", F.col("sales") > 0)
    assert sorted(picks.collect()) != sorted(other.collect())
    n = source.count()
    assert G.pick(source, "row_id", n, 42, "all").count() == n
    with pytest.raises(ValueError):
        G.pick(source, "row_id", n + 1, 42, "too_many")


@pytest.mark.parametrize("n", [0, 500, 1001, 5000])
def test_large_draws_are_the_rows_of_smallest_hash(spark, source, n):
    where = F.col("sales") > 0
    expected = source.where(where).orderBy(G.draw_hash(7, "large", F.col("row_id"))).limit(n).select("row_id")
    picks = G.pick(source, "row_id", n, 7, "large", where)
    assert sorted(picks.collect()) == sorted(expected.collect())
    assert "Exchange" not in picks._jdf.queryExecution().toString()


def test_large_plan_counts(spark, source):
    plan = (G.Defect("negative_sales", "sales", "negate", 2000), G.Defect("currency_formatted_sales", "sales", "currency", 1500))
    dirty = G.corrupt(G.render_canonical_text(source), plan)
    assert dirty.where(F.col("sales").startswith("-")).count() == 2000
    assert dirty.where(F.col("sales").startswith("$")).count() == 1500


def test_null_markers_exact(spark, source):
    plan = G.plan_of("null_markers_customer_name", "null_markers_postal_code", "null_markers_state/province")
    canonical = G.render_canonical_text(source)
    dirty = G.corrupt(canonical, plan)
    for kind, col, n in [("null_markers_customer_name", "customer_name", 30), ("null_markers_postal_code", "postal_code", 30),
                         ("null_markers_state/province", "state_province", 25)]:
        picked = G.draw_picks(canonical, plan).where(F.col("kind") == kind).select("row_id")
        values = [r[0] for r in dirty.join(picked, "row_id").select(col).collect()]
        assert len(values) == n and set(values) <= {"NULL", "N/A", None}, kind


def test_too_few_eligible_fails(spark, source):
    small = source.limit(20)
    with pytest.raises(ValueError):
        G.make_dirty(small)


def test_manifest(spark, source):
    _, manifest = G.make_dirty(source)
    m = manifest.collect()[0]
    assert (m.seed, m.defect_types, m.defect_instances) == (42, 16, 700)
    assert m.dirty_rows == m.source_rows + 60 == source.count() + 60
    assert m.defects_by_type["null_markers_state/province"] == 25
    assert m.defects_by_type["whitespace_and_case_ship mode"] == 50


def test_round_trip(spark, source):
    canonical = G.render_canonical_text(source)
    got = {r.column_name: r.mismatches for r in G.round_trip(C.clean(canonical), C.clean(G.corrupt(canonical))).collect()}
    lossy = {"customer_name": 30, "postal_code": 30, "state_province": 25, "sales": 50}
    for name, n in got.items():
        assert n <= lossy.get(name, 0), name
    assert len(got) == 22


def test_detected_vs_injected(spark, source):
    dirty, _ = G.make_dirty(source)
    got = {r.defect_type: (r.injected, r.detected) for r in G.detected_vs_injected(Q.profile(dirty)).collect()}
    assert got["mixed_date_formats"][0] == 100 and got["whitespace_case_labels"][0] == 150
    assert got["malformed_order_id"][1] == 0
    assert got["duplicate_rows"] == (60, 60)


def test_by_rate_counts(spark, source):
    p = 0.005
    canonical = G.render_canonical_text(source)
    dirty = G.corrupt_by_rate(canonical, p)
    n = canonical.count()
    bound = 4 * math.sqrt(n * p * (1 - p))
    extra = dirty.count() - n
    assert abs(extra - n * p) <= bound
    once = dirty.dropDuplicates()
    assert abs(changed(canonical, once, "order_id") - n * p) <= bound
    assert sorted(dirty.collect()) == sorted(G.corrupt_by_rate(canonical.repartition(3), p).collect())


def test_canonical_numbers_are_shortest_text(spark, source):
    from decimal import Decimal

    def shortest(v: float) -> str:
        text = format(Decimal(repr(v)), "f")
        return text if "." in text else text + ".0"

    a = source.select("row_id", "sales", "profit", "discount", "postal_code").collect()
    b = {r.row_id: r for r in G.render_canonical_text(source).select("row_id", "sales", "profit", "discount", "postal_code").collect()}
    for r in a:
        for c in ["sales", "profit", "discount", "postal_code"]:
            if r[c] is None:
                assert b[r.row_id][c] is None
            else:
                assert b[r.row_id][c] == shortest(r[c]), (c, r[c])
