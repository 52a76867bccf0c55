"""Sales reports over the clean table, and the dirty-against-clean reconciliation.

Shared measures: ``orders`` is a distinct count of order_id (not additive across groups,
since an order can span them); ``line_items`` counts rows; sums are exact decimals
rounded to two places half away from zero; the margin divides the unrounded sums.
Every report is one aggregate with partial (map-side) combining, so hot groups are
pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.schema import SIGNED_NUMBER

TOTAL = "decimal(38,2)"
ONE_PLACE = "decimal(38,1)"
EXACT = "decimal(38,4)"


def exact_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded once, half away from zero, to ``places`` decimals; null when
    ``den`` is zero or null.

    Both sides are exact decimals with at most four places (sums of amounts, counts), so
    they are scaled to whole numbers and divided as integers: no intermediate rounding,
    whatever the table size.
    """
    n = (num * 10000).cast("decimal(38,0)") * (10 ** places)
    d = (den * 10000).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = (F.signum(n) * F.signum(d)).cast("bigint") * q
    return F.when(d != 0, (signed.cast("decimal(38,0)") / (10 ** places)).cast(f"decimal(38,{places})"))


def _margin(profit: Column, sales: Column) -> Column:
    """100 x profit / sales to two places, null if sales sum to zero."""
    return exact_ratio(profit * 100, sales, 2).cast(TOTAL)


def _money(total: Column) -> Column:
    return F.round(total, 2).cast(TOTAL)


def _measures(with_margin: bool = True, with_orders: bool = True) -> list[Column]:
    cols = []
    if with_orders:
        cols.append(F.count_distinct("order_id").cast("bigint").alias("orders"))
    cols += [
        F.count(F.lit(1)).cast("bigint").alias("line_items"),
        _money(F.sum("sales")).alias("total_sales"),
        _money(F.sum("profit")).alias("total_profit"),
    ]
    if with_margin:
        cols.append(_margin(F.sum("profit"), F.sum("sales")).alias("profit_margin_pct"))
    return cols


# HyperLogLog sketch size (log2 of buckets) for approximate distinct counts: a relative
# standard error near 0.4%, so a 2% bound holds with a wide margin.
SKETCH_LG_K = 16
# Spread of the first sketch-merge level: map tasks' sketches are merged in this many
# groups before the final merge, so no single task merges one sketch per input split.
SKETCH_FANOUT = 256


def _kpi_from(agg: DataFrame) -> DataFrame:
    return agg.select(
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        _money(F.col("_sales")).alias("total_sales"),
        _money(F.col("_profit")).alias("total_profit"),
        _margin(F.col("_profit"), F.col("_sales")).alias("profit_margin_pct"),
        exact_ratio(F.col("_sales"), F.col("total_orders"), 2).cast(TOTAL).alias("average_order_value"),
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        exact_ratio(F.col("_days"), F.col("_lines"), 1).cast(ONE_PLACE).alias("avg_fulfillment_days"),
    )


def _days() -> Column:
    return F.datediff(F.col("ship_date"), F.col("order_date")).cast("decimal(20,0)")


def kpi_summary(clean: DataFrame, approximate: bool = False) -> DataFrame:
    """One row of headline figures.

    With ``approximate``, the distinct orders and customers come from mergeable
    HyperLogLog sketches, merged in two levels, instead of shuffling every distinct key;
    all other figures stay exact.
    """
    if not approximate:
        agg = clean.agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("sales").alias("_sales"),
            F.sum("profit").alias("_profit"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum(_days()).alias("_days"),
            F.count(_days()).alias("_lines"),
        )
        return _kpi_from(agg)
    first = clean.groupBy((F.spark_partition_id() % SKETCH_FANOUT).alias("_g")).agg(
        F.hll_sketch_agg("order_id", SKETCH_LG_K).alias("_o"),
        F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("_c"),
        F.sum("sales").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.sum("quantity").alias("_units"),
        F.sum(_days()).alias("_days"),
        F.count(_days()).alias("_lines"),
    )
    agg = first.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_o")), F.lit(0)).alias("total_orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_c")), F.lit(0)).alias("unique_customers"),
        F.sum("_sales").alias("_sales"),
        F.sum("_profit").alias("_profit"),
        F.sum("_units").alias("total_units_sold"),
        F.sum("_days").alias("_days"),
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("_lines"),
    )
    return _kpi_from(agg)


def sales_by(clean: DataFrame, key: str = "region") -> DataFrame:
    """The five shared measures per value of ``key``, by rounded sales descending."""
    return (
        clean.groupBy(key).agg(*_measures())
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col(key).asc_nulls_last())
    )


def profitability(clean: DataFrame, dims: tuple[str, ...] = ("category", "sub_category")) -> DataFrame:
    """The shared measures plus the unweighted mean discount (x100, one place) per group,
    by rounded profit ascending."""
    avg_discount = exact_ratio(F.sum("discount") * 100, F.count("discount"), 1).cast(ONE_PLACE)
    return (
        clean.groupBy(*dims).agg(*_measures(), avg_discount.alias("avg_discount_pct"))
        .orderBy(F.col("total_profit").asc_nulls_last(), *[F.col(d).asc_nulls_last() for d in dims])
    )


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (product_name, sub_category) groups with the highest rounded sales.

    Ties at the cut are broken by the group keys. Spark plans a per-partition top-k
    before the single final merge, so only k rows per partition travel.
    """
    return (
        clean.groupBy("product_name", "sub_category").agg(*_measures(with_margin=False))
        .orderBy(F.col("total_sales").desc_nulls_last(),
                 F.col("product_name").asc_nulls_last(), F.col("sub_category").asc_nulls_last())
        .limit(k)
    )


# Discount bands as (label, inclusive upper bound); the last band takes everything above.
DISCOUNT_BANDS = [
    ("No discount", "0"),
    ("Low (0-10%)", "0.10"),
    ("Medium (10-20%)", "0.20"),
]
TOP_BAND = "High (>20%)"


def discount_band(c: Column) -> Column:
    label = None
    for i, (name, upper) in enumerate(DISCOUNT_BANDS):
        cond = (c == F.lit(upper).cast("decimal(6,4)")) if i == 0 else (c <= F.lit(upper).cast("decimal(6,4)"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(TOP_BAND))


def discount_performance(clean: DataFrame) -> DataFrame:
    """Lines, sales, profit and margin per discount band, ordered by each band's smallest
    discount (not output). Empty bands are absent."""
    return (
        clean.groupBy(discount_band(F.col("discount")).alias("discount_band"))
        .agg(*_measures(with_orders=False), F.min("discount").alias("_min"))
        .orderBy(F.col("_min").asc_nulls_last())
        .drop("_min")
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Orders, lines, sales and profit per 'yyyy-MM' of the order date, ascending."""
    return (
        clean.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(*_measures(with_margin=False))
        .orderBy("month")
    )


def approx_monthly_orders(clean: DataFrame) -> DataFrame:
    """monthly_trend with approximate distinct orders and customers per month.

    Sketches are merged first per (month, map-task group) and then per month, so a month
    holding most of the rows is still merged by many tasks.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    first = clean.groupBy(month, (F.spark_partition_id() % SKETCH_FANOUT).alias("_g")).agg(
        F.hll_sketch_agg("order_id", SKETCH_LG_K).alias("_o"),
        F.hll_sketch_agg("customer_id", SKETCH_LG_K).alias("_c"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("sales").alias("_s"),
        F.sum("profit").alias("_p"),
    )
    return (
        first.groupBy("month").agg(
            F.hll_sketch_estimate(F.hll_union_agg("_o")).cast("bigint").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("_c")).cast("bigint").alias("customers"),
            F.sum("_n").cast("bigint").alias("line_items"),
            _money(F.sum("_s")).alias("total_sales"),
            _money(F.sum("_p")).alias("total_profit"),
        )
        .orderBy("month")
    )


def dirty_amount(name: str) -> Column:
    """Raw amount without '$' and ',', untrimmed, when it is a plain signed number."""
    digits = F.translate(F.col(name), "$,", "")
    return F.when(digits.rlike(SIGNED_NUMBER), digits.cast("decimal(38,4)"))


def business_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Dirty against clean: line items, profit and sales with absolute and relative impact.

    Each side is one aggregate row; the two rows are joined (both hold exactly one row,
    so the broadcast is bounded) and turned into three metric rows.
    """
    dirty = raw.agg(
        F.count(F.lit(1)).cast(EXACT).alias("d_total_line_items"),
        F.sum(dirty_amount("profit")).cast(EXACT).alias("d_total_profit"),
        F.sum(dirty_amount("sales")).cast(EXACT).alias("d_total_sales"),
    )
    cleaned = clean.agg(
        F.count(F.lit(1)).cast(EXACT).alias("c_total_line_items"),
        F.sum("profit").cast(EXACT).alias("c_total_profit"),
        F.sum("sales").cast(EXACT).alias("c_total_sales"),
    )
    metrics = ["total_line_items", "total_profit", "total_sales"]
    both = dirty.crossJoin(F.broadcast(cleaned))
    rows = both.select(
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric_name"), F.col(f"d_{m}").alias("dirty_value"),
                     F.col(f"c_{m}").alias("clean_value"))
            for m in metrics
        ]))
    )
    diff = F.col("dirty_value") - F.col("clean_value")
    return rows.select(
        "metric_name",
        "dirty_value",
        "clean_value",
        F.round(diff, 2).cast(TOTAL).alias("absolute_impact"),
        exact_ratio(diff * 100, F.col("clean_value"), 2).cast(TOTAL).alias("relative_impact_pct"),
    ).orderBy("metric_name")


# Numbers as a general numeric parser reads them: optional spaces and sign, digits with
# at most one point, an optional exponent, optional spaces.
GENERAL_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def run_summary(raw: DataFrame, clean: DataFrame, dq: DataFrame) -> DataFrame:
    """Closing totals of a run: clean lines and orders, issues found, dirty and clean sales.

    Dirty sales read every non-null raw sales value without '$' and ','; if any is not a
    number the dirty total is null.
    """
    digits = F.translate(F.col("sales"), "$,", "")
    is_number = digits.rlike(GENERAL_NUMBER)
    dirty = raw.agg(
        F.sum(F.when(is_number, F.trim(digits).cast("decimal(38,7)"))).alias("_dirty"),
        F.count_if(F.col("sales").isNotNull() & ~is_number).alias("_bad"),
    ).select(F.when(F.col("_bad") == 0, _money(F.col("_dirty"))).cast(TOTAL).alias("dirty_sales"))
    cleaned = clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
        F.count_distinct("order_id").cast("bigint").alias("clean_orders"),
        _money(F.sum("sales")).alias("clean_sales"),
    )
    issues = dq.agg(F.sum("issue_count").cast("bigint").alias("dq_issues"))
    return cleaned.crossJoin(F.broadcast(issues)).crossJoin(F.broadcast(dirty)).select(
        "clean_rows", "clean_orders", "dq_issues", "dirty_sales", "clean_sales"
    )


__all__ = [
    "kpi_summary", "sales_by", "profitability", "top_products", "discount_performance",
    "monthly_trend", "approx_monthly_orders", "business_summary", "run_summary",
]
