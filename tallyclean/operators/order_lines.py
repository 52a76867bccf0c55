"""Findings about order lines that single columns do not show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.schema import TEXT_COLUMNS


def double_entered(rows: DataFrame) -> DataFrame:
    """Lines found under several row ids among the repaired ``rows``: their row ids, order,
    product, quantity and sales, and the sales counted too often.

    Rows are the same line when all columns but row_id are equal. Copies under one row_id are
    combined inside the map tasks and count once.
    """
    lines = rows.select("row_id", *TEXT_COLUMNS).distinct().groupBy(*TEXT_COLUMNS).agg(F.sort_array(F.collect_set("row_id")).alias("row_ids"))
    surplus = (F.col("sales") * (F.size("row_ids") - 1)).cast("decimal(38,4)")
    return lines.where(F.size("row_ids") > 1).select("row_ids", "order_id", "product_id", "quantity", "sales", surplus.alias("surplus_sales"))


def bought_together(rows: DataFrame) -> DataFrame:
    """Pairs of different products held by one order: the orders with both, with either, and how
    much more often they meet than by chance (lift).

    Each order's distinct products are paired within the order, which holds a basket, not a share
    of the table; the pairs are counted in map tasks first.
    """
    baskets = rows.where("order_id is not null and product_id is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    products = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    place = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    rest = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = place.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = baskets.agg(F.count(F.lit(1)).alias("all"))  # one row
    lift = F.col("orders_together").cast("double") * F.col("all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(products.toDF("product_a", "orders_a"), "product_a").join(products.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
