"""Reports on customers over the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.operators.reports import TOTAL, exact_ratio


def customer_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    One row per cohort_month (of the customers' earliest order) and order_month that have a row
    in common: all customers of the cohort, those active in the month with their percentage,
    their orders and their exact sales. Rows without a customer are ignored.

    Lines are first summed per customer, month and order, inside the map tasks where they can,
    and only those sums are joined with the customers' first months.
    """
    orders = clean.where("customer_id is not null").groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("order_month"), "order_id").agg(F.sum("sales").alias("sales"))
    first = orders.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    active = orders.join(first, "customer_id").groupBy("cohort_month", "order_month").agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales"),
    )
    cohorts = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    percent = exact_ratio(F.col("active_customers").cast("decimal(20,0)") * 100, F.col("cohort_customers").cast("decimal(20,0)"), 2)
    return active.join(cohorts, "cohort_month").select(
        "cohort_month", "order_month", "cohort_customers", "active_customers", percent.cast(TOTAL).alias("retention_pct"),
        "orders", F.round("sales", 2).cast(TOTAL).alias("total_sales"),
    )


def customer_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose rows carry more than one region or more than one segment, with the
    distinct values of both in ascending order. Nulls are no values."""
    values = lambda c: F.sort_array(F.collect_set(c)).alias(f"{c}s")
    found = clean.where("customer_id is not null").groupBy("customer_id").agg(values("region"), values("segment"))
    return found.where((F.size("regions") > 1) | (F.size("segments") > 1))
