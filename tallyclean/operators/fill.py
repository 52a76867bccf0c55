"""Filling missing values from other rows that agree on them.

Cleaning keeps texts such as 'NULL' and 'N/A' as they are. Here a missing customer name, state or
postal code takes the value that most rows of the same customer or place carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.text import is_null_marker

#: Columns that can be filled, each with the columns in which two rows must agree.
FILLED_FROM = {
    "customer_name": ("customer_id",),
    "state_province": ("country_region", "city", "postal_code"),
    "postal_code": ("country_region", "city", "state_province"),
}


def _any_missing(columns) -> Column:
    return F.exists(F.array(*[is_null_marker(c) for c in columns]), lambda x: x)


def fill_missing(rows: DataFrame, sources: dict[str, tuple[str, ...]] = FILLED_FROM, key: str = "row_id") -> DataFrame:
    """``rows`` with their missing values filled, and the names of the filled columns.

    A missing value (null or a null marker) takes the value that more than half of the matching
    rows with a value carry, and is null if there is none. Rows match on the values before any
    filling; a row that lacks one of them matches nothing. ``key`` must be unique.

    Values are counted before they are shuffled, so a customer or place with very many rows
    sends one count per task. Only rows that lack a value are joined with anything.
    """
    cells = rows.select(key, F.explode(F.array(*[
        F.when(~_any_missing(by), F.struct(F.lit(c).alias("column"), F.array(*by).alias("match"), F.when(~is_null_marker(c), F.col(c)).alias("value")))
        for c, by in sources.items()])).alias("cell")).where("cell is not null").select(key, "cell.*")
    counts = cells.where("value is not null").groupBy("column", "match", "value").agg(F.count(F.lit(1)).alias("n"))
    agreed = counts.groupBy("column", "match").agg(F.max(F.struct("n", "value")).alias("most"), F.sum("n").alias("n")).where("2 * most.n > n")
    found = cells.where("value is null").select(key, "column", "match").join(agreed, ["column", "match"]).groupBy(key).agg(
        *[F.max(F.when(F.col("column") == c, F.col("most.value"))).alias(f"_{c}") for c in sources])
    complete = rows.where(~_any_missing(sources)).withColumn("filled_columns", F.array().cast("array<string>"))
    lacking = rows.where(_any_missing(sources)).join(found, key, "left")
    names = F.array_compact(F.array(*[F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in sources]))
    values = [F.when(is_null_marker(c), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in sources else F.col(c) for c in rows.columns]
    return complete.unionByName(lacking.select(*values, names.alias("filled_columns")))
