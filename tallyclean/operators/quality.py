"""Quality profiling of the raw line table.

Nine row-level checks are predicates over the raw text columns; the tenth counts surplus
rows per row key. Checks count rows, not cells, and a null tested value never counts
unless the check says so. All ten counts come from one scan and one aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.text import is_null_marker
from tallyclean.schema import (
    CUSTOMER_ID,
    MDY_DATE,
    ORDER_ID,
    PRODUCT_ID,
    UNSIGNED_NUMBER,
    YMD_DATE,
)


def negative_sales() -> Column:
    """Trimmed sales starts with '-' and, without '$', ',' and '-', is an unsigned number."""
    t = F.trim(F.col("sales"))
    return t.startswith("-") & F.translate(t, "$,-", "").rlike(UNSIGNED_NUMBER)


def currency_formatted_sales() -> Column:
    """Trimmed sales is '$' followed by at least one character."""
    t = F.trim(F.col("sales"))
    return t.startswith("$") & (F.length(t) > 1)


def null_customer_name() -> Column:
    return is_null_marker("customer_name")


def null_postal_code() -> Column:
    return is_null_marker("postal_code")


def mixed_date_formats() -> Column:
    """Order date shaped month/day/year or ship date shaped year/month/day."""
    return F.trim(F.col("order_date")).rlike(MDY_DATE) | F.trim(F.col("ship_date")).rlike(YMD_DATE)


def _noisy_label(name: str) -> Column:
    c = F.col(name)
    return (F.trim(c) != c) | (c == F.lower(c))


def whitespace_case_labels() -> Column:
    """Any of ship mode, category or region is padded or equals its own lowercase."""
    return _noisy_label("ship_mode") | _noisy_label("category") | _noisy_label("region")


def _malformed(name: str, pattern: str) -> Column:
    return ~F.upper(F.trim(F.col(name))).rlike(pattern)


def malformed_order_id() -> Column:
    return _malformed("order_id", ORDER_ID)


def malformed_customer_id() -> Column:
    return _malformed("customer_id", CUSTOMER_ID)


def malformed_product_id() -> Column:
    return _malformed("product_id", PRODUCT_ID)


# The nine row-level checks: defect type -> (predicate builder, columns listed with the row).
ROW_CHECKS: dict[str, tuple[Callable[[], Column], list[str]]] = {
    "negative_sales": (negative_sales, ["sales"]),
    "currency_formatted_sales": (currency_formatted_sales, ["sales"]),
    "null_customer_name": (null_customer_name, ["customer_name"]),
    "null_postal_code": (null_postal_code, ["postal_code"]),
    "mixed_date_formats": (mixed_date_formats, ["order_date", "ship_date"]),
    "whitespace_case_labels": (whitespace_case_labels, ["ship_mode", "category", "region"]),
    "malformed_order_id": (malformed_order_id, ["order_id"]),
    "malformed_customer_id": (malformed_customer_id, ["customer_id"]),
    "malformed_product_id": (malformed_product_id, ["product_id"]),
}

DEFECT_TYPES = list(ROW_CHECKS) + ["duplicate_rows"]


def flagged(raw: DataFrame, defect_type: str) -> DataFrame:
    """The raw rows one check flags, repeats kept, with row_id and the tested values."""
    predicate, cols = ROW_CHECKS[defect_type]
    return raw.where(predicate()).select("row_id", *cols)


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Row keys held by two or more raw rows, plus the null key when present.

    ``surplus`` is copies minus one, except for the null key where every row is surplus.
    One partial-then-final aggregate on row_id, so a hot key is combined map-side.
    """
    counts = raw.groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("row_id").isNull() | (F.col("copies") > 1)).select(
        "row_id",
        "copies",
        F.when(F.col("row_id").isNull(), F.col("copies")).otherwise(F.col("copies") - 1).alias("surplus"),
    )


def flagged_rows(raw: DataFrame) -> DataFrame:
    """Every (row, check) pair flagged by the nine row-level checks, in one scan.

    Each row carries an array of the checks it fails, which is exploded; rows with no
    flag produce nothing.
    """
    names = list(ROW_CHECKS)
    flags = F.array(*[F.when(ROW_CHECKS[n][0](), F.lit(n)) for n in names])
    return (
        raw.select("row_id", F.filter(flags, lambda x: x.isNotNull()).alias("_flags"))
        .select("row_id", F.explode("_flags").alias("defect_type"))
    )


def _count_aggs(is_row: Column | None = None) -> list[Column]:
    aggs = []
    for name, (predicate, _) in ROW_CHECKS.items():
        cond = predicate() if is_row is None else (is_row & predicate())
        aggs.append(F.count_if(cond).alias(name))
    rows = F.count(F.lit(1)) if is_row is None else F.count_if(is_row)
    aggs.append((rows - F.count_distinct("row_id")).alias("duplicate_rows"))
    return aggs


def _stack(wide: DataFrame, keys: list[str]) -> DataFrame:
    long = wide.unpivot(keys, DEFECT_TYPES, "defect_type", "issue_count")
    return long.select(*keys, "defect_type", F.col("issue_count").cast("bigint").alias("issue_count"))


def profile(raw: DataFrame) -> DataFrame:
    """Ten rows (defect_type, issue_count, detected) from one scan of the raw table."""
    wide = raw.agg(*_count_aggs())
    long = _stack(wide, [])
    return long.select("defect_type", "issue_count", F.col("issue_count").alias("detected"))


def profile_by(raw: DataFrame, key: str, is_row: str | None = None) -> DataFrame:
    """The ten counts per value of ``key``. With ``is_row``, rows where that boolean column
    is false still create their group (so an empty file keeps ten zero rows) but count
    nowhere."""
    flag = None if is_row is None else F.col(is_row)
    wide = raw.groupBy(key).agg(*_count_aggs(flag))
    return _stack(wide, [key])


def label_variants(raw: DataFrame, columns: tuple[str, ...] = ("ship_mode", "segment", "region", "category")) -> DataFrame:
    """Every raw spelling of each label with the value cleaning turns it into and how many
    rows carry it: (column_name, normalized, raw_value, rows), nulls included.

    Shows which spellings collapse into one label and which stay apart ('same day
    courier' against 'Same-Day Courier'), so a steward can add mappings. One partial-then-
    final aggregate over the stacked labels.
    """
    from tallyclean.functions.text import normalize_label

    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns
    ])).alias("_l")).select("_l.*")
    return (
        stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", normalize_label("raw_value").alias("normalized"), "raw_value",
                F.col("rows").cast("bigint").alias("rows"))
    )
