"""A layout of the clean table for lookups by order month and by order id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_month(df: DataFrame, date_col: str = "order_date", month_col: str = "order_month") -> DataFrame:
    return df.withColumn(month_col, F.date_format(F.col(date_col), "yyyy-MM"))


def write_clustered(df: DataFrame, path: str, date_col: str = "order_date", key_col: str = "order_id",
                    month_col: str = "order_month") -> None:
    """Write ``df`` split into one folder per month, rows ordered by ``key_col`` inside it.

    Range partitioning on (month, key) spreads a busy month over several tasks and files;
    each file then covers a narrow key range, so a lookup by key reads few row groups and
    a filter on the month reads only that month's folder.
    """
    out = with_month(df, date_col, month_col)
    (
        out.repartitionByRange(F.col(month_col), F.col(key_col))
        .sortWithinPartitions(month_col, key_col)
        .write.mode("errorifexists")
        .partitionBy(month_col)
        .parquet(path)
    )
