"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def short_scans(spark: SparkSession, most_bytes: int = 32 << 20) -> None:
    """Let each task of the session read about ``most_bytes`` of files, unless it sets a bound of
    its own. Compact files can take twenty times their size in memory where a task sorts its rows."""
    name = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(most_bytes))


def read_table(spark: SparkSession, root: str, name: str, with_position: bool = False) -> DataFrame:
    """The Parquet table ``name`` under ``root``; filters and column choices reach the scan.

    ``with_position`` adds ``_file`` and ``_pos``, each row's file and row number in it,
    an identity that stays the same however often the scan is repeated.
    """
    df = spark.read.parquet(table_path(root, name))
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    return df
