"""Outputs that are published whole or not at all.

Every save writes a new version folder ``<root>/<name>/v=<sequence>``. Only after the
data is written (and, when asked, checked) is a ``_PUBLISHED`` marker created in it.
Readers take the newest version holding the marker. A save that fails or is stopped
part way leaves the previous version readable, and a finished save wholly replaces it.

Folders are removed only if this process created them: the folder of a save that failed, and
versions that a finished save replaced. So repeated saves leave one copy, and a DataFrame
read from a replaced version can no longer be evaluated. What other processes left behind,
such as the unmarked folder of a killed one, is never read and never touched.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="
MARKER = "_PUBLISHED"

# Version folders that this process created and has not removed.
_created: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def published_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Published version folders of an output, oldest first."""
    fs, base, jvm = _fs(spark, f"{root}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)):
                out.append(p.getName())
    return sorted(out)


def _next_version(spark: SparkSession, root: str, name: str) -> str:
    fs, base, _ = _fs(spark, f"{root}/{name}")
    latest = 0
    if fs.exists(base):
        for status in fs.listStatus(base):
            seq = status.getPath().getName()[len(_PREFIX):].split("-")[0]
            if status.getPath().getName().startswith(_PREFIX) and seq.isdigit():
                latest = max(latest, int(seq))
    # Sequence numbers grow even when two saves start in the same millisecond; the random
    # tail keeps two concurrent saves from ever choosing the same folder.
    return f"{_PREFIX}{max(latest + 1, int(time.time() * 1000)):020d}-{uuid.uuid4().hex[:8]}"


def latest_path(spark: SparkSession, root: str, name: str) -> str:
    versions = published_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"{name!r} has no published version under {root}")
    return f"{root}/{name}/{versions[-1]}"


def _remove_created(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        if path in _created:
            fs, p, _ = _fs(spark, path)
            fs.delete(p, True)
            _created.discard(path)


def publish(spark: SparkSession, root: str, name: str, write: Callable[[str], None],
            check: Callable[[str], None] | None = None, replace: bool = True) -> str:
    """Run ``write(folder)`` into a new version folder, then ``check(folder)``, then mark
    the version published. Returns the folder. With ``replace``, the versions that this
    process published before are removed; without, all versions together are the output."""
    path = f"{root}/{name}/{_next_version(spark, root, name)}"
    _created.add(path)
    try:
        write(path)
        if check is not None:
            check(path)
        fs, p, jvm = _fs(spark, path)
        fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), False).close()
    except BaseException:
        _remove_created(spark, [path])
        raise
    if replace:
        _remove_created(spark, [other for other in sorted(_created) if other.startswith(f"{root}/{name}/{_PREFIX}") and other < path])
    return path


def save_stage(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
               check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as Parquet as the new version of stage ``name``.

    ``check`` receives the written table (read back from storage) and may raise to keep
    the version unpublished, so checking never recomputes ``df``.
    """
    spark = df.sparkSession

    def write(path: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def verify(path: str) -> None:
        check(spark.read.parquet(path))

    return publish(spark, root, name, write, verify if check else None)


def read_stage(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of stage ``name``."""
    return spark.read.parquet(latest_path(spark, root, name))
