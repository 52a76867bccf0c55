"""Whitening of embeddings: projections on their strongest directions, scaled to unit variance.

Vectors are rounded down to whole multiples of 1/``scale``, so their sums and products are
exact whatever the number of tasks and their order. Tasks send one small matrix each, which
Spark adds up in groups before the last few reach the driver. The covariance's eigenvectors
are found in single precision and then refined by matrix products in extended precision
(Ogita and Aishima's iteration); directions whose eigenvalues lie too close to be told apart
by a step are solved again among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.sources.workspace import kept

RESULT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
_LOW = (1 << 32) - 1
#: Whole numbers from here on are refused: their products would no longer be exact.
LIMIT = 1 << 25


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _halves(sums: np.ndarray) -> np.ndarray:
    """Whole numbers as their high and low 32 bits, whose sums over many tasks still fit."""
    return np.concatenate([sums >> 32, sums & _LOW])


def _whole(halves: np.ndarray) -> np.ndarray:
    high, low = np.split(halves.astype(object), 2)
    return high * (1 << 32) + low


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str, groups: int = 32) -> np.ndarray | None:
    """The sum of ``measure`` over all batches of ``rows`` (x), None without rows. At most
    ``groups`` partial sums reach the driver."""
    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for part in parts:
            found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found])], ["sums"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(measure(_matrix(b["x"])) for b in batches if len(b))

    def added(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(total(_matrix(c).sum(0) for c in table["sums"].chunks if len(c)))

    schema = f"sums array<{kind}>"
    parts = rows.select("x").mapInArrow(measured, schema).withColumn("_group", F.spark_partition_id() % groups)
    found = parts.groupBy("_group").applyInArrow(added, schema).collect()
    return np.sum([r.sums for r in found], axis=0) if found else None


def products(y: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns, few enough rows at a time for doubles
    to hold them."""
    rows, found = max(1, (1 << 53) // max(1, int(np.abs(y).max()) ** 2)), 0
    for start in range(0, len(y), rows):
        part = y[start:start + rows].astype(np.float64)
        found = found + _halves((part.T @ part).astype(np.int64).ravel())
    return found


def _clusters(near: np.ndarray) -> list[np.ndarray]:
    """Runs of two or more neighbouring directions that ``near`` joins, in order of eigenvalue."""
    cuts = np.flatnonzero(~np.diagonal(near, 1)) + 1
    return [run for run in np.split(np.arange(len(near)), cuts) if len(run) > 1]


def eigenvectors(v: np.ndarray, most_steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of the symmetric ``v``."""
    v = v.astype(np.longdouble)
    size = np.abs(v).max() or np.longdouble(1)
    v, one = v / size, np.eye(len(v), dtype=np.longdouble)
    x = np.linalg.eigh(v.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(most_steps):
        r, s = one - x.T @ x, x.T @ v @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2  # so that rounding can turn close directions, but not skew them
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, r, s, values = x[:, order], r[order][:, order], s[order][:, order], values[order]
        off = s - np.diag(values)
        unsure = 2 * (np.linalg.norm(off.astype(np.float64)) + np.linalg.norm(v.astype(np.float64)) * np.linalg.norm(r.astype(np.float64)))
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= unsure
        step = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gap))
        x = x + x @ step
        for run in _clusters(near):
            part = x[:, run]
            centre = values[run].mean()
            inner = part.T @ (v @ part - centre * part)
            scale = np.abs(inner).max()
            if scale > 0:
                x[:, run] = part @ np.linalg.eigh((inner / scale).astype(np.float64))[1][:, ::-1]
        if np.abs(step).max() < 1e-17 and unsure < 1e-15:
            break
    return values * size, x / np.sqrt((x * x).sum(0))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and x, the vector as whole numbers, of the rows that can be used."""
    entry = lambda c: F.floor(c.cast("double") * scale)
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    small = F.forall("embedding", lambda c: F.abs(c.cast("double") * scale) < LIMIT)
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(fine & (F.size("embedding") > 0))
    x = F.when(small, F.transform("embedding", entry)).otherwise(F.raise_error(F.lit("embedding entry too large to whiten")))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (length.n if length else 0)).select("vec_id", x.alias("x"))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on the ``components`` strongest directions.

    Each distinct vector counts once in all statistics, each row gets its own results. Returns
    per row and component: n (distinct vectors), deviation (squared distance of n times the
    whole-number vector from the vectors' sum, null beyond the range of bigint), whitened,
    explained (share of the whole variance) and identity_error (how far the whitened values'
    covariance is from the identity). Vectors that are null, empty, of another length than most
    or that hold null or non-finite entries are left out, and so are directions without any
    variance, so fewer than two distinct vectors give no rows. Null ids stay; other columns are
    ignored.
    """
    rows = whole_vectors(vectors, scale)
    fit = kept(rows.select("x").distinct(), "distinct-vectors")
    first = summed(fit, lambda x: np.append(x.sum(0), len(x)), "bigint")
    if first is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    sums, n = first[:-1], int(first[-1])
    centre = sums // n
    rest = (sums - centre * n).astype(object)
    found = _whole(summed(fit, lambda x: products(x - centre), "bigint")).reshape(len(sums), -1)
    exact = found * n - np.outer(rest, rest)
    covariance = (exact // n**2).astype(np.int64).astype(np.longdouble) + (exact % n**2 / n**2).astype(np.float64)
    values, directions = eigenvectors(covariance)
    used = int((values[:components] > values[0] * len(values) * 1e-15).sum()) if values[0] > 0 else 0
    if not used:
        return vectors.sparkSession.createDataFrame([], RESULT)
    explained = (values[:used] / np.trace(covariance)).astype(np.float64)
    scaled = (directions[:, :used] / np.sqrt(values[:used])).astype(np.float64)

    def projected(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n @ scaled

    squares = summed(fit, lambda x: (lambda z: np.append(z.T @ z, z.sum(0)))(projected(x)), "double")
    means = squares[used * used:] / n
    error = float(np.abs(squares[:used * used].reshape(used, used) / n - np.outer(means, means) - np.eye(used)).max())

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            x = _matrix(batch["x"])
            apart = x * n - sums
            fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0**62
            size, times = len(x), np.arange(len(x)).repeat(used)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(times)),
                pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), size)),
                pa.array(np.full(size * used, n)),
                pa.array((apart * apart).sum(1)[times], mask=~fits[times]),
                pa.array(projected(x).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * used, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(results, RESULT)
