"""Near-duplicate vectors by navigable small-world graphs.

Distinct vectors are dealt to shards, and each shard gets a hierarchical navigable
small-world graph. Blocks of vectors are looked up in every shard: a search walks down the
layers, then widens its beam over everything within the wanted cosine. In every block a few
vectors are also compared with the whole shard; if the search missed too many of their
links, the beams are widened, and at last the block is compared with the whole shard. Links are
verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.components import components, spanning_stars
from tallyclean.llm.shared_tables import released, short_batches
from tallyclean.sources.workspace import checkpoint_root

_WIDTH = 512


@dataclass
class SmallWorld:
    """A layered neighbour graph of unit vectors. ``layers`` holds, from the top down, each
    layer's members and their neighbours (positions in the layer, -1 for none)."""

    vectors: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: np.ndarray, degree: int = 16, shrink: int = 16, seed: int = 5) -> SmallWorld:
        order, layers, size = np.random.default_rng(seed).permutation(len(vectors)), [], len(vectors)
        single = vectors.astype(np.float32)
        while True:
            members = np.sort(order[:size])
            layers.append((members, cls._neighbours(single[members], degree)))
            if size <= 256:
                return cls(single, layers[::-1])
            size //= shrink

    @staticmethod
    def _neighbours(x: np.ndarray, degree: int) -> np.ndarray:
        """Up to ``degree`` varied near neighbours of each vector and as many that chose it."""
        near = min(len(x) - 1, 2 * degree)
        out = np.full((len(x), 2 * degree), -1, np.int32)
        if near < 1:
            return out
        for start in range(0, len(x), _WIDTH):
            rows = np.arange(start, min(start + _WIDTH, len(x)))
            sims = x[rows] @ x.T
            sims[np.arange(len(rows)), rows] = -2
            top = np.argpartition(-sims, near - 1, axis=1)[:, :near]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(sims, top, 1), axis=1), 1)
            own = np.take_along_axis(sims, top, 1)
            between = np.einsum("qad,qbd->qab", x[top], x[top])
            kept = np.zeros(top.shape, bool)
            for i in range(near):  # keep a neighbour unless one already kept is nearer to it than the vector is
                covered = (kept & (between[:, i, :] > own[:, i, None])).any(axis=1)
                kept[:, i] = ~covered & (kept.sum(axis=1) < degree)
            kept[:, :3] = True
            for r, row in enumerate(rows):
                chosen = top[r, kept[r]][:degree]
                out[row, :len(chosen)] = chosen
        source, slot = np.nonzero(out[:, :degree] >= 0)
        target = out[source, slot]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        fits = place < degree
        out[target[fits], degree + place[fits]] = source[fits]
        return out

    def _search(self, queries: np.ndarray, layer: int, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` members of a layer for each query and their cosines."""
        members, graph = self.layers[layer]
        x, n = self.vectors[members], len(queries)
        seen = np.zeros((n, len(members) + 1), bool)
        ids = np.full((n, beam), -1, np.int64)
        ids[:, :entries.shape[1]] = entries[:, :beam]
        rows = np.arange(n)[:, None]
        seen[rows, ids] = True
        sims = np.where(ids >= 0, np.einsum("qd,qmd->qm", queries, x[ids]), -2)
        open_ = ids >= 0
        active = np.arange(n)
        while len(active):
            best = np.where(open_[active], sims[active], -3).argmax(axis=1)
            going = open_[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            open_[active, best] = False
            new = graph[ids[active, best]].astype(np.int64)
            fresh = (new >= 0) & ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            found = np.where(fresh, np.einsum("qd,qmd->qm", queries[active], x[new]), -2)
            all_ids, all_sims = np.hstack([ids[active], new]), np.hstack([sims[active], found])
            all_open = np.hstack([open_[active], fresh])
            keep = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            ids[active], sims[active], open_[active] = (np.take_along_axis(a, keep, 1) for a in (all_ids, all_sims, all_open))
        return ids, sims

    def within(self, queries: np.ndarray, cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) whose cosine is at least about ``cosine``."""
        queries = queries.astype(np.float32)
        top = self.layers[0][0]
        entries = np.argsort(-(queries @ self.vectors[top].T), axis=1)[:, :4]
        for layer in range(1, len(self.layers)):
            below = self.layers[layer][0]
            entries = np.searchsorted(below, self.layers[layer - 1][0][entries])
            last = layer == len(self.layers) - 1
            ids, sims = self._search(queries, layer, entries, beam if last else 8)
            entries = np.take_along_axis(ids, np.argsort(-sims, axis=1), 1)[:, :4] if not last else ids
        if len(self.layers) == 1:
            q, v = np.nonzero(queries @ self.vectors.T >= cosine)
            return q, v
        q, slot = np.nonzero(sims >= cosine)
        keys = np.unique(q * len(self.vectors) + ids[q, slot])
        q, v = keys // len(self.vectors), keys % len(self.vectors)
        return self._widen(queries, cosine, q, v)

    def _widen(self, queries: np.ndarray, cosine: float, q: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the neighbours of every hit until no new hit turns up."""
        if not len(q):
            return q, v
        graph, n = self.layers[-1][1], len(self.vectors)
        seen = np.zeros(len(queries) * n, bool)
        seen[q * n + v] = True
        hits = [(q, v)]
        while len(q):
            found = []
            for start in range(0, len(q), 16384):
                part_q = np.repeat(q[start:start + 16384], graph.shape[1])
                part_v = graph[v[start:start + 16384]].reshape(-1).astype(np.int64)
                keys = np.unique((part_q * n + part_v)[part_v >= 0])
                keys = keys[~seen[keys]]
                seen[keys] = True
                new_q, new_v = keys // n, keys % n
                near = np.einsum("pd,pd->p", queries[new_q], self.vectors[new_v]) >= cosine
                found.append((new_q[near], new_v[near]))
            q, v = (np.concatenate(part) for part in zip(*found))
            hits.append((q, v))
        return tuple(np.concatenate(part) for part in zip(*hits))


def audited_links(graph: SmallWorld, vectors: np.ndarray, queries: np.ndarray, cosine: float, recall: float, audit: int = 32, widest: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a double-precision cosine of at least ``cosine``. ``audit``
    queries are compared with all vectors, and the beam doubles until their recall is reached.
    Where a beam of ``widest`` still misses too many, as when a tight group has no way in from the
    rest of the graph, all queries are compared with all vectors: wider beams would cost more."""
    checked = np.unique(np.linspace(0, len(queries) - 1, min(audit, len(queries))).astype(int))
    truth = (queries[checked] @ vectors.T >= cosine).sum()
    beam = 48
    while True:
        parts = []
        for start in range(0, len(queries), _WIDTH):
            block = queries[start:start + _WIDTH]
            if beam <= widest:
                q, v = graph.within(block, cosine - 1e-4, beam)
            else:
                q, v = np.nonzero(block.astype(np.float32) @ graph.vectors.T >= cosine - 1e-4)
            parts.append((q + start, v))
        q, v = (np.concatenate(part) for part in zip(*parts))
        exact = np.concatenate([np.einsum("pd,pd->p", queries[q[i:i + 65536]], vectors[v[i:i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)]) >= cosine
        q, v = q[exact], v[exact]
        if beam > widest or np.isin(q, checked).sum() >= recall * truth:
            return q, v
        beam *= 2


def near_vectors(embeddings: DataFrame, cosine: float = 0.9, shard_rows: int = 32768, block_rows: int = 8192, recall: float = 0.99) -> DataFrame:
    """Links between the rows of ``embeddings`` (vec_id, embedding) with a cosine of at least ``cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (the smallest vec_id
    reached by links) and kept (whether that is the row itself). Equal vectors are searched
    once and count with all their rows. Vectors that are null, empty or zero, or hold nulls
    or non-finite numbers, link with nothing; vectors of different lengths don't link. Rows
    that repeat a vec_id count as other rows but are one id in the components.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    short_batches(spark)  # a row holds a whole shard: tasks must not be handed many at once
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(sound, F.transform(numbers, lambda x: x + F.lit(0.0))).alias("vector"))
    classes = (
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
        .withColumn("size", F.size("vector")).checkpoint()
    )
    counts = {r["size"]: r["count"] for r in classes.groupBy("size").count().collect()}
    parts = lambda rows_each: F.coalesce(*[F.when(F.col("size") == s, -(-c // rows_each)) for s, c in counts.items()], F.lit(1)).cast("int")
    number = lambda rows_each: F.pmod(F.xxhash64(F.lit(rows_each), "id"), parts(rows_each)).cast("int")
    each = lambda rows_each: F.explode(F.sequence(F.lit(0), parts(rows_each) - 1))
    packed = F.collect_list(F.struct("id", "n", "vector"))
    shards = classes.groupBy("size", number(shard_rows).alias("shard")).agg(packed.alias("rows"))
    blocks = classes.groupBy("size", number(block_rows).alias("block")).agg(packed.alias("queries"))
    matrix = lambda rows: (lambda m: m / np.linalg.norm(m, axis=1, keepdims=True))(np.array([r["vector"] for r in rows], float) / np.maximum(1e-300, np.array([np.abs(r["vector"]).max() for r in rows])[:, None]))

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pickle

        for batch in batches:
            for row in batch.itertuples():
                vectors = matrix(row.rows)
                graph = SmallWorld.of(vectors)
                graph.vectors = None  # made again from the vectors beside it
                index = (graph, vectors, np.array([r["id"] for r in row.rows]), np.array([r["n"] for r in row.rows]))
                yield pd.DataFrame({"size": [row.size], "shard": [row.shard], "index": [pickle.dumps(index)]})

    indexes = shards.mapInPandas(lambda batches: released(built(batches)), "size int, shard int, index binary").checkpoint()

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pickle

        for batch in batches:
            for row in batch.itertuples():
                graph, vectors, ids, times = pickle.loads(row.graph)
                graph.vectors = vectors.astype(np.float32)
                queries, own = matrix(row.queries), np.array([r["id"] for r in row.queries])
                q, v = audited_links(graph, vectors, queries, cosine, recall)
                other = own[q] != ids[v]
                q, v = q[other], v[other]
                links = np.bincount(q, times[v], len(own)).astype(np.int64)
                a, b = spanning_stars(own[q], ids[v]) if len(q) else (np.zeros(0, np.int64),) * 2
                linked = links > 0
                yield pd.DataFrame({"a": np.concatenate([own[linked], a]), "b": np.concatenate([own[linked], b]), "links": np.concatenate([links[linked], np.zeros(len(a), np.int64)])})

    meetings = blocks.withColumn("shard", each(shard_rows)).join(indexes.withColumn("block", each(block_rows)), ["size", "shard", "block"])
    found = meetings.select("queries", F.col("index").alias("graph")).mapInPandas(lambda batches: released(searched(batches)), "a bigint, b bigint, links bigint").checkpoint()
    direct = found.where("links > 0").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    reached = components(found.where("a <> b").select("a", "b"))
    of_class = classes.join(direct, "id", "left").join(reached, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = rows.join(of_class, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
