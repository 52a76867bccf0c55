"""Similarity join of documents on the Jaccard index of their word shingles.

Documents with equal shingle sets are one class. Classes that share the smallest shingle
under one of several random orders meet in a bucket. In a bucket a signature tree holds, for
each node, the OR of its documents' shingle bitmaps and their range of set sizes; two nodes
are compared only while their documents could still overlap enough. What is left is verified
on the whole shingle sets, made again from the texts: compressed, a text takes about a quarter
of the room of its set.

Two sets with a Jaccard index of 0.8 miss each other in all ``ORDERS`` orders with a
probability of 0.2^16, about 7e-12; every pair that meets is decided exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.byte_hashes import mix, word_hashes
from tallyclean.llm.components import components
from tallyclean.llm.shared_tables import released, short_batches
from tallyclean.sources.workspace import checkpoint_root, kept, kept_by

ORDERS = 16
_SALTS = np.random.default_rng(8).integers(1, 1 << 63, ORDERS, dtype=np.uint64)
_BITS = 1024
#: Documents in one leaf of a tree, and of a bucket in one task.
_LEAF, _BLOCK = 32, 1024
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, A-Z lower-cased; with fewer
    words the whole sequence is the one shingle, and without words there is none."""
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:i + len(total)] * _MULTIPLIERS[i % 5] + np.uint64(i // 5)
    return np.unique(mix(total))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            own = shingles(text)
            if len(own):
                bits = np.zeros(_BITS, np.uint8)
                bits[(own % np.uint64(_BITS)).astype(int)] = 1
                least = mix(own[:, None] ^ _SALTS).min(axis=0) if len(own) < 4096 else np.array([mix(own ^ s).min() for s in _SALTS])
                whole = np.array([own.sum(), mix(own ^ np.uint64(77)).sum()]).tobytes()
                rows.append((doc_id, len(own), whole, np.packbits(bits).tobytes(), least.view(np.int64).tolist()))
            else:
                rows.append((doc_id, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n", "whole", "bits", "least"])


def _needed(n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap of two sets of these sizes with a Jaccard index of ``percent``/100."""
    return -(-percent * (n_a + n_b) // (100 + percent))


class SignatureTree:
    """Documents of a bucket ordered by set size, in leaves, under nodes of eight."""

    def __init__(self, n: np.ndarray, bits: np.ndarray, group: np.ndarray, percent: int):
        self.order = np.argsort(n, kind="stable")
        self.n, self.bits, self.group, self.percent = n[self.order], bits[self.order], group[self.order], percent
        self.slack = self.n - np.bitwise_count(self.bits).sum(axis=1).astype(np.int64)
        edges = list(range(0, len(n), _LEAF)) + [len(n)]
        self.levels = [[self._node(a, b) for a, b in zip(edges, edges[1:])]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([self._node(below[i][0], below[min(i + 8, len(below)) - 1][1]) for i in range(0, len(below), 8)])

    def _node(self, a: int, b: int) -> tuple:
        group = self.group[a:b]
        return a, b, np.bitwise_or.reduce(self.bits[a:b]), int(self.slack[a:b].max()), int(group[0]) if (group == group[0]).all() else None

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of positions that may be similar enough, and their largest possible overlap."""
        found, top = [], len(self.levels) - 1
        waiting = [(top, 0, 0)]
        while waiting:
            level, i, j = waiting.pop()
            a, b = self.levels[level][i], self.levels[level][j]
            if a[4] is not None and a[4] == b[4]:
                continue  # one group already: nothing to find out
            if 100 * self.n[a[1] - 1] < self.percent * self.n[b[0]]:
                continue
            if int(np.bitwise_count(a[2] & b[2]).sum()) + min(a[3], b[3]) < _needed(self.n[a[0]], self.n[b[0]], self.percent):
                continue
            if level:
                below = self.levels[level - 1]
                own, other = range(8 * i, min(8 * i + 8, len(below))), range(8 * j, min(8 * j + 8, len(below)))
                waiting += [(level - 1, x, y) for x in own for y in other if x <= y]
                continue
            most = np.bitwise_count(self.bits[a[0]:a[1], None] & self.bits[None, b[0]:b[1]]).sum(axis=2).astype(np.int64)
            most += np.minimum(self.slack[a[0]:a[1], None], self.slack[None, b[0]:b[1]])
            n_a, n_b = self.n[a[0]:a[1], None], self.n[None, b[0]:b[1]]
            fits = (most >= _needed(n_a, n_b, self.percent)) & (100 * np.minimum(n_a, n_b) >= self.percent * np.maximum(n_a, n_b))
            fits &= self.group[a[0]:a[1], None] != self.group[None, b[0]:b[1]]
            x, y = np.nonzero(fits)
            keep = x + a[0] < y + b[0]
            found.append((x[keep] + a[0], y[keep] + b[0], most[x[keep], y[keep]]))
        if not found:
            return (np.zeros(0, int),) * 3
        x, y, most = (np.concatenate(part) for part in zip(*found))
        return self.order[x], self.order[y], most


def _candidates(members: DataFrame, percent: int, few: bool) -> DataFrame:
    """Pairs (a, b) that the trees of the buckets in ``members`` (key, id, n, bits, grp, size)
    can't rule out. Buckets of more than a block are split into blocks; with ``few`` each
    block stands alone and each document is paired with its block's first and with its likeliest partner
    only, otherwise every two blocks meet and all pairs between different groups are kept."""
    blocks = F.ceil(F.col("size") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key", "id"), blocks)
    if few:
        place = members.withColumn("x", own).withColumn("y", own)
    else:
        place = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        place = place.withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
    groups = place.groupBy("key", "x", "y").agg(F.collect_list(F.struct("id", "n", "bits", "grp")).alias("docs")).where(F.size("docs") > 1)

    def walked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for key, docs in zip(batch["key"], batch["docs"]):
                ids, n, group = (np.array([d[name] for d in docs], np.int64) for name in ("id", "n", "grp"))
                bits = np.frombuffer(b"".join(d["bits"] for d in docs), np.uint64).reshape(len(docs), -1)
                x, y, most = SignatureTree(n, bits, group, percent).pairs()
                if few and len(x):
                    rank = np.argsort(np.argsort(mix(ids.astype(np.uint64) ^ np.uint64(key & 0xFFFFFFFF))))
                    x, y, most = np.concatenate([x, y]), np.concatenate([y, x]), np.tile(most, 2)
                    first = np.lexsort((rank[y], x))
                    first = first[np.unique(x[first], return_index=True)[1]]
                    like = np.lexsort((-most / (n[x] + n[y]), x))
                    like = like[np.unique(x[like], return_index=True)[1]]
                    keep = np.unique(np.concatenate([first, like]))
                    x, y = x[keep], y[keep]
                found.append(np.column_stack([np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y])]))
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return groups.select("key", "docs").mapInPandas(walked, "a bigint, b bigint").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose ``texts`` (id, packed) have similar enough whole shingle sets."""
    @F.pandas_udf("boolean")
    def similar(own: pd.Series, other: pd.Series) -> pd.Series:
        result = []
        unpacked = lru_cache(64)(lambda packed: shingles(zlib.decompress(packed).decode("utf-8")))
        for x, y in zip(own, other):
            x, y = unpacked(x), unpacked(y)
            both = len(x) + len(y) - len(np.union1d(x, y))
            result.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(result, dtype=bool)

    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("packed").alias("own")), "a")
    second = first.join(texts.select(F.col("id").alias("b"), F.col("packed").alias("other")), "b")
    return second.where(similar("own", "other")).select("a", "b").checkpoint()


def _packed_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compressed texts (id, packed) of the ``docs`` with ids in ``wanted`` (id). A bitmap of fixed
    size, sent to every task, passes over most other documents before any text is moved."""
    slots = 1 << 24
    slot = lambda name: F.pmod(F.xxhash64(F.lit(1), name), F.lit(slots))
    words = wanted.select(slot("id").alias("s")).groupBy((F.col("s") / 32).cast("int").alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, cast(s % 32 as int))")).alias("m"))
    table, found = np.zeros(slots // 32, np.uint32), words.toArrow()
    table[found["w"].to_numpy()] = found["m"].to_numpy().astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            s = batch["s"].to_numpy()
            batch = batch[(shared.value[s // 32] >> (s % 32).astype(np.uint32)) & 1 == 1]
            yield pd.DataFrame({"id": batch["doc_id"], "packed": [zlib.compress((t or "").encode("utf-8", "replace")) for t in batch["text"]]})

    rows = docs.select("doc_id", "text", slot("doc_id").alias("s")).where("doc_id is not null")
    return rows.mapInPandas(lambda batches: released(packed(batches)), "id bigint, packed binary").join(wanted, "id", "left_semi")


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) linked by a Jaccard index of at least ``percent``/100.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links,
    itself included. Texts that are null, empty or without words have no shingles and link
    with nothing. Of several rows with one doc_id, each links as a row of its own text where
    the sets are equal, and the first text by content stands for the id in other links.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    short_batches(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = kept(texts.mapInPandas(lambda batches: released(_sketches(batches)), "doc_id bigint, n bigint, whole binary, bits binary, least array<bigint>"), "shingle-sketches")
    first = F.min_by(F.struct("bits", "least"), "doc_id")
    classes = sketches.where("n > 0 and doc_id is not null").groupBy("whole", "n").agg(F.min("doc_id").alias("id"), first.alias("s")).select("whole", "n", "id", "s.*")
    classes = kept(classes, "shingle-classes")
    keys = classes.select("id", F.posexplode("least").alias("k", "v")).select("id", "k", F.xxhash64("k", "v").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = kept(keys.join(shared, "key"), "shingle-buckets")
    packed = kept_by(_packed_texts(texts, members.select("id").distinct()).dropDuplicates(["id"]), "id", "shingle-texts")

    def with_sketches(of: DataFrame, group: Column) -> DataFrame:
        return of.join(classes.select("id", "n", "bits"), "id").withColumn("grp", group)

    links = _verified(_candidates(with_sketches(members.where("k < 4"), F.col("id")), percent, few=True), packed, percent)
    so_far = components(links)
    grouped = members.join(so_far, "id", "left").withColumn("g", F.coalesce("component_id", "id")).drop("component_id")
    mixed = grouped.groupBy("key").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low <> high").select("key")
    rest = with_sketches(grouped.join(mixed, "key"), F.col("g"))
    links = links.unionByName(_verified(_candidates(rest, percent, few=False).join(links, ["a", "b"], "left_anti"), packed, percent))
    found = classes.select("whole", "n", "id").join(components(links), "id", "left").select("whole", F.col("n").alias("_n"), F.coalesce("component_id", "id").alias("component_id"))
    result = sketches.join(found, (sketches["whole"] == found["whole"]) & (sketches["n"] == found["_n"]), "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
