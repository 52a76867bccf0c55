"""Removing passages that occur more than once, by suffix order.

A passage is ``LEAST`` bytes; every byte covered by a passage that also starts anywhere else
goes. Comparing all suffixes of a large corpus at once is not needed:

1. Each passage has an anchor, its substring of ``CORE`` bytes with the smallest hash. Equal
   passages have equal anchors, so only passages around a repeated anchor can repeat.
2. The passages around one occurrence of an anchor form a context. Equal contexts repeat as a
   whole. Different contexts of one anchor are compared through their suffixes.
3. For that, a Burrows-Wheeler transform of the contexts is searched breadth-first: strings
   are extended backward by one byte a round, which gives the common prefixes of neighbouring
   suffixes in increasing order. The search stops at ``LEAST``; neighbours still without a
   value share at least that many bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.byte_hashes import mix, running_sums, substring_hashes
from tallyclean.llm.shared_tables import marked, short_batches
from tallyclean.sources.workspace import kept

LEAST, CORE = 400, 200
#: Contexts of one anchor that are compared in one task; more are cut into stretches first.
_MOST_CONTEXTS = 256
_PIECE = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)


def anchored_passages(data: bytes, least: int = LEAST, core: int = CORE) -> tuple[np.ndarray, ...]:
    """The passages of a text as runs of starts with one anchor: hash of the anchor, hash of
    the context, first and last start."""
    found = [(np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2]
    for offset in range(0, max(0, len(data) - least + 1), _PIECE):
        piece = np.frombuffer(data, np.uint8)[offset:offset + _PIECE + least - 1]
        sums, starts = running_sums(piece), np.arange(len(piece) - core + 1)
        cores = substring_hashes(sums, starts, starts + core)
        packed = (cores & ~_PLACE) | starts.astype(np.uint64)
        width, n = least - core + 1, len(piece) - least + 1
        rows = np.full((-(-len(packed) // width) + 1, width), ~np.uint64(0))
        rows.reshape(-1)[:len(packed)] = packed
        ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        anchor = (np.minimum(back[:n], ahead[width - 1:width - 1 + n]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], n) - 1
        place = anchor[first]
        context = mix(substring_hashes(sums, first, last + least) + (place - first).astype(np.uint64))
        found.append((cores[place], context, first + offset, last + offset))
    return tuple(np.concatenate(part) for part in zip(*found))


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more symbols from there on (symbols below 512)."""
    key, padded = np.zeros(len(symbols), np.int64), np.concatenate([symbols, np.zeros(7, np.int64)])
    for i in range(7):
        key = key << 9 | padded[i:i + len(symbols)]
    known = 7
    while True:
        order = np.argsort(key, kind="stable")
        if known >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        key = rank * (len(key) + 1)
        key[:len(rank) - known] += rank[known:]
        known *= 2


def repeated_starts(texts: list[bytes], least: int = LEAST) -> list[np.ndarray]:
    """For each text, whether the ``least`` bytes at each start also start anywhere else in ``texts``."""
    data = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.int64) + 2
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + 1) - 1
    data[ends], data[-1] = 1, 0
    order = suffix_order(data, least + 1)
    before = data[order - 1]
    step = np.empty(len(order), np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(len(order))
    known = np.zeros(len(order) + 1, bool)
    known[0] = known[-1] = True
    low, high = np.array([0]), np.array([len(order)])
    for _ in range(least):
        sizes = high - low
        which = np.repeat(np.arange(len(low)), sizes)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
        to = step[inside]
        by = np.argsort(to)
        to, which, symbol = to[by], which[by], before[inside[by]]
        new = np.concatenate([[True], (which[1:] != which[:-1]) | (symbol[1:] != symbol[:-1])]) if len(to) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        if not len(first):
            break
        low, high = to[first], to[np.append(first[1:], len(to)) - 1] + 1
        fresh = ~known[high]
        known[high] = True
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
    shared = np.zeros(len(order), bool)
    shared[order[1:]] |= ~known[1:-1]
    shared[order[:-1]] |= ~known[1:-1]
    return [shared[end - n:end - least + 1] if n >= least else np.zeros(0, bool) for n, end in zip(lengths, ends)]


def _runs(flags: np.ndarray, at: int = 0) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"a": int(a) + at, "b": int(b) - 1 + at} for a, b in zip(edges[::2], edges[1::2])]


def _stretches(core: int, text: bytes, width: int) -> list[tuple[int, int, int, int]]:
    """The passages of a context, ``width`` neighbouring ones at a time, dealt out by how far their
    anchor lies behind their start. Returns for each stretch the hash of what all its passages
    share, which is equal wherever one of them occurs again, the hash of the whole stretch, and
    its first and last start."""
    sums, starts = running_sums(np.frombuffer(text, np.uint8)), np.arange(len(text) - CORE + 1)
    anchor = int(np.argmax(substring_hashes(sums, starts, starts + CORE).view(np.int64) == core))
    near = np.arange((anchor - len(text) + LEAST) // width, anchor // width + 1) * width
    far = near + width - 1
    first, last = np.maximum(anchor - far, 0), np.minimum(anchor - near, len(text) - LEAST)
    shared = mix(substring_hashes(sums, anchor - near, anchor - far + LEAST) + near.astype(np.uint64))
    whole = mix(substring_hashes(sums, first, last + LEAST) + (anchor - first).astype(np.uint64))
    return list(zip(shared.view(np.int64).tolist(), whole.view(np.int64).tolist(), first.tolist(), last.tolist()))


def _compared(texts: DataFrame) -> DataFrame:
    """Repeated starts of the contexts ``texts`` (core, context, text), as runs from each context's
    first start. All of an anchor's contexts are compared in one task where they are few.

    Where they are many, they are cut into stretches of passages, which only need comparing where
    they share more than the anchor. Equal stretches repeat as a whole, and one of them stands for
    all. Stretches that are still too many are halved, down to single passages, which are equal
    or share nothing. So a context makes a few rows a round, not one for each passage.
    """
    runs = "core bigint, context bigint, runs array<struct<a:int,b:int>>"
    part = "core bigint, context bigint, at int, text binary, key bigint, own bigint"

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for i, group in enumerate(batch["parts"]):
                waiting += [(p["core"], p["context"], p["at"], p["text"]) for p in group]
                size += sum(len(p["text"]) for p in group)
                if size > 1 << 20 or i == len(batch) - 1:
                    flags = repeated_starts([text for *_, text in waiting])
                    yield pd.DataFrame([(core, context, _runs(f, at)) for (core, context, at, _), f in zip(waiting, flags) if f.any()], columns=["core", "context", "runs"])
                    waiting, size = [], 0

    def cut(width: int):
        def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(core, context, at + a, text[a:b + LEAST], key, own)
                                    for core, context, at, text in zip(batch["core"], batch["context"], batch["at"], batch["text"])
                                    for key, own, a, b in _stretches(core, text, width)], columns=["core", "context", "at", "text", "key", "own"])
        return stretches

    def by_number(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Runs found among few parts of one key, and the parts of keys that have many."""
        sized = parts.join(parts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key")
        groups = sized.where(F.col("n") <= _MOST_CONTEXTS).groupBy("key").agg(F.collect_list(F.struct("core", "context", "at", "text")).alias("parts"))
        return groups.select("parts").mapInPandas(searched, runs), sized.where(F.col("n") > _MOST_CONTEXTS).select("core", "context", "at", "text")

    found, many = by_number(texts.select("core", "context", F.lit(0).alias("at"), "text", F.col("core").alias("key")))
    width = 128
    while width and not many.isEmpty():
        parts = kept(many.mapInPandas(cut(width), part), "passage-stretches")
        equal = parts.groupBy("key", "own").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("core", "context", "at")).alias("one"))
        equal = kept(equal, "equal-stretches")
        whole = parts.join(equal.where("n > 1").select("key", "own"), ["key", "own"])
        end = F.col("at") + F.length("text") - LEAST
        found = found.unionByName(whole.select("core", "context", F.array(F.struct(F.col("at").alias("a"), end.alias("b"))).alias("runs")))
        one = parts.join(equal.select("key", "own", "one.*"), ["key", "own", "core", "context", "at"])
        few, many = by_number(one.select("core", "context", "at", "text", "key"))
        found, width = found.unionByName(few), width // 2
    return found


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) without the bytes that repeated passages cover.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining
    bytes). Passages never cross texts and are judged on the input, so all copies of a passage
    go. Null texts count as empty, and texts shorter than a passage stay whole. Repeated
    rows are copies of each other and lose all their passages.
    """
    short_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data")).withColumn("doc", F.xxhash64("doc_id", "data"))

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchored_passages(data) for data in batch["data"]]
            core, context, a, b = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.uint64),) * 4
            doc = np.repeat(batch["doc"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"core": core.view(np.int64), "context": context.view(np.int64), "doc": doc, "a": a, "b": b})

    long = rows.where(F.length("data") >= LEAST).select("doc", "data")
    places = kept(long.mapInPandas(anchored, "core bigint, context bigint, doc bigint, a int, b int"), "anchors")
    cores = places.groupBy("core").agg(F.count(F.lit(1)).alias("n"), (F.min("context") < F.max("context")).alias("varied")).where("n > 1").select("core", "varied")
    places = kept(places.join(cores, "core"), "repeated-anchors")
    contexts = kept(places.groupBy("core", "context", "varied").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "a", "b")).alias("first")), "contexts")

    wanted = contexts.where("varied").select("first.*", "core", "context").groupBy("doc").agg(F.collect_list(F.struct("core", "context", "a", "b")).alias("cuts"))
    cut = F.explode("cuts").alias("c")
    sources = marked(long, contexts.where("varied").select("first.doc"), "doc", "_near").where("_near").dropDuplicates(["doc"]).join(wanted, "doc")
    texts = sources.select("data", cut).select("c.core", "c.context", F.substring(F.col("data"), F.col("c.a") + 1, F.col("c.b") - F.col("c.a") + LEAST).alias("text"))
    partly = _compared(kept(texts, "context-texts"))

    whole = contexts.where("n > 1").select("core", "context")
    ranges = places.join(whole, ["core", "context"]).select("doc", "a", F.col("b").alias("z"))
    some = places.join(contexts.where("n = 1").select("core", "context").join(partly, ["core", "context"]), ["core", "context"])
    some = some.select("doc", "a", F.explode("runs").alias("r")).select("doc", (F.col("a") + F.col("r.a")).alias("a"), (F.col("a") + F.col("r.b")).alias("z"))
    removed = kept(ranges.unionByName(some).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("a", "z"))).alias("ranges")), "ranges")

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = []
            for doc_id, data, ranges in zip(batch["doc_id"], batch["data"], batch["ranges"]):
                gone, spans, end, left = 0, 0, -1, []
                for r in [] if ranges is None else ranges:
                    a, z = r["a"], r["z"] + LEAST
                    if a > end or end < 0:
                        left.append(data[max(end, 0):a])
                        spans, gone, end = spans + 1, gone + z - a, z
                    elif z > end:
                        gone, end = gone + z - end, z
                left.append(data[max(end, 0):])
                result.append((doc_id, len(data), gone, spans, b"".join(left)))
            yield pd.DataFrame(result, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    split = marked(rows, removed.select("doc"), "doc", "_near")
    changed = split.where("_near").join(removed, "doc", "left").select("doc_id", "data", "ranges").mapInPandas(without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    none = F.lit(0).cast("bigint")
    same = split.where("not _near").select("doc_id", F.length("data").cast("bigint").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("data").alias("kept"))
    return changed.unionByName(same)
