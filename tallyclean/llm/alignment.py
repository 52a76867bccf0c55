"""Aligning two tokenizers' ids on the same texts, and counting which ids go together.

Both tokenizers of a text cover the same bytes. Where a token of each ends at the same byte, a
group of tokens closes. A range of bytes yields a ``Fragment``: tokens before its first common
end, closed groups, tokens after its last one. Fragments join associatively, in any bracketing,
so the ranges of a very long text are worked on by many tasks and joined as a tree.

Both tokenizers also end a token before every single space between two other characters, so a
shorter text's groups are those of its words in a row, and each distinct word is aligned once.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.byte_tokens import ByteTokens, words_of
from tallyclean.llm.shared_tables import short_batches
from tallyclean.llm.word_table import pack_refs, unpack_refs
from tallyclean.sources.workspace import kept

#: Most words whose alignment a task remembers.
MOST_WORDS = 100_000
#: Words aligned together: enough to share the work, few enough to hold all their tokens.
AT_ONCE = 8192
_WORD = re.compile(r"(?<=\S) (?=\S)")
_NONE = np.zeros(0, np.int64)


@dataclass
class Fragment:
    """A range of a text: ``first`` and ``last`` hold the ids of both tokenizers before its first
    and after its last common end; without a common end, all ids are in ``first`` and ``closed``
    is false. ``pairs`` are the linked ids of the closed groups, ``links`` how often each."""

    first: tuple[np.ndarray, np.ndarray] = (_NONE, _NONE)
    closed: bool = False
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: _NONE)
    links: np.ndarray = field(default_factory=lambda: _NONE)
    last: tuple[np.ndarray, np.ndarray] = (_NONE, _NONE)
    sound: bool = True


def counted(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair with the sum of its links."""
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, links, len(distinct)).astype(np.int64)


class Aligner:
    """Aligns the ids of the byte-level tokenizer ``ranks`` (a) and the piece model ``model`` (b)."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a = ByteTokens(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.length_a = np.array([len(p) for p in self.a.pieces])
        self.length_b = np.array([len(p) for p in self.pieces])
        self.number: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.number.clear()
        self.groups: list[str] = []
        self.counts, self.starts, self.pairs = np.zeros((0, 4), np.int64), np.zeros(1, np.int64), _NONE

    def covers(self, ids: Iterable[int], text: str) -> bool:
        """Whether the pieces of ``ids`` (b) joined are exactly a space and ``text``."""
        return b"".join([self.pieces[i] for i in ids]) == (" " + text).encode("utf-8")

    def groups_of(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For ids that close at their last ends: the groups' ends and texts, and the linked
        pairs (a * 2^32 + b) with the byte where each link ends."""
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        closes_a, closes_b = np.isin(end_a, common), np.isin(end_b, common)
        place = np.concatenate([np.searchsorted(common, end_a) * 2, np.searchsorted(common, end_b) * 2 + 1])
        ids, closes = np.concatenate([a, b]), np.concatenate([closes_a, closes_b])
        order = np.argsort(place, kind="stable")
        signs = np.where(closes, np.where(place % 2, ";", "|"), ",")[order].tolist()
        texts = [f"{i}{s}" for i, s in zip(ids[order].tolist(), signs)]
        cuts = np.flatnonzero((closes & (place % 2 == 1))[order]) + 1
        joined, start = [], 0
        for end in cuts.tolist():
            joined.append("".join(texts[start:end]))
            start = end
        ends = np.union1d(end_a, end_b)
        pairs = (a[np.searchsorted(end_a, ends)] << 32) | b[np.searchsorted(end_b, ends)]
        return common, joined, pairs, ends

    def learn(self, words: list[str]) -> None:
        """Align words that follow a space, all at once."""
        found = self.b.encode(words, num_threads=1)
        sound = np.array([self.covers(ids, w) for ids, w in zip(found, words)], bool)
        good = [w for w, s in zip(words, sound) if s]
        a, n_a = self.a.encode(good) if good else (_NONE, _NONE)
        n_b = np.array([len(ids) for ids, s in zip(found, sound) if s], np.int64)
        b = np.array([i for ids, s in zip(found, sound) if s for i in ids], np.int64)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = end_a[np.cumsum(n_a) - 1] if good else _NONE
        common, texts, pairs, pair_ends = self.groups_of(a, b, end_a, end_b)
        group_cuts, pair_cuts = (np.searchsorted(x, ends, side="right") for x in (common, pair_ends))
        rows = np.zeros((len(words), 4), np.int64)
        rows[sound] = np.stack([n_a, n_b, np.diff(group_cuts, prepend=0), np.diff(pair_cuts, prepend=0)], 1)
        rows[~sound, 0] = -1
        cuts = iter(zip([0, *group_cuts.tolist()], group_cuts.tolist()))
        for word, s in zip(words, sound.tolist()):
            self.number[word] = len(self.number)
            start, end = next(cuts) if s else (0, 0)
            self.groups.append("".join(texts[start:end]))
        self.counts = np.concatenate([self.counts, rows])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(rows[:, 3]))
        self.pairs = np.concatenate([self.pairs, pairs])

    def words(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's words; words not met before are aligned first."""
        words = [words_of(t) for t in texts]
        if len(self.number) > MOST_WORDS:
            self.clear()
        new = list({w for ws in words for w in ws} - self.number.keys())
        for start in range(0, len(new), AT_ONCE):
            self.learn(new[start:start + AT_ONCE])
        return [np.fromiter(map(self.number.__getitem__, ws), np.int64, len(ws)) for ws in words]

    def whole(self, texts: list[str]) -> Iterator[Fragment]:
        """Each text as one fragment, all of it in closed groups."""
        for text, at in zip(texts, self.words(texts)):
            if not text or (self.counts[at, 0] < 0).any():
                yield Fragment(sound=not text)
                continue
            n_a, n_b, n_groups, n_pairs = self.counts[at].sum(0).tolist()
            ends = np.cumsum(self.counts[at, 3])
            refs = np.arange(n_pairs) + np.repeat(self.starts[at] - (ends - self.counts[at, 3]), self.counts[at, 3])
            pairs, links = np.unique(self.pairs[refs], return_counts=True)
            yield Fragment(closed=True, n_a=n_a, n_b=n_b, n_groups=n_groups, groups="".join([self.groups[i] for i in at.tolist()]), pairs=pairs, links=links)

    def part(self, text: str, low: int, high: int) -> Fragment:
        """The fragment of the tokens that end after byte ``low`` and up to byte ``high`` of a
        space and ``text``, which starts and ends where both tokenizers end a token."""
        found = self.b.encode(text)
        if not self.covers(found, text):
            return Fragment(sound=False)
        a, b = np.array(self.a.coder.encode_ordinary(" " + text), np.int64), np.array(found, np.int64)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        inside_a, inside_b = ((e > low) & (e <= high) for e in (end_a, end_b))
        return self.closing(a[inside_a], b[inside_b], end_a[inside_a], end_b[inside_b])

    def closing(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> Fragment:
        """Ids with their ends, split at the first and the last common end."""
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        if not len(common):
            return Fragment(first=(a, b))
        (a1, b1), (a2, b2) = ((np.searchsorted(end_a, c, side="right"), np.searchsorted(end_b, c, side="right")) for c in (common[0], common[-1]))
        _, texts, pairs, _ = self.groups_of(a[a1:a2], b[b1:b2], end_a[a1:a2], end_b[b1:b2])
        pairs, links = np.unique(pairs, return_counts=True)
        return Fragment((a[:a1], b[:b1]), True, a2 - a1, b2 - b1, len(texts), "".join(texts), pairs, links, (a[a2:], b[b2:]))

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if not (x.sound and y.sound):
            return Fragment(sound=False)
        left = x.last if x.closed else x.first
        a, b = (np.concatenate([p, q]) for p, q in zip(left, y.first))
        if not y.closed:
            return Fragment(x.first, True, x.n_a, x.n_b, x.n_groups, x.groups, x.pairs, x.links, (a, b)) if x.closed else Fragment((a, b))
        if not x.closed:
            return Fragment((a, b), True, y.n_a, y.n_b, y.n_groups, y.groups, y.pairs, y.links, y.last)
        _, texts, pairs, _ = self.groups_of(a, b, np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        pairs, links = counted(np.concatenate([x.pairs, pairs, y.pairs]), np.concatenate([x.links, np.ones(len(pairs), np.int64), y.links]))
        return Fragment(x.first, True, x.n_a + len(a) + y.n_a, x.n_b + len(b) + y.n_b, x.n_groups + len(texts) + y.n_groups,
                        x.groups + "".join(texts) + y.groups, pairs, links, y.last)

    def finish(self, x: Fragment) -> Fragment:
        """A whole text's fragment: what comes before its first common end is its first group."""
        return self.join(Fragment(closed=True), x)


def ranges(text: str, most: int, margin: int = 4096) -> Iterator[tuple[str, int, int]]:
    """Cut a long text into ranges of about ``most`` characters, wherever that falls. Each comes
    with the whole words it touches and with the bytes, counted from a space before them, after
    which and up to which its tokens end. Where a word reaches over more than ``margin``
    characters, the cut moves to its end, so that no word is encoded again and again."""
    start = begin = 0
    while begin < len(text):
        cut = start + most
        after = _WORD.search(text, cut) if cut < len(text) else None
        end = after.start() if after else len(text)
        before = [m.start() for m in _WORD.finditer(text, max(cut - margin, start + 1), min(cut, end))]
        inside = after is not None and cut < end and bool(before) and end - before[-1] <= margin
        cut = cut if inside else end
        byte = lambda at: len(text[begin:at].encode("utf-8")) + 1
        yield text[begin:end], byte(start) if start > begin else 0, byte(cut)
        start, begin = cut, before[-1] + 1 if inside else end + 1


BLOCK = "block bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, groups array<string>, n_pairs array<bigint>, refs binary, links binary, pairs array<bigint>, docs array<bigint>"
_PARTS = "text_no bigint, part bigint, doc_id bigint, fragment binary"
_NAMES = [c.split()[0] for c in BLOCK.split(", ")]
_FANOUT = 8


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def _packed(number: int, ids: list, found: list[Fragment]) -> pa.RecordBatch:
    """Documents as one row that holds their distinct pairs once, each with the number of
    documents that link it, and per document the places of its pairs in that list."""
    pairs, refs = np.unique(np.concatenate([f.pairs for f in found]), return_inverse=True)
    row = [number, ids, [f.n_a for f in found], [f.n_b for f in found], [f.n_groups for f in found], [f.groups for f in found], [len(f.pairs) for f in found],
           pack_refs(refs), pack_refs(np.concatenate([f.links for f in found])), pairs, np.bincount(refs, minlength=len(pairs))]
    types = [pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 2]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], _NAMES)


def _blocks(rows: Iterator[tuple[int | None, Fragment]], source: int, digest: bool, most_pairs: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    number, ids, found, size = (TaskContext.get().partitionId() << 32) + source, [], [], 0
    for doc_id, fragment in rows:
        groups = fragment.groups[:-1]
        fragment.groups = hashlib.sha256(groups.encode("ascii")).hexdigest() if digest and groups else groups
        ids.append(doc_id)
        found.append(fragment)
        size += len(fragment.pairs) + len(fragment.groups) // 16 + 16
        if size >= most_pairs:
            yield _packed(number, ids, found)
            number, ids, found, size = number + 2, [], [], 0
    if ids:
        yield _packed(number, ids, found)


def _long_texts(texts: DataFrame, files, most: int) -> DataFrame | None:
    """Texts too long for one task to align, as (doc_id, fragment) with one fragment each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for doc_id, text in ((d.as_py(), t.as_py()) for b in batches for d, t in zip(b["doc_id"], b["text"])):
            for part, (words, low, high) in enumerate(ranges(text, most)):
                yield pa.RecordBatch.from_pylist([dict(text_no=number, part=part, doc_id=doc_id, words=words, low=low, high=high)], _RANGES)
            number += 1

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for b in batches:
            found = [pickle.dumps(aligner.part(*(b[c][i].as_py() for c in ("words", "low", "high")))) for i in range(len(b))]
            yield pa.RecordBatch.from_arrays([b["text_no"], b["part"], b["doc_id"], pa.array(found, pa.binary())], ["text_no", "part", "doc_id", "fragment"])

    def join(rows: pa.Table) -> pa.Table:
        aligner, rows = _aligner(*files.value), rows.sort_by("part")
        whole = reduce(aligner.join, (pickle.loads(f.as_py()) for f in rows["fragment"]))
        first = rows.slice(0, 1).select(["text_no", "part", "doc_id"])
        return first.set_column(1, "part", pa.array([rows["part"][0].as_py() // _FANOUT])).append_column("fragment", pa.array([pickle.dumps(whole)], pa.binary()))

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.mapInArrow(cut, "text_no bigint, part bigint, doc_id bigint, words string, low bigint, high bigint")
    found = kept(cuts.repartition(parts, "text_no", "part").mapInArrow(align, _PARTS), "text-ranges")
    last = found.agg(F.max("part")).first()[0]
    if last is None:
        return None
    while last > 0:
        found, last = found.groupBy("text_no", F.expr(f"part div {_FANOUT}")).applyInArrow(join, _PARTS), last // _FANOUT
    return found


_RANGES = pa.schema([("text_no", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("words", pa.string()), ("low", pa.int64()), ("high", pa.int64())])


def aligned_blocks(docs: DataFrame, ranks: bytes, model: bytes, digest: bool = False, most: int = 1 << 16) -> DataFrame:
    """``docs`` aligned and packed into blocks, written to the shared folder."""
    spark = docs.sparkSession
    short_batches(spark)
    files = spark.sparkContext.broadcast((ranks, model))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        return _blocks((row for b in batches for row in zip(b["doc_id"].to_pylist(), aligner.whole(b["text"].to_pylist()))), 0, digest)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        return _blocks(((d.as_py(), aligner.finish(pickle.loads(f.as_py()))) for b in batches for d, f in zip(b["doc_id"], b["fragment"])), 1, digest)

    blocks = texts.where(F.length("text") <= most).mapInArrow(align, BLOCK)
    long = _long_texts(texts.where(F.length("text") > most), files, most)
    return kept(blocks if long is None else blocks.unionByName(long.mapInArrow(pack, BLOCK)), "aligned-texts")


def link_counts(blocks: DataFrame) -> DataFrame:
    """Each linked id pair (a * 2^32 + b) with the number of documents that link it, and whether
    no other pair of its a has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("p.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("docs").alias("n"))
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    return counts.withColumn("a", first).join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, digest: bool = False, most: int = 1 << 16) -> DataFrame:
    """Align the ids that two tokenizers give each text of ``docs`` (doc_id, text).

    a is the byte-level tokenizer of the rank file ``ranks``, applied to a space and the text; b
    the piece model ``model``, which adds that space itself. Returns per row doc_id, n_a, n_b,
    n_groups, n_links (pairs of tokens that overlap), n_best (links whose id pair is, for its a,
    linked in most documents), count_sum (those numbers of documents, over all links) and
    groups: `a,a|b;a|b,b`, or with ``digest`` its SHA-256 in lower-case hex.

    Special tokens' strings are plain text. Null and empty texts, and texts whose pieces do not
    spell them exactly (such as those holding U+2581), have zeros and no groups. Repeated rows
    count as documents of their own, null ids stay null, other columns are ignored, and an empty
    table gives an empty result. Texts of more than ``most`` characters are shared out among tasks.
    """
    blocks = aligned_blocks(docs, ranks, model, digest, most)
    pairs = blocks.select("block", F.explode("pairs").alias("pair"))
    known = pairs.join(link_counts(blocks), "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("known"))
    rows = blocks.drop("pairs", "docs").join(known, "block", "left").select(*_NAMES[1:-2], F.col("known.n").alias("n"), F.col("known.best").alias("best"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].values if pa.types.is_list(batch[c].type) else batch[c][i].as_py() for c in batch.schema.names}
                ends = np.cumsum(row["n_pairs"].to_numpy())
                refs, links = unpack_refs(row["refs"]), unpack_refs(row["links"]).astype(np.int64)
                n, best = (np.asarray(row[c]).astype(np.int64) if len(refs) else _NONE for c in ("n", "best"))
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0) for x in (links, links * best[refs], links * n[refs])]
                columns = [row["doc_id"], row["n_a"], row["n_b"], row["n_groups"], *map(pa.array, sums), row["groups"]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return rows.mapInArrow(read, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
