"""Work done once per distinct word instead of once per word of a text.

Documents are packed into blocks. A block holds its distinct words once, and each document
as numbers into that list, so the table of (block, word) rows is far smaller than the text.
An operator works on that table with Spark (joins, counts, encoders), and the answers go
back to the blocks, where every document reads them off by position.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.shared_tables import released, short_batches
from tallyclean.sources.workspace import checkpoint_root

BLOCK = "block bigint, kind int, doc_id array<bigint>, n_words array<int>, refs binary, words array<binary>, learned array<bigint>, texts binary, n_bytes array<int>, marks array<int>"
_ARROW = pa.schema([
    ("block", pa.int64()), ("kind", pa.int32()), ("doc_id", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
    ("refs", pa.binary()), ("words", pa.list_(pa.binary())), ("learned", pa.list_(pa.int64())),
    ("texts", pa.binary()), ("n_bytes", pa.list_(pa.int32())), ("marks", pa.list_(pa.int32())),
])


def pack_refs(refs: np.ndarray) -> bytes:
    """Word numbers as compressed byte planes."""
    return zstandard.compress(np.ascontiguousarray(refs.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def unpack_refs(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


class _Open:
    """A block that is still being filled."""

    def __init__(self, kind: int):
        self.texts, self.marks = [], []
        self.kind, self.ids, self.counts, self.refs, self.learned, self.size = kind, [], [], [], [], 0
        self.known = defaultdict(count().__next__)  # numbers each new word

    def add(self, doc_id: int, text: str | None, learn: bool, lower: bool, mark: int | None) -> None:
        data = (text or "").encode("utf-8", "replace")
        words = (data.lower() if lower else data).split()
        own = np.fromiter(map(self.known.__getitem__, words), np.uint32, len(words))
        if learn:
            self.learned.append(own)
        self.ids.append(doc_id)
        self.counts.append(len(words))
        self.refs.append(own)
        self.size += len(data)
        if mark is not None:
            self.texts.append(data)
            self.marks.append(mark)

    def packed(self, number: int) -> pa.RecordBatch:
        learned = np.bincount(np.concatenate([*self.learned, np.zeros(0, np.uint32)]), minlength=len(self.known))
        row = [[number], [self.kind], [self.ids], [self.counts], [pack_refs(np.concatenate(self.refs))], [list(self.known)], [learned]]
        row += [[zstandard.compress(b"".join(self.texts), 3)], [[len(t) for t in self.texts]], [self.marks]] if self.marks else [[None]] * 3
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, _ARROW.types)], schema=_ARROW)


def _blocks(batches: Iterator[pa.RecordBatch], lower: bool, most_bytes: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number, opened = TaskContext.get().partitionId() << 32, {}
    for batch in batches:
        for values in zip(*(batch.column(name) for name in ("kind", "doc_id", "text", "learn", "mark"))):
            kind, doc_id, text, learn, mark = (v.as_py() for v in values)
            block = opened.setdefault(kind, _Open(kind))
            block.add(doc_id, text, learn, lower, mark)
            if sum(b.size for b in opened.values()) >= most_bytes:
                # No name is kept for the full block: it must not outlive its row.
                yield opened.pop(max(opened, key=lambda k: opened[k].size)).packed(number)
                number += 1
    for block in opened.values():
        yield block.packed(number)
        number += 1


def word_blocks(docs: DataFrame, lower: bool = False, learn=None, kind=None, most_bytes: int = 32 << 20, marks=None) -> DataFrame:
    """``docs`` (doc_id, text) as blocks of about ``most_bytes`` of text, written to the
    shared folder so that every later step reads the same blocks. They are bucketed by block:
    answers come to them, and they need no shuffle.

    Words are runs of anything but ASCII white space, with A-Z lower-cased if ``lower``.
    ``learn`` is a condition on ``docs``; ``learned`` counts each word in the rows it holds for.
    ``kind`` is a small number per row, such as of its language; a block has rows of one kind.
    With ``marks``, a number per row, a block also holds its texts as they are, compressed one
    after another, with their lengths and marks.
    """
    spark = docs.sparkSession
    short_batches(spark)
    name = f"word_blocks_{uuid.uuid4().hex}"
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(F.lit(False) if learn is None else learn, F.lit(False)).alias("learn"), (F.lit(0) if kind is None else kind).cast("int").alias("kind"), (F.lit(None) if marks is None else marks).cast("int").alias("mark"))
    blocks = rows.mapInArrow(lambda batches: released(_blocks(batches, lower, most_bytes)), BLOCK)
    writer = blocks.write.format("parquet").option("compression", "zstd").option("path", f"{checkpoint_root(spark)}/tallyclean/{name}")
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(name)
    return spark.table(name)


def block_words(blocks: DataFrame) -> DataFrame:
    """The distinct words of every block: block, kind, at (the word's number), word, learned."""
    words = blocks.select("block", "kind", F.posexplode(F.arrays_zip("words", "learned")).alias("at", "w"))
    return words.select("block", "kind", "at", F.col("w.words").alias("word"), F.col("w.learned").alias("learned"))


def packer(key: str, order: str, most_rows: int = 200_000) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns a task's rows into (key, piece): for each key that the task meets,
    its rows in one compressed piece, sorted by ``order``."""
    def packed(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).sort_by([(key, "ascending"), (order, "ascending")]).combine_chunks()
        keys, data = table[key].to_numpy(), []
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table.slice(start, end - start))
            data.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(keys[starts]), pa.array(data, pa.binary())], ["key", "piece"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch)
            if held >= most_rows:
                yield packed(waiting)
                waiting, held = [], 0
        if held:
            yield packed(waiting)

    return pieces


def gathered(rows: DataFrame, key: str, order: str) -> DataFrame:
    """``rows`` as (key, piece). Pieces take far less room in a shuffle than their rows."""
    return rows.mapInArrow(packer(key, order), f"key {rows.schema[key].dataType.simpleString()}, piece binary")


def unpack(piece: bytes) -> pa.Table:
    return pa.ipc.open_stream(piece).read_all()


def read_off(blocks: DataFrame, pieces: DataFrame, reader: Callable[[pa.Table], Callable[[list], pd.DataFrame]], schema: str, most_words: int = 50_000) -> DataFrame:
    """Bring answers (block, at, ...), as ``pieces`` by block and at, back to the documents of
    each block.

    ``reader`` gets a block's answers in the order of its word numbers. It returns a function
    from a list of (doc_id, word numbers) to rows of ``schema``, which is called for a few
    documents at a time, so that a block's results are never held together.
    """
    found = pieces.groupBy(F.col("key").alias("block")).agg(F.collect_list("piece").alias("pieces"))
    packed = blocks.select(F.col("block").alias("packed"), "doc_id", "n_words", "refs")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pieces = [] if row.pieces is None else [unpack(p) for p in row.pieces]
                texts = reader(pa.concat_tables(pieces).sort_by("at") if pieces else None)
                refs, ends = unpack_refs(row.refs), np.cumsum(row.n_words)
                part = (ends - row.n_words) // most_words
                for docs in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(part)) + 1):
                    yield texts([(row.doc_id[i], refs[ends[i] - row.n_words[i]:ends[i]]) for i in docs])

    return packed.join(found, F.col("packed") == F.col("block"), "left").select("doc_id", "n_words", "refs", "pieces").mapInPandas(lambda batches: released(read(batches)), schema)
