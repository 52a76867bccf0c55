"""Packing tokenized documents into sequences of a fixed length by the sum-of-squares rule.

Texts stay where they are read: a task turns each into the lengths and checksums of its
pieces, and only those few numbers are shuffled. Pieces are dealt to groups of bounded size.
A group places its pieces from the longest to the shortest, each into the open sequence for
which the counts of open sequences per free length, squared and summed, become smallest; a new
sequence is opened when no open one has room. So no free length piles up without partners.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.byte_tokens import SPECIAL, ByteTokens, words_of
from tallyclean.llm.shared_tables import short_batches
from tallyclean.sources.workspace import kept

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
#: Most words whose ids a task remembers.
MOST_WORDS = 300_000


class _Documents:
    """Turns texts into little-endian 32-bit ids, remembering the ids of words."""

    def __init__(self, ranks: bytes):
        self.tokens, self.known = ByteTokens(ranks), {}
        self.end = np.uint32(self.tokens.special)

    def __call__(self, texts: list[str], end_id: int) -> Iterator[bytes]:
        words = [words_of(t) for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = list({w for ws in words for w in ws[1:]} - self.known.keys())
        special = [w for w in new if SPECIAL in w]
        plain = [w for w in new if SPECIAL not in w] if special else new
        ids, counts = self.tokens.encode(plain)
        data, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
        self.known.update(zip(plain, (data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        self.known.update((w, self._whole(" " + w)) for w in special)
        last = np.array([end_id], "<u4").tobytes()
        for ws in words:
            yield b"".join([self._whole(ws[0]), *[self.known[w] for w in ws[1:]], last])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokens.coder.encode(text, allowed_special="all"), "<u4").tobytes()


def token_pieces(docs: DataFrame, ranks: bytes, most: int, end_id: int) -> DataFrame:
    """Every text's ids, ended by ``end_id``, cut into pieces of ``most`` ids of which only the
    first may be shorter: doc_id, piece, start, length, ids_crc32."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _Documents(shared.value)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist(), end_id)):
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // most)):
                    end = start + ((n - 1) % most + 1 if piece == 0 else most)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, _TYPES)], names=_NAMES)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def place(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each length, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts, opened, used = np.zeros(most + 1), [[] for _ in range(most + 1)], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        room = counts[n:most]
        if room.any():
            # Moving one sequence from free length g to g - n changes the sum by
            # 2 * (counts[g - n] - counts[g] + 1); one that fills up is no longer open.
            change = np.where(room > 0, counts[:most - n] - room + 1, np.inf)
            if room[0]:
                change[0] = 0.5 - room[0]
            left = int(change.argmin())
            counts[left + n] -= 1
            sequence[i] = opened[left + n].pop()
        else:
            left, sequence[i], used = most - n, used, used + 1
        offset[i] = most - left - n
        if left:
            counts[left] += 1
            opened[left].append(int(sequence[i]))
    return sequence, offset


def pack_documents(docs: DataFrame, ranks: bytes, most: int = 1024, end_id: int = 2, group_rows: int = 16384) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``most`` token ids.

    A document is its text's ids followed by ``end_id``; a null or empty text is ``end_id``
    alone. A longer one is cut into full pieces, the first of which may be shorter. Returns per
    piece doc_id, piece, start (ids before it), length, ids_crc32 (of its ids as little-endian
    32-bit numbers), sequence_id and offset. Repeated rows and ids are packed once per row, null ids stay null, other columns are
    ignored, and an empty table gives an empty result.

    ``group_rows`` is the number of pieces packed together by one task; each group leaves about
    one sequence partly empty.
    """
    short_batches(docs.sparkSession)
    pieces = kept(token_pieces(docs, ranks, most, end_id), "token-pieces")
    groups = max(1, round(pieces.count() / group_rows))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(rows: pa.Table) -> pa.Table:
        sequence, offset = place(rows["length"].to_numpy(), most)
        numbers = sequence + (rows["_group"].to_numpy() << 32)
        return rows.drop_columns("_group").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offset))

    return dealt.groupBy("_group").applyInArrow(pack, f"{PIECES}, sequence_id bigint, offset bigint")
