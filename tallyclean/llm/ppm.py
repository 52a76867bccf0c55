"""Scoring texts by prediction by partial matching over bytes.

Each byte of a text, and its end, is predicted from the six bytes before it, whatever they are:
blanks, line ends and the words before count as any other byte. A byte that did not follow
the longest known context escapes to the next shorter one, where the bytes already ruled out
no longer count.

A byte's probability depends only on the run of seven bytes that ends with it. So the runs of
all texts are counted as a table, each distinct run is scored once, next to the counts of all
contexts that it needs, and every text adds up its own runs. The table is dealt out by the
three bytes before the last one; only runs of up to three bytes, whose number has a bound
that no amount of text can raise, are known to every task.

Training texts may be of several kinds, such as languages. Each kind has its own counts, and a
text's probability is the mixture of the kinds', so scoring needs no knowledge of a text's kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclean.llm.shared_tables import released
from tallyclean.llm.word_table import block_words, gathered, unpack, unpack_refs, word_blocks
from tallyclean.sources.workspace import checkpoint_root, kept

#: Stands before and after every text; UTF-8 never contains it.
EDGE = 0xFF
#: Length of the longest runs that every task knows, and the number of parts of the others.
SHORT, PARTS = 3, 1024
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
_RUNS = "block bigint, part int, runs binary, n binary"


def _packed(values: np.ndarray) -> bytes:
    """An array's rows as compressed byte planes."""
    return zstandard.compress(np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def _unpacked(data: bytes, dtype: type, width: int = 1) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize * width, -1)
    values = np.ascontiguousarray(planes.T).view(dtype)
    return values if width > 1 else values.reshape(-1)


def _last(n: int) -> int:
    """The bits of a run's last ``n`` bytes."""
    return (1 << 8 * n) - 1


def runs_of(texts: list[bytes], order: int) -> np.ndarray:
    """For each byte of the texts and each text's end: it and the ``order`` (up to 6) bytes
    before it as one number, the last byte lowest."""
    gap = bytes([EDGE]) * max(order, 1)
    data = np.frombuffer(gap + b"".join([part for text in texts for part in (text, gap)]), np.uint8)
    runs = data.astype(np.int64)
    for back in range(1, order + 1):
        runs[back:] |= data[:-back].astype(np.int64) << 8 * back
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    skipped = np.arange(1, len(texts) + 1) * (len(gap) - 1) + 1
    return runs[np.arange(lengths.sum()) + np.repeat(skipped, lengths)]


def _summed(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs in order, and the sum of each one's counts."""
    by = np.argsort(runs, kind="stable")  # fast where sorted runs follow each other
    runs = runs[by]
    first = np.flatnonzero(np.diff(runs, prepend=-1))
    return runs[first], np.add.reduceat(counts[by], first) if len(first) else counts[:0]


def _text_groups(data: bytes, lengths: np.ndarray, most_bytes: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """A block's texts, a few megabytes at a time, with their places in the block."""
    ends = np.cumsum(lengths, dtype=np.int64)
    for places in np.split(np.arange(len(ends)), np.flatnonzero(np.diff((ends - lengths) // most_bytes)) + 1):
        yield places, [data[ends[i] - lengths[i]:ends[i]] for i in places]


def _block_runs(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of a block, their counts and their parts, always in the same order: by
    part, then by the last bytes, as runs with the same ending have similar probabilities and
    pack well side by side. A run's top byte is the mark of its text."""
    lengths, marks = np.array(row["n_bytes"], np.int64), np.array(row["marks"], np.int64)
    every, filled = np.empty(lengths.sum() + len(lengths), np.uint64), 0
    for places, texts in _text_groups(zstandard.decompress(row["texts"]), lengths, 2 << 20):
        new = runs_of(texts, order) | np.repeat(marks[places] << 56, lengths[places] + 1)
        every[filled:filled + len(new)] = new.byteswap().view(np.uint64)
        filled += len(new)
    every.sort()  # by the last bytes, as these come first now
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    runs, n = every[first].byteswap().view(np.int64), np.diff(first, append=len(every))
    del every
    part = (((runs >> 8 & _last(SHORT)) * 0x9E3779B1 >> 20) % PARTS).astype(np.int16)
    by = np.argsort(part, kind="stable")
    return runs[by], n[by], part[by]


def _unmarked(runs: np.ndarray) -> np.ndarray:
    """The runs of a block or part without marks, each once, in the order of ``_block_runs``."""
    runs = runs & _last(7)
    return runs[np.flatnonzero(np.diff(runs, prepend=-1))]


class Places:
    """Where each of many distinct numbers stands in an array. A number that another one keeps
    out of its slot in one table goes to the next, smaller table."""

    def __init__(self, known: np.ndarray):
        self.known, self.tables = known, []
        left = np.arange(len(known), dtype=np.int32)
        while len(left):
            self.tables.append(np.zeros(1 << (2 * len(left)).bit_length(), np.int32))
            slots = self._slots(known[left], len(self.tables) - 1)
            self.tables[-1][slots] = left
            left = left[self.tables[-1][slots] != left]

    def _slots(self, values: np.ndarray, table: int) -> np.ndarray:
        bits = len(self.tables[table]).bit_length() - 1
        return (values.view(np.uint64) * np.uint64(pow(0x9E3779B97F4A7C15, table + 1, 1 << 64)) >> np.uint64(64 - bits)).view(np.int64)

    def of(self, values: np.ndarray) -> np.ndarray:
        """The place of each of ``values``, all of which are known."""
        found = self.tables[0][self._slots(values, 0)]
        wrong = np.flatnonzero(self.known[found] != values)
        for table in range(1, len(self.tables)):
            found[wrong] = self.tables[table][self._slots(values[wrong], table)]
            wrong = wrong[self.known[found[wrong]] != values[wrong]]
        return found


def count_runs(blocks: DataFrame, order: int) -> DataFrame:
    """How often each run occurs in every block, packed by part. Marks are 0, or 1 more than the
    kind that learns from the text. Part -1 holds the last ``SHORT`` bytes of the runs to learn
    from."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs, n, part = _block_runs(row, order)
                ends = [0, *np.flatnonzero(np.diff(part)) + 1, len(part)]
                parts = [(int(part[i]), runs[i:j], n[i:j]) for i, j in zip(ends, ends[1:])]
                learned = runs >> 56 > 0
                if learned.any():
                    parts.append((-1, *_summed(runs[learned] & (_last(SHORT) | 0x7F << 56), n[learned])))
                columns = [[row["block"]] * len(parts), [p for p, _, _ in parts], [_packed(r) for _, r, _ in parts], [_packed(c) for _, _, c in parts]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["block", "part", "runs", "n"])

    return kept(blocks.select("block", "texts", "n_bytes", "marks").mapInArrow(lambda batches: released(counted(batches)), _RUNS), "byte-runs")


@dataclass
class ContextCounts:
    """Counts of runs of several lengths (sorted, the length in the top byte), and for each
    context its followers' total, how many different ones there are, and their total in the
    next shorter context. The last entry of each is beyond every run."""

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, runs: np.ndarray, counts: np.ndarray, lengths: range, below: ContextCounts | None = None) -> ContextCounts:
        """Of the last bytes of ``runs``, as many as each of ``lengths``; ``below`` has the
        counts of shorter runs."""
        each = [_summed(runs & _last(n), counts) for n in lengths]
        beyond = np.array([np.iinfo(np.int64).max])
        grams = np.concatenate([*(r | n << 56 for n, (r, _) in zip(lengths, each)), beyond])
        counts = np.concatenate([*(c for _, c in each), [0]]).astype(float)
        own = cls(grams, counts, beyond, *np.zeros((3, 1)))
        in_parent = [np.zeros(0)]
        for n, (r, _) in zip(lengths, each):
            table = own if n > lengths[0] else below
            in_parent.append(np.zeros(len(r)) if table is None else table.count(r & _last(n - 1) | n - 1 << 56))
        context = np.concatenate([np.zeros(0, np.int64), *(r >> 8 | n - 1 << 56 for n, (r, _) in zip(lengths, each))])
        first = np.flatnonzero(np.diff(context, prepend=-1))
        sums = [np.append(np.add.reduceat(w, first) if len(first) else w, 0) for w in (counts[:-1], np.ones(len(context)), np.concatenate(in_parent))]
        return cls(grams, counts, np.append(context[first], beyond), *sums)

    def count(self, runs: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.runs, runs)
        return np.where(self.runs[at] == runs, self.counts[at], 0)


def log10_runs(runs: np.ndarray, order: int, longer: ContextCounts, short: ContextCounts) -> np.ndarray:
    """log10 probability of the last byte of each run after the bytes before it."""
    result, todo = np.zeros(len(runs)), np.arange(len(runs))
    gone_total, gone_kinds = np.zeros(len(runs)), np.zeros(len(runs))
    for k in range(order, -1, -1):
        table = longer if k >= SHORT else short
        body = runs[todo] & _last(k + 1)
        context = body >> 8 | k << 56
        at = np.searchsorted(table.contexts, context)
        known = table.contexts[at] == context
        total = np.where(known, table.totals[at] - gone_total[todo], 0)
        kinds = np.where(known, table.kinds[at] - gone_kinds[todo], 0)
        count = table.count(body | k + 1 << 56)
        seen = count > 0
        escaped = known & ~seen & (kinds > 0)
        sure = np.maximum(total + kinds, 1)
        result[todo[seen]] += np.log10(count[seen] / sure[seen])
        result[todo[escaped]] += np.log10(kinds[escaped] / sure[escaped])
        gone_total[todo[known]], gone_kinds[todo[known]] = table.shorter[at[known]], table.kinds[at[known]]
        todo = todo[~seen]
    result[todo] -= np.log10(np.maximum(1, 256 - gone_kinds[todo]))
    return result


def short_runs(runs: DataFrame, kinds: list[int], order: int) -> list[ContextCounts]:
    """The counts of all runs of up to ``SHORT`` bytes for each of ``kinds``."""
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(_unpacked(row[name], np.int64)) for name in ("runs", "n")], ["run", "n"])

    counts = runs.where("part = -1").select("runs", "n").mapInArrow(opened, "run bigint, n bigint")
    rows = counts.groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    run, n = (rows[name].to_numpy() for name in ("run", "n"))
    return [ContextCounts.of(run[own], n[own], range(1, min(SHORT, order + 1) + 1)) for own in (run >> 56 == k + 1 for k in kinds)]


def score_runs(runs: DataFrame, kinds: list[int], order: int) -> DataFrame:
    """log10 probabilities by each of ``kinds`` for the distinct runs of every block, packed by
    part: block, part, log10. They are in the order of ``_block_runs``, so the runs themselves
    need not travel, and are rounded to 16 bits after the first, for the rest hardly packs."""
    shared = runs.sparkSession.sparkContext.broadcast(short_runs(runs, kinds, order))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch.column("part").to_pylist(), batch.column("rows").to_pylist()):
                each = [_unpacked(r["runs"], np.int64) for r in rows]
                marked, n = np.concatenate(each), np.concatenate([_unpacked(r["n"], np.int64) for r in rows])
                every = marked & _last(7)
                distinct, which = np.unique(every, return_inverse=True)
                values = np.zeros((len(distinct), len(kinds)), np.float32)
                for i, (k, short) in enumerate(zip(kinds, shared.value)):
                    own = marked >> 56 == k + 1
                    longer = ContextCounts.of(every[own], n[own], range(SHORT + 1, order + 2), short)
                    values[:, i] = log10_runs(distinct, order, longer, short)
                values = (values.view(np.uint32) + 64 & 0xFFFFFF80).astype(np.uint32).view(np.float32)
                answers = [of[np.flatnonzero(np.diff(of, prepend=-1))] for of in np.split(which, np.cumsum([len(e) for e in each])[:-1])]
                columns = [[r["block"] for r in rows], [part] * len(rows), [_packed(values[of]) for of in answers]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], ["block", "part", "log10"])

    parts = runs.where("part >= 0").groupBy("part").agg(F.collect_list(F.struct("block", "runs", "n")).alias("rows"))
    return parts.select("part", "rows").mapInArrow(lambda batches: released(scored(batches)), "block bigint, part int, log10 binary")


def score_texts(docs: DataFrame, learn: Column, kind: Column | None = None, kinds: int = 1, order: int = 6) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the rows that ``learn`` holds for.

    ``kind`` numbers each row's kind from 0 to ``kinds`` - 1. Returns doc_id, n_tokens, n_known
    (tokens that occur in training texts), train_tokens, base_score (log10 probability by
    add-one word frequencies) and score (by the byte model). Tokens are a text's words, A-Z
    lower-cased, and one end; the byte model predicts the text as it is, with capitals and
    white space. Null texts count as empty and consist of the end alone. Without training
    rows every byte is equally likely.
    """
    checkpoint_root(docs.sparkSession)
    kind = F.lit(0) if kind is None else kind
    blocks = word_blocks(docs, lower=True, learn=learn, marks=F.when(learn, kind + 1).otherwise(0), most_bytes=16 << 20)
    words = block_words(blocks)
    # A block holds a word once, so a word has at most as many rows as there are blocks.
    same = Window.partitionBy("word")
    counts = kept(words.select("block", "at", F.sum("learned").over(same).alias("c"), (F.min("block").over(same) == F.col("block")).alias("first")), "word-counts")
    ends = {r["k"]: r["count"] for r in docs.where(learn).groupBy(kind.alias("k")).count().collect()}
    texts_learned = sum(ends.values())
    distinct, total = counts.where("first and c > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("c"), F.lit(0))).first()
    known, trained = distinct + (texts_learned > 0), total + texts_learned
    learned_kinds = [k for k in range(kinds) if ends.get(k)] or [0]
    shares = np.log10([ends.get(k, 1) / max(texts_learned, 1) for k in learned_kinds])
    end_base, size = np.log10(texts_learned + 1), np.log10(trained + known + 1)

    answers = gathered(counts.select("block", "at", "c"), "block", "at")
    by_word = answers.groupBy(F.col("key").alias("block")).agg(F.collect_list("piece").alias("pieces"))
    by_run = score_runs(count_runs(blocks, order), learned_kinds, order).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "log10"))).alias("parts"))

    def scored(row) -> Iterator[pd.DataFrame]:
        pieces = [] if row.pieces is None else [unpack(p) for p in row.pieces]
        c = pa.concat_tables(pieces).sort_by("at")["c"].to_numpy() if pieces else np.zeros(0, np.int64)
        base, seen = np.log10(c + 1.0), c > 0
        refs, word_ends = unpack_refs(row.refs), np.cumsum(row.n_words)
        runs = Places(_unmarked(_block_runs(row._asdict(), order)[0]))
        log10 = np.concatenate([_unpacked(r["log10"], np.float32, len(shares)).reshape(-1, len(shares)) for r in row.parts])
        for places, texts in _text_groups(zstandard.decompress(row.texts), row.n_bytes, 2 << 20):
            lengths = row.n_bytes[places].astype(np.int64) + 1
            each = shares + np.add.reduceat(log10[runs.of(runs_of(texts, order))], np.cumsum(lengths) - lengths, axis=0, dtype=float)
            most = each.max(axis=1)
            mixed = most + np.log10(np.sum(10 ** (each - most[:, None]), axis=1))
            values = []
            for i, score in zip(places, mixed):
                own = refs[word_ends[i] - row.n_words[i]:word_ends[i]]
                n = len(own) + 1
                values.append((row.doc_id[i], n, int(seen[own].sum()) + (texts_learned > 0), base[own].sum() + end_base - n * size, score))
            yield pd.DataFrame(values, columns=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from scored(row)  # frees one block's runs before the next

    packed = blocks.select("block", "doc_id", "n_words", "refs", "texts", "n_bytes", "marks").join(by_word, "block", "left").join(by_run, "block")
    return packed.drop("block").mapInPandas(lambda batches: released(read(batches)), SCORES).withColumn("train_tokens", F.lit(trained).cast("bigint"))


def most_common(docs: DataFrame, column: str, kinds: int = 8) -> Column:
    """A number per row for ``score_texts``: the rank of its value of ``column`` among the
    most common ones, and the last number for all other values and null."""
    counts = docs.where(F.col(column).isNotNull()).groupBy(column).count()
    top = [r[column] for r in counts.orderBy(F.desc("count"), column).limit(kinds - 1).collect()]
    return F.coalesce(*[F.when(F.col(column) == value, i) for i, value in enumerate(top)], F.lit(kinds - 1))
