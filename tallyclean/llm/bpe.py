"""BPE encoding and decoding through a table of distinct words.

A tokenizer whose pre-tokenizer never joins text across white space encodes a text as the
sequence of its words' encodings. So Spark splits the texts, each distinct word is encoded
once, and the ids are joined back by the words' positions. Decoding joins the ids with the
tokenizer's id-to-piece table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.shared_tables import released
from tallyclean.llm.word_table import block_words, gathered, packer, read_off, unpack, word_blocks

TOKENS = "doc_id bigint, ids array<int>, decoded string"


def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_to_piece(definition: str) -> np.ndarray:
    """The piece of every id, by id."""
    vocabulary = load_tokenizer(definition).get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values()) + 1, None, object)
    pieces[list(vocabulary.values())] = list(vocabulary)
    return pieces


def encode_words(words: DataFrame, definition: str, most_known: int = 500_000) -> DataFrame:
    """The ids of each of ``words`` (block, at, word) as pieces of (block, at, ids), each distinct
    word encoded once: all rows of a word are dealt to one task, which keeps what it has
    encoded, as bytes, and starts anew after ``most_known`` words. The task packs its ids
    itself, so it needs one Python process, not two, and encodes in one thread."""
    shared = words.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # there is a task for each core already
        tokenizer, known = load_tokenizer(shared.value), {}
        for piece in (piece for batch in batches for piece in batch.column("piece")):
            rows = unpack(piece.as_py())
            column = rows["word"].to_pylist()
            if len(known) > most_known:
                known.clear()
            new = list({w for w in column if w not in known})
            for start in range(0, len(new), 4096):
                part = new[start:start + 4096]
                found = tokenizer.encode_batch_fast([w.decode("utf-8") for w in part], add_special_tokens=False)
                known.update(zip(part, (np.array(e.ids, np.int32).tobytes() for e in found)))
            each = [known[w] for w in column]
            ends = np.cumsum([0, *map(len, each)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(each), np.int32)))
            yield pa.RecordBatch.from_arrays([rows["block"].combine_chunks(), rows["at"].combine_chunks(), ids], ["block", "at", "ids"])

    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = gathered(words.select(F.pmod(F.hash("word"), F.lit(parts)).alias("part"), "block", "at", "word"), "part", "word")
    pack = packer("block", "at")
    return dealt.repartition(parts, "key").mapInArrow(lambda batches: released(pack(encoded(batches))), "key bigint, piece binary")


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every text of ``docs`` (doc_id, text) and the text they decode to.

    ``definition`` is the tokenizer's JSON text; no special tokens are added, and a special
    token's own string in a text is encoded as that token. Returns doc_id, ids, decoded.
    Null texts, empty texts and texts of white space have no ids and decode to the empty
    text. Repeated rows and ids stay as they are; an empty table gives an empty result.
    """
    blocks = word_blocks(docs)
    pieces = docs.sparkSession.sparkContext.broadcast(id_to_piece(definition))

    def reader(found: pa.Table | None):
        ids = pa.array([], pa.list_(pa.int32())) if found is None else found["ids"].combine_chunks()
        flat, lengths = ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()).astype(np.int64)
        starts = np.cumsum(lengths) - lengths

        def texts(docs: list) -> pd.DataFrame:
            rows = []
            for doc_id, refs in docs:
                n = lengths[refs]
                ends = np.cumsum(n)
                own = flat[np.arange(n.sum()) + np.repeat(starts[refs] - (ends - n), n)]
                rows.append((doc_id, own, " ".join(pieces.value[own])))
            return pd.DataFrame(rows, columns=["doc_id", "ids", "decoded"])

        return texts

    return read_off(blocks, encode_words(block_words(blocks), definition), reader, TOKENS)


def read_definition(folder: str | None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` of ``folder`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def digests(tokens: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids joined by blanks and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.encode(ids, "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
