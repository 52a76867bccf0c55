"""Packing, tokenizer alignment and whitening against the tokenizer libraries and plain loops,
on small rows made up for these tests."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyclean.llm import alignment, packing, whitening
from tallyclean.llm.byte_tokens import ByteTokens, read_tokenizer

TEXTS = [
    (1, None), (2, ""), (3, " "), (4, "  a  b "), (5, "a▁b c d"), (6, "x <|endoftext|> y<s> </s>"), (7, "\n\nfoo\n bar\t baz\n"),
    (8, "日本語 テスト。émigré " + "é" * 50), (9, "word " * 3000 + "a▁"), (10, "longword" * 2000), (12, "\nb"), (13, "a\n"),
    (11, " ".join(f"naïve{i} 漢字{i * i}  " for i in range(3000))), (14, "a b"), (14, "a b"), (None, "a b c"), (15, "\x00 \x1c x"),
]
DOCS = "doc_id bigint, text string, part int, sequence_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], DOCS).repartition(3)


def tokenizer(special_as_text: bool) -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = special_as_text
    return found


def test_packed_pieces_are_the_documents(spark, docs):
    own, ranks = tokenizer(False), read_tokenizer(None, "byte_bpe_50k.tiktoken")
    got = packing.pack_documents(docs, ranks, most=100, group_rows=8).collect()
    want = Counter()
    for doc_id, text in TEXTS:
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for piece in range(-(-len(ids) // 100)):
            end = start + ((len(ids) - 1) % 100 + 1 if piece == 0 else 100)
            want[doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
            start = end
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    filled = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 100
    assert packing.pack_documents(spark.createDataFrame([], DOCS), ranks).count() == 0


def test_few_sequences():
    lengths = np.random.default_rng(1).integers(1, 400, 5000)
    sequence, offset = packing.place(lengths, 1024)
    assert sequence.max() + 1 <= 1.002 * lengths.sum() / 1024 + 1
    assert (np.bincount(sequence, lengths) == np.array([(offset + lengths)[sequence == i].max() for i in range(sequence.max() + 1)])).all()


def align_by_hand(text: str, a: list[int], b: list[int], in_a: list[bytes], in_b: list[bytes]) -> tuple[str, list]:
    """Walk along both token lists, closing a group wherever both end."""
    if not text or not b"".join(in_a) == b"".join(in_b) == (" " + text).encode():
        return "", []
    groups, open_a, open_b, links, left_a, left_b = [], [], [], [], 0, 0
    a, b = iter(zip(a, map(len, in_a))), iter(zip(b, map(len, in_b)))
    while True:
        if left_a == left_b == 0:
            groups += [",".join(map(str, open_a)) + "|" + ",".join(map(str, open_b))] if open_a else []
            open_a, open_b = [], []
        if left_a == 0:
            id_a, left_a = next(a, (None, 0))
            if id_a is None:
                return ";".join(groups), links
            open_a.append(id_a)
        if left_b == 0:
            id_b, left_b = next(b)
            open_b.append(id_b)
        links.append((id_a, id_b))
        step = min(left_a, left_b)
        left_a, left_b = left_a - step, left_b - step


@pytest.mark.parametrize("most", [100, 1 << 16])
def test_alignment_by_hand(spark, docs, most):
    """Also with texts cut into ranges of 100 characters, inside words and characters' tokens."""
    files = [read_tokenizer(None, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    own, pieces, spelled = tokenizer(True), sentencepiece.SentencePieceProcessor(model_proto=files[1]), ByteTokens(files[0]).pieces
    rows, documents = [], Counter()
    for doc_id, text in TEXTS:
        a, b = own.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        in_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, links = align_by_hand(text or "", a, b, [spelled[i] for i in a], in_b)
        rows.append((doc_id, len(a) if links else 0, len(b) if links else 0, groups, links))
        documents.update(set(links))
    highest = {a: max(n for (x, _), n in documents.items() if x == a) for a in {a for a, _ in documents}}
    want = Counter((i, a, b, groups.count("|"), len(links), sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links), groups) for i, a, b, groups, links in rows)
    assert Counter(map(tuple, alignment.align_tokenizers(docs, *files, most=most).collect())) == want
    assert alignment.align_tokenizers(spark.createDataFrame([], DOCS), *files).count() == 0


def test_whitening(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)) * np.arange(1, 9)
    odd = [(None, x[0].tolist()), (900, None), (901, [float("nan")] * 8), (902, [1.0, None]), (903, []), (904, [1.0] * 7), (905, [float("inf")] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = whitening.whiten(spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, component int")).collect()
    whole = np.floor(x * 256).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    white = (whole - whole.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = {(r.vec_id, r.component): r for r in got}
    assert len(got) == len(found) == 301 * 4
    for c in range(4):
        own = np.array([found[i, c + 1].whitened for i in range(300)])
        assert np.allclose(own * np.sign(own @ white[:, c]), white[:, c], atol=1e-9)
        assert found[None, c + 1].whitened == own[0]
        assert found[0, c + 1].explained == pytest.approx(values[::-1][c] / values.sum())
    assert all(found[i, 1].deviation == int(((300 * whole[i] - whole.sum(0)) ** 2).sum()) for i in range(300))
    assert got[0].n == 300 and got[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(i, [float(i), 3.0, 2.0 * i]) for i in range(9)], "vec_id bigint, embedding array<double>"))
    assert {r.component for r in flat.collect()} == {1}


def test_close_eigenvalues():
    rng = np.random.default_rng(0)
    for values in ([5, 5, 5 + 1e-9, 5 + 1e-12, 3, 3, 1e-3, 0, 0], [1e6, 1e6 - 1e-6, 1, 1], [2.0], [0.0, 0.0]):
        q = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0]
        v = (q * np.array(values)) @ q.T
        v = (v + v.T) / 2
        found, x = whitening.eigenvectors(v)
        assert np.abs(v.astype(np.longdouble) @ x - x * found).max() <= 1e-17 * max(values)
        assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-14
