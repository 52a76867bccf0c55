"""The training-text operators against brute force on small rows made up for these tests:
null and empty texts, one-word texts, repeated rows, texts that share passages."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyclean.llm import bpe, fingerprints, mixing, passages, ppm, quality, shingle_join, surrogates, toxicity, vector_neighbours
from tallyclean.llm.components import components
from tallyclean.llm.word_table import block_words, unpack, word_blocks

DOCS = "doc_id bigint, text string, source string, lang string, word string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["stone", "river", "under", "Tall", "wind,", "é", "light.", "door"]) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 300)
    near = base.split()
    near[5] = "changed"
    return {
        1: base, 2: base, 3: " ".join(near), 4: prose(2, 100) + " " + base[500:1200] + " " + prose(3, 50), 5: None, 6: "", 7: " \t\n",
        8: "word", 9: prose(4, 4), 10: "ab" * 600, 11: prose(5, 200), 12: prose(6, 40) + "\n" + prose(7, 40),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 9 else f"s{i % 3}", "en", "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages(docs, texts, none):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for s in range(len(d) - 399):
            seen[d[s:s + 400]] = seen.get(d[s:s + 400], 0) + 1
    for row in passages.remove_repeated_passages(docs).collect():
        d = data[row.doc_id]
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 399):
            if seen[d[s:s + 400]] > 1:
                gone[s:s + 400] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(d, gone) if not g), row.doc_id
        assert (row.n_bytes, row.n_removed) == (len(d), gone.sum())
    assert passages.remove_repeated_passages(none).count() == 0


def test_passages_with_many_contexts(spark, monkeypatch):
    """A passage whose anchor has more contexts than are compared in one task."""
    monkeypatch.setattr(passages, "_MOST_CONTEXTS", 2)
    shared = prose(8, 80)[:450]
    rows = [(i, prose(100 + i, 60) + shared + prose(200 + i, 60)) for i in range(6)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == 6 and all(r.n_removed >= 450 and r.n_spans == 1 for r in got)


def test_many_contexts_by_brute_force(spark, monkeypatch):
    """Near copies, changed in different places, whose anchors all have too many contexts."""
    monkeypatch.setattr(passages, "_MOST_CONTEXTS", 2)
    base, rng = prose(9, 150), random.Random(9)
    rows = [(i, base[:at] + rng.choice("#%") + base[at + 1:]) for i, at in enumerate(rng.randrange(len(base)) for _ in range(24))]
    rows += [(i, "xy" * 300 + str(i)) for i in range(24, 30)]
    seen = Counter(t.encode()[s:s + 400] for _, t in rows for s in range(len(t.encode()) - 399))
    got = {r.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, text in rows:
        d = text.encode()
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 399):
            if seen[d[s:s + 400]] > 1:
                gone[s:s + 400] = True
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g), i


def test_a_context_makes_few_stretches():
    """A context of 201 passages is cut into two stretches, not into its passages."""
    text = prose(10, 100).encode()
    core, _, first, last = (x[0] for x in passages.anchored_passages(text))
    context = text[first:last + passages.LEAST]
    cut = passages._stretches(int(core.view(np.int64)), context, 128)
    assert len(cut) <= 2 and (cut[-1][2], cut[0][3]) == (0, last - first)


def test_similar_documents(docs, texts, none):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert {i: c for i, (_, c) in got.items()} == {i: 1 if i in (1, 2, 3) else i for i in texts}
    assert (got[5][0], got[7][0], got[8][0], got[9][0]) == (0, 0, 1, 1)
    assert shingle_join.similar_documents(none).count() == 0


def test_similar_documents_keep_less_than_the_texts(spark):
    """Tables kept between the steps of the join take less room than the texts."""
    words, root = prose(9, 20000).split(), spark.sparkContext.getCheckpointDir().removeprefix("file:")
    rows = [(i, " ".join([*words[:i], "changed", *words[i:]])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    size = lambda: sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)
    before = size()
    assert {r.component_id for r in shingle_join.similar_documents(docs).collect()} == {0}
    assert size() - before < sum(len(text) for _, text in rows)


def test_source_mix(spark, docs, none):
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    assert all(r.taken <= 3 * r.size for r in got)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    assert mixing.mix_sources(none).count() == 0
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, source_size bigint")
    assert {r.source: round(r.target, 3) for r in mixing.source_targets(sizes).collect()} == {"a": 30.0, "b": 800.0, None: 270.0}
    rows = spark.createDataFrame([(i, prose(i, 1 + i % 40), "ab"[i % 2]) for i in range(600)], "doc_id bigint, text string, source string")
    totals = mixing.mix_sources(rows).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 40 for r in totals)


def test_surrogates(spark, none):
    text = "Mail ann.lee@firm.org, call +1 (212) 555-0187, from 10.1.2.3. Mrs. Ann Lee and Mrs. Lee paid with 4111111111111111."
    rows = spark.createDataFrame([(1, text), (2, "again ann.lee@firm.org"), (3, None), (4, "2.0 is no address")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows).collect()}
    assert not any(x in got[1] for x in ("ann.lee", "555-0187", "10.1.2.3", "Ann Lee", "4111111111111111")) and got[1].startswith("Mail ")
    assert got[2].split()[1] in got[1] and got[3] is None and got[4] == "2.0 is no address"
    values = spark.createDataFrame([(f"{chr(97 + i % 26)}@x.io",) for i in range(26)], "value string")
    table = surrogates.surrogate_table(values, "k").collect()
    assert len({r.surrogate for r in table}) == 26 and not {r.surrogate for r in table} & {r.value for r in table}
    assert surrogates.replace_personal_data(none).count() == 0


def test_every_surname_has_one_surrogate(spark):
    """200 surnames, made up for this test, each written with several titles and given names."""
    parts = ["bra", "cel", "dor", "fin", "gul", "hov", "jan", "kra", "lom", "nev", "osk", "pri", "qua", "rud", "sel"]
    surnames = [(a + b).capitalize() for a in parts for b in parts][:200]
    forms = ["Mr {}", "Mr. {}", "Mrs Ann {}", "Ms Ann {}", "Mrs Eve {}", "Mr Tom {}", "Herr {}"]
    values = spark.createDataFrame([(form.format(s),) for s in surnames for form in forms], "value string")
    table = {r.value: r.surrogate for r in surrogates.surrogate_table(values, "k").collect()}
    assert len(table) == len(set(table.values())) == 1400
    new = {s: {table[form.format(s)].split()[-1] for form in forms} for s in surnames}
    assert all(len(n) == 1 for n in new.values()) and len(set.union(*new.values())) == 200 and not set.union(*new.values()) & set(surnames)
    assert all(new.split()[0] == old.split()[0] for old, new in table.items())
    assert len({(old.split()[1], new.split()[1]) for old, new in table.items() if len(old.split()) > 2}) == 3


def test_every_title_in_texts_without_digits(spark):
    """The names are made up for this test."""
    texts = [f"Then {title}{dot} Garcia came." for title in surrogates.TITLES for dot in ("", ".")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [r.text for r in surrogates.replace_personal_data(rows).collect()]
    assert len(got) == len(texts) and not any("Garcia" in t for t in got)


def test_written_forms_of_phone_numbers(spark):
    """The numbers are made up for this test."""
    numbers = [
        "212-555-0187", "212.555.0187", "212 555 0187", "(212) 555-0187", "+1 (212) 555-0187", "+1 212 555 0187", "+12125550187",
        "+33 1 23 45 67 89", "+44 20 7946 0958", "+49 (30) 1234 5678", "01 23 45 67 89", "01.23.45.67.89", "020 7946 0958",
    ]
    rows = spark.createDataFrame([(i, f"Call {n}, please.") for i, n in enumerate(numbers)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows).collect()}
    for i, number in enumerate(numbers):
        new = got[i].removeprefix("Call ").removesuffix(", please.")
        assert new != number and [c.isdigit() or c for c in new] == [c.isdigit() or c for c in number]
    kept = "Version 1.2.3 of 2024-01-02, 10 000 of 12 500 sold, +5 to 7."
    assert surrogates.replace_personal_data(spark.createDataFrame([(1, kept)], "doc_id bigint, text string")).first().text == kept


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(400, 16))
    x = np.vstack([base, base[:60] + rng.normal(size=(60, 16)) * 0.15, base[:5]])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<double>")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (u @ u.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in vector_neighbours.near_vectors(rows, shard_rows=300).collect()}
    assert sum(got[i].n_links for i in range(len(x))) >= 0.98 * want.sum() and all(got[i].n_links <= want[i] for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(50, 40), (60, 50), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert all(got[i] == 0 for i in range(31)) and got[60] == got[50] == got[40] == 40


def test_fingerprints(spark, docs, texts, none):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        t, half = texts[i] or "", len(texts[i] or "") // 2
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - half] + (texts[after] or "")[:half]).encode()).hexdigest()
    assert got[1].fingerprint == got[2].fingerprint != got[3].fingerprint and got[1].near_next == 1
    two = spark.createDataFrame([("one\ntwo", "two\none", "two")], "a string, b string, c string")
    for name in "abc":
        two = fingerprints.with_fingerprint(two, name, f"f{name}")
    row = two.select("fa", "fb", "fc", fingerprints.insert(fingerprints.delete(F.col("fa"), F.col("fc")), F.col("fc")).alias("back")).first()
    assert row.fa == row.fb == row.back != row.fc
    assert fingerprints.fingerprint_edits(none).count() == 0


def test_tokens_equal_the_tokenizer(docs, texts, none):
    definition = bpe.read_definition(os.environ["TOKENIZER_DIR"])
    tokenizer = bpe.load_tokenizer(definition)
    for row in bpe.encode_and_decode(docs, definition).collect():
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want and row.decoded == tokenizer.decode(want, skip_special_tokens=False)
    assert bpe.encode_and_decode(none, definition).count() == 0


def test_encoding_with_few_remembered_words(docs):
    """Words that a task has forgotten get the same ids again."""
    definition = bpe.read_definition(os.environ["TOKENIZER_DIR"])
    words = block_words(word_blocks(docs))

    def ids(**bound):
        pieces = bpe.encode_words(words, definition, **bound).collect()
        return sorted((r["block"], r["at"], r["ids"]) for p in pieces for r in unpack(bytes(p.piece)).to_pylist())

    few = ids(most_known=3)
    assert len(few) == words.count() and few == ids()


def test_byte_model_is_a_distribution():
    runs, counts = np.unique(ppm.runs_of([b"ab abc b", b"b abcab"], 4), return_counts=True)
    short = ppm.ContextCounts.of(runs, counts, range(1, 4))
    longer = ppm.ContextCounts.of(runs, counts, range(4, 6), short)
    for before in (b"", b" ", b"b a", b"b ab", b" abc", b"zz"):
        each = [ppm.log10_runs(ppm.runs_of([before + bytes([b])], 4)[-2:-1], 4, longer, short)[0] for b in range(256)]
        assert np.sum(10.0 ** np.array(each)) == pytest.approx(1, abs=1e-9)


def test_places_of_numbers():
    known = np.random.default_rng(3).permutation(np.unique(np.random.default_rng(2).integers(0, 1 << 56, 5000)))
    places = ppm.Places(known)
    assert len(places.tables) > 1  # some numbers share a slot
    wanted = np.random.default_rng(4).integers(0, len(known), 20_000)
    assert np.array_equal(places.of(known[wanted]), wanted)


def ppm_by_hand(text: bytes, training: list[bytes], order: int) -> float:
    """log10 probability of a text, with the followers of every context in plain dictionaries."""
    follow: dict[bytes, dict[int, int]] = {}
    for t in training:
        data = b"\xff" * order + t + b"\xff"
        for i in range(order, len(data)):
            for k in range(order + 1):
                own = follow.setdefault(data[i - k:i], {})
                own[data[i]] = own.get(data[i], 0) + 1
    score, data = 0.0, b"\xff" * order + text + b"\xff"
    for i in range(order, len(data)):
        gone: set[int] = set()
        for k in range(order, -1, -1):
            left = {b: n for b, n in follow.get(data[i - k:i], {}).items() if b not in gone}
            if left:
                score += np.log10(left.get(data[i], len(left)) / (sum(left.values()) + len(left)))
            if data[i] in left:
                break
            gone |= set(left)
        else:
            score -= np.log10(256 - len(gone))
    return score


def test_scores_equal_contexts_counted_by_hand(spark, docs, texts):
    """At full depth, across blanks, and whatever the number of blocks."""
    training = [(t or "").encode() for i, t in texts.items() if i % 4]
    got = {r.doc_id: r.score for r in ppm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    assert got == {i: pytest.approx(ppm_by_hand((t or "").encode(), training, 6), rel=1e-5) for i, t in texts.items()}


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(i, "one two three four five six") for i in range(5)] + [(5, "six two four one five three")]
    got = {r.doc_id: r.score for r in ppm.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 4).collect()}
    assert got[4] > got[5] + 3


def test_scores_of_odd_texts(docs, none):
    got = {r.doc_id: r for r in ppm.score_texts(docs, F.col("doc_id") != 11).collect()}
    assert got[5].n_tokens == got[6].n_tokens == 1 and got[5].score == got[6].score < 0 and got[11].score < got[8].score
    assert ppm.score_texts(none, F.lit(True)).count() == 0


def test_toxicity_on_held_out_texts():
    """Insults here are harmless made-up words."""
    rng = random.Random(4)
    rows = [(prose(i, 60) + (f" {rng.choice(['grumblex', 'snorvit', 'plonkard'])} " * 2 + prose(i + 999, 20) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    model = toxicity.fit_model(rows[:400])
    scores = model.scores([t for t, _ in rows[400:]])
    assert np.mean((scores >= 0.3) == [y == 1 for _, y in rows[400:]]) > 0.95
    assert 0 <= model.scores([None, ""])[0] < 0.3


def test_quality_by_co_training(spark):
    rows = [(i, prose(i, 80) if i % 4 else "BUY!! NOW!! " * 30, "s", "en") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    got = {r.doc_id: r.score for r in quality.score_quality(docs, labels).select("doc_id", "score").collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 > 0) for i in range(200, 400)]) > 0.95 and 0 <= got[900] <= 1


def test_near_vectors_reach_tasks_in_short_batches(spark):
    """A task gets the shards it searches one by one, not all of its partition at once."""
    session = spark.newSession()
    rows = session.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r.component_id for r in vector_neighbours.near_vectors(rows).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    large = session.range(0, 6, 1, 1).selectExpr("repeat('x', 5000000) as text")
    sizes = large.mapInPandas(lambda batches: (b.head(1).assign(n=len(b))[["n"]] for b in batches), "n bigint").collect()
    assert [r.n for r in sizes] == [1] * 6


def test_vectors_that_the_graph_does_not_reach_are_linked():
    from tallyclean.llm.vector_neighbours import SmallWorld, audited_links
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(640, 16))
    graph = SmallWorld.of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    group = np.setdiff1d(np.arange(640), graph.layers[0][0])[:40]
    vectors[group] = vectors[group[0]] + rng.normal(size=(40, 16)) / 50
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph.vectors = vectors.astype(np.float32)
    links = graph.layers[-1][1]
    links[np.isin(links, group)] = -1  # no way leads to the group
    q, v = audited_links(graph, vectors, vectors[group], 0.9, 0.99)
    assert sorted(zip(q, v)) == sorted(zip(*np.nonzero(vectors[group] @ vectors.T >= 0.9)))
