"""Quality scores by co-training.

Two classifiers look at different sides of a document: one at its text, one at what is known
about the page around it (source, language, length and layout). Each labels the unlabelled
documents it is surest about for the other, over several rounds. Their calibrated
probabilities are then combined into one score for every document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm import logistic

_UPPER = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_PLAIN_MARKS = b".,;:'\"?-()"
_DIGITS = b"0123456789"
#: Hashed columns for the source and for the language.
_BINS = 24


def content_view(text: str | None) -> list[float]:
    """How a text is written: shares of capitals, digits and unusual marks, word lengths and
    how often words and word pairs repeat."""
    data = (text or "").encode("utf-8", "replace")
    size, words = max(1, len(data)), data.split()
    n = max(1, len(words))
    odd = len(data) - len(data.translate(None, _MARKS.translate(None, _PLAIN_MARKS)))
    plain = len(data) - len(data.translate(None, _PLAIN_MARKS))
    distinct = len(set(words))
    return [
        math.sqrt((size - len(data.translate(None, _UPPER))) / size), math.sqrt(odd / size), math.sqrt(plain / size),
        math.sqrt((size - len(data.translate(None, _DIGITS))) / size), distinct / n, math.log1p(distinct) / math.log(n + 2),
        len(set(zip(words, words[1:]))) / n, min(20.0, size / n) / 10, float(not words),
    ]


def page_view(source: str | None, lang: str | None, text: str | None) -> list[float]:
    """What is known about the page: source, language, length and line layout."""
    bins = [0.0] * _BINS
    for value in (f"source {source}", f"lang {lang}"):
        bins[zlib.crc32(value.encode("utf-8", "replace")) % _BINS] += 1.0
    length, lines = len(text or ""), (text or "").count("\n") + 1
    return [math.log1p(length) / 10, math.log1p(lines) / 5, math.log1p(length / lines) / 10, *bins]


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = 5, share: float = 0.05) -> list[np.ndarray]:
    """Coefficients of each view's classifier. ``labels`` is 0, 1 or -1 (not known).

    In each round each classifier passes on its surest labels, ``share`` of the unlabelled
    rows, split between 0 and 1 as the known labels are. Two fifths of the labelled rows take
    no part in the rounds; they calibrate each view and weigh the views against each other.
    """
    known = np.flatnonzero(labels >= 0)
    held = known[np.arange(len(known)) % 5 >= 3]
    own = [np.where(np.isin(np.arange(len(labels)), held), -1, labels) for _ in views]
    ones = float((labels[known] == 1).mean()) if len(known) else 0.5
    fitted = [np.zeros(view.shape[1] + 1) for view in views]
    for step in range(rounds + 1):
        for i, view in enumerate(views):
            use = own[i] >= 0
            weight = np.where(labels[use] >= 0, 1.0, 0.3)
            fitted[i] = logistic.fit(view[use], own[i][use].astype(float), weight)
        if step == rounds:
            break
        for i, view in enumerate(views):
            other, p = own[1 - i], logistic.probability(view, fitted[i])
            free = np.flatnonzero((labels < 0) & (other < 0))
            by = free[np.argsort(p[free], kind="stable")]
            most = int(share * len(free))
            bottom, top = by[:int(most * (1 - ones))], by[len(by) - int(most * ones):]
            other[bottom[p[bottom] < 0.1]] = 0
            other[top[p[top] > 0.9]] = 1
    logits = np.column_stack([view[held] @ beta[:-1] + beta[-1] for view, beta in zip(views, fitted)])
    return [*fitted, logistic.fit(np.clip(logits, -15, 15), labels[held].astype(float))]


def score_quality(docs: DataFrame, labels: DataFrame, score: str = "score", sample: int = 12000) -> DataFrame:
    """``docs`` (doc_id, text, source, lang) with a column ``score``: the probability, 0 to 1,
    that a document is of good quality.

    Fitted on the views of at most ``sample`` documents with a label in ``labels`` (doc_id,
    quality) and as many without, chosen by a hash of the id. Null and empty texts have views
    like any other; without labels every score is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))

    @F.pandas_udf("array<double>")
    def views(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        return pd.Series([content_view(t) + page_view(s, g, t) for t, s, g in zip(text, source, lang)])

    ids = docs.select("doc_id").join(known, "doc_id", "left").withColumn("h", F.xxhash64(F.lit(3), "doc_id"))
    chosen = [ids.where(which).orderBy("h", "doc_id").limit(sample) for which in ("quality is not null", "quality is null")]
    chosen = chosen[0].unionByName(chosen[1]).groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("h").alias("h"))
    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id").select("h", "quality", views("text", "source", "lang").alias("x")).toPandas()
    rows = rows.sort_values("h", kind="stable")
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), -1)
    cut = len(content_view(""))
    target = rows["quality"].fillna(-1).to_numpy(int)
    model = co_train([x[:, :cut], x[:, cut:]], target) if len(rows) else None

    @F.pandas_udf("double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, source, lang in batches:
            content = np.array([content_view(t) for t in text]).reshape(len(text), -1)
            page = np.array([page_view(s, g, t) for t, s, g in zip(text, source, lang)]).reshape(len(text), -1)
            logits = np.column_stack([v @ beta[:-1] + beta[-1] for v, beta in zip((content, page), model[:2])])
            yield pd.Series(logistic.probability(np.clip(logits, -15, 15), model[2]))

    return docs.withColumn(score, scored("text", "source", "lang") if model else F.lit(0.5))
