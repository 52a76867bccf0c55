"""Toxicity scores by compression distance.

Two zstandard dictionaries are made from labelled text: one of the wordings that set toxic
texts apart, one of ordinary wording. Every window of a text (a word with its blanks) is
compressed with both; where the toxic dictionary saves bytes, the window reads like toxic
text. A calibration fitted on labelled rows turns a text's savings into a probability.

Windows are short and zstandard counts in whole bytes, so each character is written as a
fixed random four-byte code first: a character that the dictionary lacks then costs four
bytes, and a match in the dictionary stands out against the frame's own few bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.llm import logistic
from tallyclean.llm.shared_tables import released, short_batches

_CODES = np.random.default_rng(7).integers(0, 256, (256, 4), dtype=np.uint8)
#: Letters are lower-cased; digits, punctuation and control characters become blanks.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
#: Savings, as a share of a window's length, from which a window counts as telling.
TELLING = 0.1


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def _coded(text: bytes) -> bytes:
    return _CODES[np.frombuffer(text, np.uint8)].tobytes()


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries and the calibration; small and picklable."""

    ordinary: bytes
    toxic: bytes
    beta: np.ndarray
    level: int = 19

    def __post_init__(self):
        self._start()

    def _start(self):
        contents = [zstandard.ZstdCompressionDict(_coded(c), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for c in (self.ordinary, self.toxic)]
        self._compress = [zstandard.ZstdCompressor(level=self.level, dict_data=c, write_content_size=False, write_dict_id=False).compress for c in contents]
        self._known: dict[bytes, float] = {}

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("ordinary", "toxic", "beta", "level")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._start()

    def savings(self, word: bytes) -> float:
        """Share of the window's bytes that the toxic dictionary saves over the ordinary one."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= 400_000:  # bounds the worker's memory; entries are worked out again when met
                self._known.clear()
            window = _coded(b" " + word + b" ")
            ordinary, toxic = self._compress
            found = self._known[word] = (len(ordinary(window)) - len(toxic(window))) / len(window)
        return found

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        words = _words(text)
        if not words:
            return 0.0, 0.0, 0.0, 0.0
        values = np.fromiter(map(self.savings, words), float, len(words))
        telling = int((values >= TELLING).sum())
        return max(0.0, float(values.max())), math.log1p(telling), 10 * telling / (10 + len(words)), float(telling > 0)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return logistic.probability(np.array([self.features(t) for t in texts]).reshape(-1, 4), self.beta)


def _contents(texts: list[tuple[str | None, int]], size: int = 16384) -> tuple[bytes, bytes]:
    """Dictionary contents (ordinary, toxic), the most telling words last. The toxic one takes
    words whose share of toxic texts is beyond chance; the ordinary one the other words."""
    seen, total = (Counter(), Counter()), [0, 0]
    for text, label in texts:
        seen[label].update(set(_words(text)))
        total[label] += 1
    ordinary_texts, toxic_texts = max(1, total[0]), max(1, total[1])
    telling = {}
    for word, count in seen[1].items():
        other = seen[0][word]
        if count < 3 or count / toxic_texts < 5 * (other + 0.5) / ordinary_texts:
            continue
        share = (count + other) / (ordinary_texts + toxic_texts)
        ratio = count * math.log(count / toxic_texts / share) + (other * math.log(other / ordinary_texts / share) if other else 0.0)
        if ratio >= 12:
            telling[word] = ratio
    ordinary = [w for w, _ in sorted(seen[0].items(), key=lambda x: (x[1], x[0])) if w not in telling]
    joined = [b" " + b" ".join(words) + b" " for words in (ordinary[-size:], sorted(telling, key=lambda w: (telling[w], w)))]
    return joined[0][-size:], joined[1][-size:]


def fit_model(texts: list[tuple[str | None, int]], weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Train on (text, label) pairs. Each half of them is scored with dictionaries made from
    the other half, and the calibration is fitted on those scores; ``weights`` says how many
    rows a sampled row of either label stands for."""
    halves = [texts[0::2], texts[1::2]]
    features, labels = [], []
    for own, other in (halves, halves[::-1]):
        model = ToxicityModel(*_contents(other), beta=np.zeros(5))
        features += [model.features(text) for text, _ in own]
        labels += [label for _, label in own]
    y = np.array(labels, float)
    beta = logistic.fit(np.array(features, float).reshape(-1, 4), y, np.where(y == 1, weights[1], weights[0]), ridge=0.1)
    return ToxicityModel(*_contents(texts), beta=beta)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks: at most
    ``sample`` toxic and twice as many ordinary ids, chosen by a hash. Only their ids travel to
    the texts. Labels other than 0 and 1 are not used; without labels nothing is toxic."""
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.withColumn("h", F.xxhash64(F.lit(11), "doc_id"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy("h", "doc_id").limit(sample * (2 - label)) for label in (0, 1)]
    found = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("h", "text", "toxic").toArrow()
    found = found.sort_by("h")
    texts = list(zip(found["text"].to_pylist(), found["toxic"].to_pylist()))
    weights = tuple(total.get(label, 0) / max(1, min(total.get(label, 0), sample * (2 - label))) for label in (0, 1))
    return fit_model(texts, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: the probability, 0 to 1, that ``text`` is toxic.

    Null and empty texts count as texts without telling windows. The whole text is scored.
    """
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return released(pd.Series(shared.value.scores(batch)) for batch in batches)

    return docs.withColumn(score, scored(F.col(text)))
