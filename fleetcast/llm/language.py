"""Language identification in two steps: the family, then the language within it.

Texts are compared by their letter trigrams. Linear support vector machines,
one for each pair of families and one for each pair of languages of a family,
vote; a machine that separates two close languages thus learns only from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import table
from fleetcast.llm.ngrams import balanced_sample, crc_part, hashed, letters

#: Languages by family. One that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "baltic": ["lt", "lv"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}
_FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs}

BITS = 12
#: Most texts to learn from, for each language and in all.
PER_LANGUAGE, IN_ALL = 600, 6000


def profile(text: str) -> np.ndarray:
    """Square roots of trigram shares: a vector of length 1."""
    count = np.bincount(hashed(text, 3, BITS), minlength=1 << BITS).astype(np.float32)
    return np.sqrt(count / max(1.0, count.sum()))


def separate(x: np.ndarray, y: np.ndarray, cost: float = 50.0, steps: int = 300) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss; y is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (1 + 4 * cost)
    for i in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * cost * (weight * slack * y) @ x)
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


class Pairwise:
    """One machine for each pair of labels; the label with most votes wins, then the larger sum of margins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.labels = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.labels)), 2))
        self.weights = np.zeros((x.shape[1] + 1, len(self.pairs)), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            own = np.isin(labels, [self.labels[a], self.labels[b]])
            self.weights[:, k] = separate(x[own], np.where(labels[own] == self.labels[a], 1, -1).astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The label of each row and how sure it is, from 0 to 1."""
        margin = x @ self.weights[:-1] + self.weights[-1]
        won, sure = np.zeros((len(x), len(self.labels))), np.ones((len(x), len(self.labels)))
        for k, (a, b) in enumerate(self.pairs):
            chance = 1 / (1 + np.exp(-4.0 * margin[:, k]))
            won[:, a] += (chance >= 0.5) + chance / 1000
            won[:, b] += (chance < 0.5) + (1 - chance) / 1000
            sure[:, a] = np.minimum(sure[:, a], chance)
            sure[:, b] = np.minimum(sure[:, b], 1 - chance)
        best = won.argmax(axis=1)
        return np.array(self.labels, object)[best], sure[np.arange(len(x)), best]


class LanguageModel:
    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family = np.array([_FAMILY.get(lang, lang) for lang in langs], object)
        self.families = Pairwise(x, family) if len(x) else None
        self.within = {f: Pairwise(x[family == f], langs[family == f]) for f in set(family)}

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lang, score = np.full(len(texts), "und", object), np.zeros(len(texts))
        some = np.array([i for i, t in enumerate(texts) if t], int)
        if self.families is None or not len(some):
            return lang, score
        x = np.stack([profile(texts[i]) for i in some])
        family, sure = self.families.predict(x)
        for f in set(family):
            own = family == f
            lang[some[own]], inner = self.within[f].predict(x[own])
            score[some[own]] = sure[own] * inner
        return lang, score


def fit(docs: DataFrame) -> LanguageModel:
    """Learns from a bounded sample of ``docs`` (doc_id, text, lang); rows without language or letters teach nothing."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [profile(letters(t)).tobytes() for t in batch["text"]]})

    rows = (balanced_sample(known, "lang", PER_LANGUAGE, IN_ALL)
            .mapInPandas(profiles, "lang string, x binary").toPandas())
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, 1 << BITS)
    return LanguageModel(x, rows["lang"].to_numpy(object))


def identify(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the ``keep`` columns of ``docs``, from whole texts.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    columns = docs.select(*keep, "text")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few weights for each pair of languages

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                lang, score = sent.value.predict([letters(t) for t in part["text"]])
                yield part[list(keep)].assign(lang_pred=lang, score=score)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema if f.name != "text")
    return columns.mapInPandas(predict, f"{schema}, lang_pred string, score double")


def identified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; learns from three quarters of them and marks the rest as held out."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", crc_part("doc_id", 4) == 2)
    return identify(docs, fit(docs.where(~F.col("held_out"))), "doc_id", "held_out")
