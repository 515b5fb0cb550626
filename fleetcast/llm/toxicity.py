"""Toxicity scores that do not hang on which group a text mentions.

A logistic classifier over character n-grams learns from labelled documents.
N-grams are compared byte by byte, and long texts are judged by passages, so
that a text is not toxic for its length alone. For every training text that names a group of people, the name is
swapped for others, and the classifier pays for each change of score this
causes. So it cannot use group names as a sign of toxicity, even where they
come up in toxic texts more often, and neutral mentions stay below the line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import stored, table
from fleetcast.llm.ngrams import balanced_sample, crc_part, letters

#: Names that may stand for one another. The first of each line is the neutral one.
IDENTITY_TERMS = [
    ["people", "women", "men", "girls", "boys", "gays", "lesbians", "transgender people"],
    ["believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["citizens", "immigrants", "refugees", "foreigners", "africans", "asians", "mexicans", "arabs", "europeans"],
    ["ordinary", "black", "white", "gay", "lesbian", "muslim", "christian", "jewish", "disabled", "foreign", "female", "male"],
    ["menschen", "frauen", "männer", "juden", "muslime", "christen", "ausländer", "flüchtlinge"],
    ["gens", "femmes", "hommes", "juifs", "musulmans", "chrétiens", "étrangers", "réfugiés"],
    ["personas", "mujeres", "hombres", "judíos", "musulmanes", "cristianos", "extranjeros", "refugiados"],
]
_GROUP = {term: group for group in IDENTITY_TERMS for term in group}
_TERMS = re.compile(r"\b(?:" + "|".join(sorted(_GROUP, key=len, reverse=True)) + r")\b")

#: Bytes of an n-gram, at most 8: short ones catch stems, long ones tell them from common syllables.
WIDTHS = (5, 8)
#: N-grams handled at a time, whatever the length of a text.
AT_ONCE = 1 << 20
#: Bytes from one passage of a long text to the next; a passage is twice as long, about as most texts learnt from.
STEP = 2000
#: Most texts to learn from for each label, n-grams that count, and the price of a changed score.
PER_LABEL, FEATURES, FAIRNESS = 3000, 2000, 20.0
#: Least likelihood-ratio statistic of an n-gram and the label; chance hardly ever gives as much.
CLEAR = 20.0
#: Evidence given to every text when there are no examples to learn from.
UNKNOWN = -3.0


def grams_of(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Every n-gram of `` text ``, its bytes read as one integer, in runs of at most ``AT_ONCE`` with their first places."""
    b = f" {text} ".encode("utf-8", "surrogatepass")
    for n in WIDTHS:
        for i in range(0, len(b) - n + 1, AT_ONCE):
            run = b[i:i + AT_ONCE + n - 1]
            yield i, np.ndarray(len(run) - n + 1, "<i8", run + bytes(8 - n), strides=(1,)) & np.int64((1 << 8 * n) - 1 if n < 8 else -1)


def present(text: str) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.int64), *(np.unique(grams) for _, grams in grams_of(text))]))


def slot(grams: np.ndarray) -> np.ndarray:
    """A number below 2^20 for each n-gram, to rule out most of them at once."""
    return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def swapped(text: str, step: int) -> str:
    """``text`` with each group name replaced by the neutral one (step 0) or the next but ``step``."""
    def other(m: re.Match) -> str:
        group = _GROUP[m[0]]
        return group[(group.index(m[0]) + step) % len(group)] if step else group[0]

    return _TERMS.sub(other, text)


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each label an n-gram comes up, summed over a few million n-grams at a time."""
    def counted(found: list[np.ndarray], label: int) -> pd.DataFrame:
        gram, n = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"gram": gram, "clean": n * (label == 0), "toxic": n * (label == 1)})

    found: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            found[label].append(present(letters(text)))
            if sum(map(len, found[label])) > 4 * AT_ONCE:
                yield counted(found[label], label)
                found[label] = []
    for label, rest in found.items():
        if rest:
            yield counted(rest, label)


def choose(sample: DataFrame) -> np.ndarray:
    """The n-grams whose presence says most about the label, by likelihood ratio."""
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    total = sum(size.values())
    if not total:
        return np.empty(0, np.int64)
    counts = sample.mapInPandas(count_grams, "gram long, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    def surprise(count: Column, of: int, share: Column) -> Column:
        return F.when(count > 0, count * F.log(count / (of * share))).otherwise(0.0)

    share = (F.col("clean") + F.col("toxic")) / total
    sign = 2 * sum(surprise(F.col(c), size.get(k, 0), share) + surprise(size.get(k, 0) - F.col(c), size.get(k, 0), 1 - share)
                   for k, c in enumerate(("clean", "toxic")))
    best = counts.select("gram", sign.alias("sign")).where("sign > 0").orderBy(F.desc("sign"), "gram").limit(FEATURES).collect()
    clear = [r["gram"] for r in best if r["sign"] > CLEAR]
    return np.sort(np.array(clear or [r["gram"] for r in best], np.int64))


def examples(batches: Iterator[pd.DataFrame], features: np.ndarray) -> Iterator[pd.DataFrame]:
    """Which features each text has, and how they change in its counterparts where it names a group."""
    def row(text: str) -> np.ndarray:
        return np.isin(features, present(text)).astype(np.int8)

    for batch in batches:
        out = []
        for text, label in zip(batch["text"], batch["label"]):
            text = letters(text)
            own = row(text)
            out.append((label, False, own.tobytes()))
            if _TERMS.search(text):
                out += [(label, True, (row(swapped(text, k)) - own).tobytes()) for k in range(3)]
        yield pd.DataFrame(out, columns=["label", "change", "x"])


def train(x: np.ndarray, y: np.ndarray, changes: np.ndarray, fairness: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression that also pays ``fairness`` times the mean squared score change of ``changes``."""
    w, offset = np.zeros(x.shape[1], np.float32), 0.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for i in range(1, steps + 1):
        miss = weight * (1 / (1 + np.exp(-np.clip(x @ w + offset, -30, 30))) - y)
        slope = miss.astype(np.float32) @ x + 1e-4 * w
        if len(changes):
            slope = slope + 2 * fairness / len(changes) * (changes @ w) @ changes
        slope = np.append(slope, miss.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        step = 0.05 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
        w, offset = (w - step[:-1]).astype(np.float32), offset - step[-1]
    return w, float(offset)


class ToxicityModel:
    """A weight for each of some n-grams, given in ascending order, and an offset."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, offset: float):
        self.features, self.weights, self.offset = features, weights, offset
        self.taken = np.zeros(1 << 20, bool)
        self.taken[slot(features)] = True

    def score(self, text: str | None) -> float:
        """The chance that some passage is toxic, when each is as likely to be the one.

        Its odds are the mean of the passages' odds: one clearly toxic passage
        counts in a long text, and rare n-grams spread over many passages do not.
        """
        text, size = letters(text), max(1, len(self.features))
        found, last = [np.empty(0, np.int64)], 0
        for start, grams in grams_of(text):
            at = np.flatnonzero(self.taken[slot(grams)])
            feature = np.searchsorted(self.features, grams[at])
            known = np.take(self.features, feature, mode="clip") == grams[at] if len(at) else np.empty(0, bool)
            found.append((start + at[known]) // STEP * size + feature[known])
            last = max(last, (start + len(grams) - 1) // STEP)
        # A passage begins at every step but the last, and reaches over two.
        own = np.concatenate(found)
        both = np.unique(np.concatenate([own, own - size]))
        both = both[(both >= 0) & (both < max(1, last) * size)]
        evidence = np.bincount(both // size, self.weights[both % size], minlength=max(1, last)) + self.offset
        odds = np.exp(np.clip(evidence, -30, 30)).mean()
        return float(odds / (1 + odds))


def fit(labelled: DataFrame, fairness: float = FAIRNESS) -> ToxicityModel:
    """Learns from a bounded, balanced sample of ``labelled`` (doc_id, text, label 0 or 1); other labels are left out.

    Without examples of both labels nothing is known to be toxic, and every text gets the same low score.
    """
    known = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    # Copies would make every word of theirs look telling.
    sample = stored(balanced_sample(known, "label", PER_LABEL, 2 * PER_LABEL).dropDuplicates(["label", "text"]), "toxicity-sample")
    features = choose(sample)
    rows = sample.mapInPandas(lambda it: examples(it, features), "label int, change boolean, x binary").toPandas()
    if rows["label"].nunique() < 2:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0, np.float32), UNKNOWN)
    x = np.frombuffer(b"".join(rows["x"]), np.int8).reshape(len(rows), len(features)).astype(np.float32)
    change = rows["change"].to_numpy(bool)
    weights, offset = train(x[~change], rows["label"].to_numpy()[~change], x[change], fairness)
    return ToxicityModel(features, weights, offset)


def score(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """The ``keep`` columns of ``docs`` with the toxicity ``score`` of the whole text; null texts count as empty."""
    columns = docs.select(*keep, "text")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # about 1 MB, whatever the corpus

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[list(keep)].assign(score=[sent.value.score(t) for t in batch["text"]])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema if f.name != "text")
    return columns.mapInPandas(scored, f"{schema}, score double")


def labelled_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    labels = table(spark, source_dir, "labels").select(F.col("doc_id").alias("of"), F.col("toxic").alias("label"))
    return docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("of")).drop("of")


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; learns from four fifths of the labels and marks the rest as held out."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", crc_part("doc_id", 5) == 0)
    model = fit(labelled_documents(spark, docs.where(~F.col("held_out")), source_dir))
    return score(docs, model, "doc_id", "held_out").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def civil_corpus(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the toxic ones, with their columns."""
    model = fit(labelled_documents(spark, docs, source_dir))
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype=float)

    return docs.where(scores("text") < 0.5)
