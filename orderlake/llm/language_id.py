"""Language identification in two steps: first the family, then the language within it.

Languages of one family look alike, so a classifier over all languages spends its effort on the
easy contrasts. Here a first set of linear support vector machines tells the families apart, and
one machine for each pair of languages in the chosen family decides between close relatives.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.labelled import held_out, sample
from orderlake.llm.storage import for_python

UNDETERMINED = "und"
FEATURES = 4096
MOST_CLASSES = 50       # more are first told apart in groups of similar ones

#: Families of common languages by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
}

_KEEP = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
_NOISE = bytes(c for c in range(33, 127) if not chr(c).isalpha())


def family_of(language: str, families: dict[str, str] | None = None) -> str:
    for family, members in (families or FAMILIES).items():
        if language in members.split():
            return family
    return language


def features(text: str) -> np.ndarray:
    """Unit vector of hashed byte pairs and triples of the whole lower-cased text.

    Digits and ASCII punctuation are removed first. A text without letters gives zeros.
    """
    data = b" " + text.lower().encode("utf-8", "replace").translate(_KEEP, _NOISE) + b" "
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(0x01000193) + b[1:] * np.uint32(0x9E3779B1)
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
    counts = (np.bincount(pairs >> np.uint32(20), minlength=FEATURES)
              + np.bincount(triples >> np.uint32(20), minlength=FEATURES))
    counts = np.sqrt(counts)
    return (counts / max(np.sqrt((counts * counts).sum()), 1e-9)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, epochs: int = 15) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent."""
    y = np.where(positive, 1.0, -1.0)
    size = (x * x).sum(axis=1) + 0.5 / cost
    alpha, w = np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            slope = y[i] * (w @ x[i]) - 1 + alpha[i] * 0.5 / cost
            step = max(alpha[i] - slope / size[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w += step * y[i] * x[i]
    return w.astype(np.float32)


class Pairwise:
    """One linear machine for each pair of classes; the class with the best mean chance wins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            machines.append(fit_svm(x[rows], labels[rows] == self.classes[a]))
        self.weights = np.array(machines, np.float32).reshape(len(self.pairs), x.shape[1])

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        if not self.pairs:
            return self.classes[0], 1.0
        chance = 1 / (1 + np.exp(-4.0 * (self.weights @ x)))
        total = np.zeros(len(self.classes))
        for (a, b), p in zip(self.pairs, chance):
            total[a] += p
            total[b] += 1 - p
        best = int(total.argmax())
        return self.classes[best], float(total[best] / (len(self.classes) - 1))


def alike(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each row, one of ``MOST_CLASSES`` labels: the one most like the row's own label."""
    classes, row = np.unique(labels.astype(str), return_inverse=True)
    means = np.zeros((len(classes), x.shape[1]), np.float32)
    np.add.at(means, row, x)
    means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    chosen, near = [0], means @ means[0]
    while len(chosen) < MOST_CLASSES:   # the label least like all that were chosen before
        near[chosen] = np.inf
        chosen.append(int(near.argmin()))
        near = np.maximum(near, means @ means[chosen[-1]])
    group = (means @ means[chosen].T).argmax(axis=1)
    group[chosen] = np.arange(len(chosen))
    return classes[np.array(chosen)[group]][row].astype(object)


class Classes:
    """Pairwise machines; of many classes, groups of similar ones are told apart first."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        many = len(self.classes) > MOST_CLASSES
        groups = alike(x, labels) if many else labels
        self.top = Pairwise(x, groups)
        self.within = {g: Classes(x[groups == g], labels[groups == g]) for g in self.top.classes} if many else {}

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        found, sure = self.top.predict(x)
        if found in self.within:
            found, surer = self.within[found].predict(x)
            sure *= surer
        return found, sure


class LanguageModel:
    """Families first, then the languages of the chosen family."""

    def __init__(self, texts: list[str], languages: list[str], families: dict[str, str] | None = None):
        x = np.array([features(t) for t in texts], np.float32).reshape(-1, FEATURES)
        languages = np.array(languages, object)
        kin = np.array([family_of(x, families) for x in languages], object)
        self.family = Classes(x, kin) if len(x) else None
        self.within = {f: Classes(x[kin == f], languages[kin == f]) for f in set(kin.tolist())}

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score); ``und`` and 0 for a text without letters or an untrained model."""
        if not text or self.family is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = self.family.predict(x)
        language, surer = self.within[family].predict(x)
        return language, sure * surer


def train(docs: DataFrame, families: dict[str, str] | None = None, per_language: int = 600,
          most_rows: int = 30_000) -> LanguageModel:
    """Fit on at most ``per_language`` labelled documents (doc_id, text, lang) of every language,
    none of them held out; on fewer of each if there would be more than ``most_rows``."""
    languages = max(1, docs.where("lang IS NOT NULL").where(~held_out()).select("lang").distinct().count())
    per_language = max(1, min(per_language, most_rows // languages))
    rows = sample(docs, docs.select("doc_id", F.col("lang").alias("label")),
                  per_language, languages).orderBy("label", F.xxhash64("text")).collect()
    return LanguageModel([r.text for r in rows], [r.label for r in rows], families)


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the columns ``language`` and ``score``, read from the whole of column text alone.

    Null texts and texts without a letter get ``und`` and 0. Other columns are kept, but for
    earlier ones of these two names, which are replaced.
    """
    docs = for_python(docs.drop(language, score))

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in text], columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).select(
        *docs.columns, F.col("_found.lang_pred").alias(language), F.col("_found.score").alias(score))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify(docs.select("doc_id", "text"), train(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
