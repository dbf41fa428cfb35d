"""Language identification: first the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FEATURES = 1 << 13
# Labelled texts per language that the machines are fitted on.
TRAINING_TEXTS = 400


def _ngrams(text: str) -> np.ndarray:
    """Hashed runs of one to three characters."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    two = chars[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[1:]
    three = two[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + chars[2:]
    mixed = np.concatenate([chars, two, three]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - 13)).astype(np.int64)


def _shares(text: str) -> np.ndarray:
    grams = _ngrams(text)
    return np.bincount(grams, minlength=FEATURES) / len(grams)


@F.udf(VectorUDT())
def _vector(text):
    shares = _shares(text)
    used = np.flatnonzero(shares)
    return Vectors.sparse(FEATURES, used, shares[used])


class LanguageModel:
    """One linear machine for each pair of families and each pair of languages in a family.

    ``machines`` maps a pair of class names to (weights, intercept); a positive
    value speaks for the first name.
    """

    def __init__(self, families: dict[str, list[str]], machines: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.families, self.machines = families, machines

    def _choose(self, classes: list[str], shares: np.ndarray) -> tuple[str, float]:
        """The class that wins most of its pairs, and its least certain win as a probability."""
        margins = {c: [] for c in classes}
        for a, b in combinations(classes, 2):
            weights, intercept = self.machines[a, b]
            value = float(weights @ shares + intercept)
            margins[a].append(value)
            margins[b].append(-value)
        best = max(classes, key=lambda c: (sum(v > 0 for v in margins[c]), sum(margins[c])))
        return best, 1 / (1 + np.exp(-2 * np.clip(min(margins[best], default=50), -50, 50)))

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """Language and certainty; ``und`` for texts without a letter, None for others when nothing was learned."""
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        if not self.families:
            return None, 0.0
        shares = _shares(text)
        family, sure = self._choose(sorted(self.families), shares)
        language, also = self._choose(self.families[family], shares)
        return language, float(sure * also)


def fit(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit the machines on ``doc_id, text, lang`` rows.

    At most ``texts_per_language`` texts of each language, chosen by a hash of
    their id, are read in full. Rows without text or language are left out.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    family_of = {language: family for family, members in FAMILIES.items() for language in members}
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of.get(language, language), []).append(language)
    machines = {}
    if len(languages) > 1:
        chosen = None
        for language in languages:
            ids = (labelled.where(F.col("lang") == language).select("doc_id")
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_language))
            chosen = ids if chosen is None else chosen.union(ids)
        sample = (labelled.join(F.broadcast(chosen.distinct()), "doc_id")
                  .select("lang", _vector("text").alias("features"))
                  .coalesce(4).persist())  # a bounded sample; more tasks would only slow the many passes
        groups = [({f: members for f, members in families.items()}, combinations(sorted(families), 2))]
        groups += [({m: [m] for m in members}, combinations(members, 2)) for members in families.values()]
        for members, pairs in groups:
            for a, b in pairs:
                rows = sample.where(F.col("lang").isin(members[a] + members[b])).withColumn(
                    "label", F.col("lang").isin(members[a]).cast("double"))
                machine = LinearSVC(maxIter=12, regParam=0.01).fit(rows)
                machines[a, b] = machine.coefficients.toArray(), machine.intercept
        sample.unpersist()
    return LanguageModel(families, machines)


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A column function from text to ``lang_pred`` and ``score``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text alone."""
    predict = predictor(documents.sparkSession, model)
    return documents.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
