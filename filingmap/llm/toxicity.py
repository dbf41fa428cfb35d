"""Toxicity scores from a weighted lexicon that sees through disguised spellings."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of other scripts, digits and signs that pass for Latin letters. "l" and "i" share the
# sign "1", so both become "i".
LOOKALIKES = str.maketrans("аеорсухіјѕԁɡկոαεοριυν013457@$!|l", "aeopcyxijsdgunaeopiuvoieastasiii")
LOOKALIKES |= dict.fromkeys(range(0x300, 0x370))  # combining accents
WORD = re.compile(r"[^\W\d_]+")
# Labelled texts of each kind that the lexicon is learned from.
TRAINING_TEXTS = 2_000
# Texts that must hold a term before it counts, and how much likelier toxic ones must hold it.
LEAST_TEXTS, LEAST_RATIO = 4, 8.0
LONGEST_STEM = 14


def fold(text: str) -> str:
    """Words in canonical letters, each with one space before it, and one after the last."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return " " + " ".join(WORD.findall(text.lower().translate(LOOKALIKES))) + " "


def _stems(folded: str) -> set[str]:
    """Beginnings of words, from three letters on, and whole words."""
    words = set(folded.split())
    return ({f" {w[:n]}" for w in words for n in range(3, min(len(w), LONGEST_STEM) + 1)}
            | {f" {w} " for w in words})


class Lexicon:
    """Weighted terms, and phrases in which a term is harmless.

    A term is the beginning of a word (`` idio``) or a whole word (`` idiot ``).
    An exception takes back the weight of the term it holds.
    """

    def __init__(self, terms: dict[str, float], exceptions: dict[str, float] | None = None, cut: float = 1.0):
        self.terms, self.exceptions, self.cut = terms, exceptions or {}, cut
        self.matcher = None

    def __getstate__(self):
        return {**self.__dict__, "matcher": None}

    def density(self, text: str | None) -> float:
        """Weight of the terms found, per hundred words; short texts count as twenty words more."""
        if not text or not self.terms:
            return 0.0
        if self.matcher is None:
            self.matcher = ahocorasick.Automaton()
            for term, weight in [*self.terms.items(), *((p, -w) for p, w in self.exceptions.items())]:
                self.matcher.add_word(term, weight)
            self.matcher.make_automaton()
        folded = fold(text)
        found = sum(weight for _, weight in self.matcher.iter(folded))
        return 100 * max(found, 0.0) / (folded.count(" ") + 19)

    def score(self, text: str | None) -> float:
        """Between 0 and 1; 0.5 at the density that best parts toxic from other texts."""
        return float(1 / (1 + np.exp(-4 * np.clip(self.density(text) / self.cut - 1, -10, 10))))


def _texts_with(texts: DataFrame, found) -> DataFrame:
    """``term, toxic, n``: how many texts of each kind hold each term that ``found`` lists."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic, strict=True):
                seen.update((term, toxic) for term in found(fold(text)))
        yield pd.DataFrame([(t, k, n) for (t, k), n in seen.items()], columns=["term", "toxic", "n"])

    counted = texts.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long")
    return counted.groupBy("term", "toxic").agg(F.sum("n").alias("n"))


def training_texts(documents: DataFrame, labels: DataFrame, of_each: int) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``of_each`` toxic and as many other documents with a text.

    The documents are chosen by a hash of their id before any text is read, so
    that no text is shuffled. A document with several labels counts as toxic if any says so.
    """
    kinds = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = kinds.join(documents.where("text IS NOT NULL").select("doc_id").distinct(), "doc_id").checkpoint()
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(of_each)
              for kind in (0, 1)]
    return documents.select("doc_id", "text").where("text IS NOT NULL").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id")


def learn(documents: DataFrame, labels: DataFrame, texts_of_each: int = TRAINING_TEXTS) -> Lexicon:
    """Learn a lexicon from ``doc_id, text`` rows and their ``doc_id, toxic`` labels.

    At most ``texts_of_each`` toxic and as many other documents are read, chosen
    by a hash of their id; rows without text or label are left out. Terms are the
    stems and words that toxic texts hold far more often. Without toxic
    examples nothing is learned, and every text scores near 0.
    """
    sample = training_texts(documents, labels, texts_of_each).persist()
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic = {r.term: r.n for r in _texts_with(sample.where("toxic = 1"), _stems)
             .where(F.col("n") >= LEAST_TEXTS).collect()}
    clean = {r.term: r.n for r in _texts_with(sample.where("toxic = 0"), lambda t: _stems(t) & toxic.keys()).collect()}

    def ratio(term: str) -> float:
        return ((toxic[term] + 0.5) / (size[1] + 1)) / ((clean.get(term, 0) + 0.5) / (size.get(0, 0) + 1))

    terms: dict[str, float] = {}
    taken: set[str] = set()
    for term in sorted((t for t in toxic if ratio(t) >= LEAST_RATIO), key=lambda t: (-toxic[t] * np.log(ratio(t)), t)):
        parts = {term[:n] for n in range(4, len(term) + 1)}
        if not parts & terms.keys() and term not in taken:
            terms[term] = float(np.log(ratio(term)))
            taken |= parts
    held = {t.strip() for t in terms}

    def phrases(folded: str) -> set[str]:
        words = folded.split()
        return {f" {a} {b} " for a, b in zip(words, words[1:], strict=False)
                if any(w[:n] in held for w in (a, b) for n in range(3, min(len(w), LONGEST_STEM) + 1))}

    seen = {(r.term, r.toxic): r.n for r in _texts_with(sample, phrases).where(F.col("n") >= LEAST_TEXTS).collect()}
    found = Lexicon(terms)
    exceptions = {}
    for phrase, kind in seen:
        if kind == 0 and (phrase, 1) not in seen:
            exceptions[phrase] = sum(w for t, w in terms.items() if t in phrase)
    found = Lexicon(terms, exceptions)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch.toxic, "density": [found.density(t) for t in batch.text]})

    measured = sample.select("text", "toxic").mapInPandas(measure, "toxic int, density double").toPandas()
    sample.unpersist()
    # The cut lies midway between the two densities between which the fewest texts are misjudged.
    measured = measured.sort_values("density", ignore_index=True)
    values = np.concatenate([[0.0], measured.density.to_numpy()])
    wrong = np.concatenate([[0], np.cumsum(measured.toxic == 1)]) + np.concatenate(
        [np.cumsum((measured.toxic == 0)[::-1])[::-1], [0]])
    can_cut = np.flatnonzero(np.diff(values, append=values[-1] + 1) > 0)
    if len(can_cut) and terms:
        at = can_cut[np.argmin(wrong[can_cut])]
        found.cut = max(float(values[at] + values[min(at + 1, len(values) - 1)]) / 2, 1e-6)
    return found


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` for every document; NULL and empty texts score like texts without a term."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": [shared.value.score(t) for t in batch.text]})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
