"""Find license notices inside documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from filingmap.llm.notices import NOTICES
from filingmap.llm.shingles import shingle_hashes

WORD = re.compile(r"[a-z0-9]+")
WIDTH = 5
# A window holds at most twice a notice's words, so one that contains 0.75 of a notice of five shingles
# or more is at least 0.27 similar to it. A band is one minimum; the chance that none of 48 agrees is 3 in ten million.
BANDS = 48
_FACTORS = np.random.default_rng(3).integers(1, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _words(text: str) -> list[bytes]:
    return [word.encode() for word in WORD.findall(text.lower())]


def _minima(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:, None] * _FACTORS).min(axis=0)


class NoticeFinder:
    """Finds notices, given as (license, text) pairs, in whole texts.

    A notice of fewer than five words is one shingle of its own width.
    """

    def __init__(self, notices: list[tuple[str, str]], containment: float = 0.75):
        self.containment = containment
        self.notices = []
        for name, text in notices:
            words = _words(text)
            if not words:
                raise ValueError(f"a notice needs at least one word: {text!r}")
            width = min(len(words), WIDTH)
            shingles = shingle_hashes(words, width)
            self.notices.append((name, np.unique(shingles), len(shingles), width, _minima(shingles)))
        self.widths = sorted({notice[3] for notice in self.notices})
        self.sizes = np.array([len(notice[1]) for notice in self.notices])
        # Every shingle of every notice: its place among the known ones, and the notice.
        self.owners = np.repeat(np.arange(len(self.notices)), self.sizes)
        shingles = [notice[1] for notice in self.notices] or [np.empty(0, np.uint64)]
        self.known, self.places = np.unique(np.concatenate(shingles), return_inverse=True)

    def _possible(self, hashes: dict[int, np.ndarray]) -> np.ndarray:
        """Notices of which a text holds enough shingles, wherever they stand."""
        seen = np.zeros(len(self.known), bool)
        for found in hashes.values():
            at = np.searchsorted(self.known, found).clip(max=len(self.known) - 1)
            seen[at[self.known[at] == found]] = True
        if not seen.any():
            return np.empty(0, np.int64)
        counts = np.bincount(self.owners[seen[self.places]], minlength=len(self.notices))
        return np.flatnonzero(counts / self.sizes >= self.containment)

    def find(self, text: str | None) -> dict[str, tuple[float, int]]:
        """Best containment and first word of the place it was found at, by license."""
        words = _words(text or "")
        by_width = {width: shingle_hashes(words, width) for width in self.widths}
        found: dict[str, tuple[float, int]] = {}
        for number in self._possible(by_width):
            name, notice, length, width, minima = self.notices[number]
            hashes = by_width[width]
            marked = np.flatnonzero(np.isin(hashes, notice))
            step = length + width - 1
            # Windows of twice the step that overlap by half, so one holds each notice whole.
            for start in np.unique(np.concatenate([marked // step, marked // step - 1]).clip(0)) * step:
                window = hashes[start:start + 2 * step - width + 1]
                if length < WIDTH or (_minima(window) == minima).any():
                    share = float(np.isin(notice, window).mean())
                    if share >= self.containment and share > found.get(name, (0, 0))[0]:
                        found[name] = share, int(start + np.flatnonzero(np.isin(window, notice))[0])
        return found


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, license, containment, first_word`` for every license found in every document.

    A notice is found where one place of the text holds at least three quarters
    of its five-word shingles, and a shorter notice where all its words follow
    one another; case and punctuation don't count. Texts that are
    NULL, empty or free of notices give no row; repeated rows repeat theirs.
    """
    finder = documents.sparkSession.sparkContext.broadcast(NoticeFinder(NOTICES if notices is None else notices))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(doc, name, share, at) for doc, text in zip(batch.doc_id, batch.text, strict=True)
                 for name, (share, at) in finder.value.find(text).items()],
                columns=["doc_id", "license", "containment", "first_word"])

    return documents.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, license string, containment double, first_word long")
