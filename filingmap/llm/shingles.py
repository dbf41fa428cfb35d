"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    """The text's words: A-Z lower-cased, split at ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_hashes(tokens: list[bytes], width: int = 5) -> np.ndarray:
    """Hashes of every run of ``width`` words, in text order.

    A shorter text gives one hash of its whole sequence; no words give none.
    """
    if not tokens:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width_here = min(width, len(each))
    count = len(each) - width_here + 1
    mixed = np.full(count, width_here, np.uint64)
    for i in range(width_here):
        mixed = (mixed ^ each[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(words(text), width))
