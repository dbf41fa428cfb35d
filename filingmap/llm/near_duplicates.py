"""Near-duplicate documents by SetSketch registers over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.llm.linking import linked_components, prefix_pairs, shared_buckets
from filingmap.llm.shingles import shingle_set
from filingmap.operators.joins import broadcast_if_small

# Two sets with a similarity of 0.75 agree in a band of three registers with probability 0.42, and
# in none of 24 bands with probability 2 in a million.
BANDS, ROWS = 24, 3
REGISTERS = BANDS * ROWS
# Registers hold minima on a logarithmic scale of this base, truncated to 16 bits.
BASE, RATE, HIGHEST = 1.001, 20.0, 65535
# Bits that outline a set, one for each remainder of its hashes.
OUTLINE = 4096
# Outlines and sketches of up to this many documents (70 MB) are sent to every executor; more are joined by a shuffle.
MOST_OUTLINES = 100_000
_FACTORS = np.random.default_rng(7).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.random.default_rng(8).integers(0, 2**63, REGISTERS, dtype=np.uint64)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes.

    Each register holds the set's least value in one random order, as the
    exponent of an exponential variate; the registers of a union are the
    larger of both sets' registers.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096, None] * _FACTORS + _SHIFTS
        least = np.minimum(least, part.min(axis=0))
    share = (least.astype(np.float64) + 0.5) / 2.0**64
    variate = -np.log1p(-np.minimum(share, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(variate) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """Jaccard similarity that makes two sketches' order of registers likeliest.

    Given the set sizes, the counts of registers that are larger, smaller and
    equal follow a law with the similarity as its only unknown.
    """
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    j = np.linspace(0, min(u / v, v / u), 101)

    def larger(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    first, second = larger(u - v * j), larger(v - u * j)
    likelihood = ((a > b).sum() * np.log(first) + (a < b).sum() * np.log(second)
                  + (a == b).sum() * np.log(np.clip(1 - first - second, 1e-12, 1)))
    return float(j[np.argmax(likelihood)])


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch.text:
            found = shingle_set(text)
            bands = []
            if len(found):
                bands = [xxhash.xxh3_64_intdigest(part.tobytes(), seed=i) - 2**63
                         for i, part in enumerate(registers(found).reshape(BANDS, ROWS))]
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None, bands))
        yield pd.DataFrame(rows, columns=["n_shingles", "content", "bands"]).assign(doc_id=batch.doc_id.to_numpy())


def outline(hashes: np.ndarray) -> bytes:
    """Bits that are set for the remainders of a set's hashes."""
    bits = np.zeros(OUTLINE, bool)
    bits[(hashes % np.uint64(OUTLINE)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def largest_overlaps(outlines: pd.Series, others: pd.Series, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Upper bounds of how many elements each pair of sets has in common.

    A bit that only one outline has stands for an element or more that only
    this set has.
    """
    one, two = (np.frombuffer(b"".join(c), np.uint64).reshape(-1, OUTLINE // 64) for c in (outlines, others))
    return np.minimum(sizes - np.bitwise_count(one & ~two).sum(axis=1, dtype=np.int64),
                      other_sizes - np.bitwise_count(two & ~one).sum(axis=1, dtype=np.int64))


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [shingle_set(text) for text in batch.text]
        yield pd.DataFrame({"id": batch.doc_id, "size": [len(f) for f in found], "outline": list(map(outline, found)),
                            "sketch": [registers(f).tobytes() for f in found],
                            "hashes": [f.view(np.int64) for f in found]})


def near_duplicates(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``similarity`` alike.

    Returns ``doc_id, n_shingles, component_id`` for every row; the component
    is the smallest doc_id that can be reached over links. Texts of fewer than
    five words are one shingle; empty and NULL texts link with nothing.

    Documents with equal sets are first reduced to one. Bands of registers find
    the candidates, bounds on their overlap and the likelihood estimate drop
    those that can't be similar, and the full sets decide. Sets are built only
    for candidates.
    """
    documents = documents.select("doc_id", "text")
    sketched = documents.mapInPandas(
        _sketch, "doc_id long, n_shingles long, content binary, bands array<long>").checkpoint()
    classes = (sketched.where("content IS NOT NULL").groupBy("content")
               .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    candidates = shared_buckets(classes.select("id", F.explode("bands").alias("key")))
    wanted = broadcast_if_small(candidates.select(F.col("id").alias("doc_id")).distinct().checkpoint())
    sets = documents.join(wanted, "doc_id", "left_semi").mapInPandas(
        _sets, "id long, size long, outline binary, sketch binary, hashes array<long>").dropDuplicates(["id"]).checkpoint()

    percent = round(100 * similarity)
    outlined = broadcast_if_small(sets.select("id", "size", "outline", "sketch"), MOST_OUTLINES)

    def verify(pairs: DataFrame) -> DataFrame:
        def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                size, other = batch["size"].to_numpy(), batch.size_b.to_numpy()
                most = largest_overlaps(batch.outline, batch.outline_b, size, other)
                batch = batch[100 * most >= percent * (size + other - most)]
                likely = [likely_similarity(np.frombuffer(row.sketch, np.uint16), np.frombuffer(row.sketch_b, np.uint16),
                                            row.size, row.size_b) for row in batch.itertuples(index=False)]
                # An estimate this far off has a chance below one in a million.
                yield batch.loc[np.array(likely, float) > similarity - 0.35, ["a", "b"]]

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                both = np.array([len(np.intersect1d(x, y, assume_unique=True))
                                 for x, y in zip(batch.hashes, batch.hashes_b, strict=True)], np.int64)
                total = batch.hashes.map(len).to_numpy(np.int64) + batch.hashes_b.map(len).to_numpy(np.int64)
                yield batch.loc[100 * both >= percent * (total - both), ["a", "b"]]

        near = (pairs.join(outlined.withColumnRenamed("id", "a"), "a")
                .join(outlined.toDF("b", "size_b", "outline_b", "sketch_b"), "b")
                .where(F.least("size", "size_b") * 100 >= F.greatest("size", "size_b") * percent)
                .mapInPandas(estimate, "a long, b long").checkpoint())
        full = sets.select("id", "hashes")
        return (near.join(full.toDF("a", "hashes"), "a").join(full.toDF("b", "hashes_b"), "b")
                .mapInPandas(compare, "a long, b long"))

    def elements(ids: DataFrame) -> DataFrame:
        return sets.join(ids, "id", "left_semi").select("id", F.explode("hashes").alias("element"))

    components = linked_components(candidates, verify, lambda crowd: prefix_pairs(crowd, elements, similarity))
    rooted = classes.select("content", F.col("id").alias("root"))
    if components is not None:
        rooted = (rooted.join(components.withColumnRenamed("node", "root"), "root", "left")
                  .select("content", F.coalesce("component", "root").alias("root")))
    return (sketched.join(rooted, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))
