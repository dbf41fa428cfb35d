"""Remove long passages that occur more than once, byte for byte.

A passage of ``LENGTH`` bytes that occurs twice brings the same inner bytes to
both places, and so the same anchor: the place whose next ``ANCHOR`` bytes hash
lowest. Only the text's suffixes at anchors are indexed, which is one in forty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize, run_folder

LENGTH, ANCHOR = 200, 128
# Starts of anchors within a passage.
SPAN = LENGTH - ANCHOR + 1
# Removed runs up to which they are sent to every executor instead of shuffling the texts; 32 megabytes.
FEW_SPANS = 4_000_000
# Bytes hashed at a time.
BLOCK = 1 << 18
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    size = BLOCK + LENGTH
    return (np.cumprod(np.full(size, _BASE, np.uint64)),
            np.cumprod(np.full(size, pow(_BASE, -1, 2**64), np.uint64)))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` bytes, the same wherever the run stands."""
    powers, inverse = _powers()
    parts = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - width + 1, BLOCK):
        part = _BYTES[data[start:start + BLOCK + width - 1]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers[:len(part)])])
        count = len(part) - width + 1
        mixed = (sums[width:] - sums[:-width]) * inverse[:count]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        parts.append(mixed ^ (mixed >> np.uint64(32)))
    return np.concatenate(parts)


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """Least or largest value in every run of ``width`` values."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = choose(values[:-step], values[step:])
        reached += step
    return values


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash at every anchor of every text."""
    for batch in batches:
        found = [np.empty(0, np.uint64)]
        for text in batch.text:
            hashes = window_hashes(_bytes(text), ANCHOR)
            if len(hashes) >= SPAN:
                least = np.pad(_sliding(hashes, SPAN, np.minimum), SPAN - 1)
                found.append(hashes[hashes == _sliding(least, SPAN, np.maximum)])
        yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64)})


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of passages that share an anchor: where they start, how many, and a hash of all their bytes."""
    for batch in batches:
        rows = []
        for place, text in zip(batch.place, batch.text, strict=True):
            data = _bytes(text)
            if len(data) >= LENGTH:
                least = _sliding(window_hashes(data, ANCHOR), SPAN, np.minimum)
                whole = window_hashes(data, LENGTH)
                start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
                count = np.diff(start, append=len(least))
                content = whole[start] * np.uint64(31) + whole[start + count - 1] * np.uint64(_BASE)
                content ^= count.astype(np.uint64)
                rows.append((np.full(len(start), place), start, count, least[start], content))
        if rows:
            place, start, count, anchor, content = map(np.concatenate, zip(*rows, strict=True))
            yield pd.DataFrame({"place": place, "start": start, "count": count,
                                "anchor": anchor.view(np.int64), "content": content.view(np.int64)})


class SuffixLevels:
    """A growing index of anchored suffixes, kept as sorted tables of doubling size.

    Each batch of documents gets a suffix array of its own: its anchored
    suffixes in the order of the hash of their first ``ANCHOR`` bytes. It is
    merged with every level in that order to find the suffixes both hold, then
    becomes the smallest level; two levels of one size are merged before the
    next batch, so that a suffix is written again only as often as the index
    doubles. The tables stay in ``folder``, which all executors must reach. All
    have the same buckets, so a suffix is shuffled once and never to merge levels.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []
        self.name = f"suffixes_{uuid.uuid4().hex}"
        self.tables: list[str] = []

    def _write(self, table: DataFrame) -> DataFrame:
        spark = table.sparkSession
        self.tables.append(f"{self.name}_{len(self.tables)}")
        (table.write.format("parquet").option("path", f"{self.folder}/{self.tables[-1]}")
         .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "anchor").sortBy("anchor")
         .saveAsTable(self.tables[-1]))
        return spark.table(self.tables[-1])

    def add(self, documents: DataFrame) -> None:
        """Index a batch of ``text`` rows, and note the suffixes that occurred before or twice in it."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, two) = self.levels.pop(), self.levels.pop()
            merged = one.hint("merge").join(two, "anchor", "full").select("anchor")
            self.levels.append((2 * size, self._write(merged)))
        new = self._write(documents.select("text").mapInPandas(_anchors, "anchor long").groupBy("anchor")
                          .agg((F.count("*") > 1).alias("twice")))
        self.repeated.append(new.where("twice").select("anchor"))
        for _, level in self.levels:
            self.repeated.append(new.hint("merge").join(level, "anchor").select("anchor"))
        self.repeated[-1] = self.repeated[-1].checkpoint()
        self.levels.append((1, new.select("anchor")))

    def repeats(self) -> DataFrame:
        """``anchor`` hashes that occur at more than one place of all batches. Ends the index."""
        found = self.repeated[0]
        for more in self.repeated[1:]:
            found = found.union(more)
        found = found.distinct().checkpoint()
        for table in self.tables:
            found.sparkSession.sql(f"DROP TABLE {table}")
        return found


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spans of every text in order, those whose bytes touch or overlap as one."""
    for batch in batches:
        rows = []
        for spans in batch.spans:
            spans = np.sort(np.asarray(spans, np.int64))
            start = spans >> 32
            end = np.maximum.accumulate(start + (spans & 0xFFFFFFFF) + LENGTH - 1)
            first = np.concatenate([[True], start[1:] > end[:-1]])
            last = np.append(first[1:], True)
            rows.append((start[first] << 32) + end[last] - start[first] - LENGTH + 1)
        yield pd.DataFrame({"place": batch.place, "spans": rows})


def remove_repeated_passages(documents: DataFrame, batches: int = 3, folder: str | None = None) -> DataFrame:
    """Cut out every byte covered by a 200-byte string that also starts elsewhere.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for every row, where
    ``kept`` holds the remaining bytes; a cut may fall inside a character. All
    copies go, the first too, and strings are judged on the input. NULL counts
    as empty; of rows repeated whole every long enough text goes.

    Runs of passages around a repeated anchor that are equal as a whole are
    settled by one comparison. Only at the edges of repeats is each passage
    compared by its own hash.
    """
    placed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("place"))
    index = SuffixLevels(folder or run_folder(documents.sparkSession, "passages"))
    for number in range(batches):
        index.add(placed.where(F.pmod("place", F.lit(batches)) == number))
    repeats = broadcast_if_small(index.repeats())
    # Tables of many narrow rows are written by column, in less than half the space of a checkpoint.
    runs = materialize(placed.select("place", "text").mapInPandas(
        _runs, "place long, start int, count int, anchor long, content long")
        .join(repeats, "anchor", "left_semi"), "runs")
    counted = runs.groupBy("content").agg((F.count("*") > 1).alias("again"))
    judged = materialize(runs.join(counted, "content"), "judged")
    span = (F.shiftleft(F.col("start").cast("long"), 32) + F.col("count")).alias("span")
    # A passage of an open run may also stand in a run that is settled, so one copy of those joins in.
    open_runs = judged.where("NOT again").select("anchor", "place", span)
    settled = (judged.where("again").join(open_runs.select("anchor").distinct(), "anchor", "left_semi")
               .groupBy("content").agg(F.min(F.struct("place", span)).alias("first")).select("first.*"))
    open_runs = open_runs.select("place", "span").union(settled).checkpoint()
    edges = open_runs.groupBy("place").agg(F.collect_set("span").alias("spans"))
    if open_runs.count() <= 1_000_000:  # sixteen megabytes
        edges = F.broadcast(edges)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place, text, spans in zip(batch.place, batch.text, batch.spans, strict=True):
                hashes = window_hashes(_bytes(text), LENGTH)
                at = np.concatenate([np.arange(s >> 32, (s >> 32) + (s & 0xFFFFFFFF)) for s in map(int, spans)])
                rows.append((np.full(len(at), place), at, hashes[at]))
            if rows:
                place, at, passage = map(np.concatenate, zip(*rows, strict=True))
                yield pd.DataFrame({"place": place, "start": at, "passage": passage.view(np.int64)})

    single = materialize(placed.select("place", "text").join(edges, "place").mapInPandas(
        passages, "place long, start int, passage long"), "single")
    again = single.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    covered = (judged.where("again").select("place", span)
               .union(single.join(again, "passage").withColumn("count", F.lit(1)).select("place", span))
               .groupBy("place").agg(F.collect_set("span").alias("spans"))
               .mapInPandas(_merged, "place long, spans array<long>").checkpoint())
    if (covered.agg(F.sum(F.size("spans"))).first()[0] or 0) <= FEW_SPANS:
        covered = F.broadcast(covered)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.doc_id, batch.text, batch.spans, strict=True):
                data = _bytes(text)
                edge = np.zeros(len(data) + 1, np.int64)
                if spans is not None:
                    spans = np.asarray(spans, np.int64)
                    np.add.at(edge, spans >> 32, 1)
                    np.add.at(edge, (spans >> 32) + (spans & 0xFFFFFFFF) + LENGTH - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                starts = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((doc, len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return placed.join(covered, "place", "left").select("doc_id", "text", "spans").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
