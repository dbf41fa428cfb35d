"""Score texts with a Katz backoff model over runs of words.

Documents are first packed into blocks of token hashes, each one row. A block
asks for each of its distinct n-grams once, sorted and cut by key range, and
the answers come back in the same order, so they need no keys. This keeps what
is shuffled near eight bytes for each distinct n-gram of a block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingmap.llm.shingles import words
from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize

# Tokens in a block, and requests that meet in one task when counts are added up.
BLOCK, TOGETHER = 300_000, 1_500_000
# The longest run of words; its length is kept in the two lowest bits of a key.
LONGEST = 4
# Counts up to this one are discounted by Good-Turing; larger ones lose a twentieth of a count,
# so that every history leaves something to the words not seen after it.
RELIABLE, SPARED = 5, 0.05
START, END = np.uint64(0x5851F42D4C957F2D), xxhash.xxh3_64_intdigest(b"")


def _packed(numbers: np.ndarray) -> bytes:
    """All highest bytes first, then all second ones and so on: small numbers compress well so."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize)[:, ::-1].T)
    packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return packer.compress(planes) + packer.flush()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes[::-1].T).view(kind).ravel()


def _mixed(history: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
    key = (history ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    key = ((key ^ (key >> np.uint64(32))) + word) * np.uint64(0xFF51AFD7ED558CCD)
    key = (key ^ (key >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return (key & ~np.uint64(3)) | np.uint64(length - 1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
    """One row at a time, since a batch may hold many blocks or long texts."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield SimpleNamespace(**batch.slice(at, 1).to_pylist()[0])


def _packed_keys(keys: np.ndarray) -> bytes:
    """Keys in ascending order, by their differences."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


class Runs(NamedTuple):
    """The n-grams of one length that end at each token of a block, and the words before that token."""

    keys: np.ndarray
    histories: np.ndarray
    whole: np.ndarray  # False where the text has too few words before the token

    @classmethod
    def of_all_lengths(cls, tokens: np.ndarray, first: np.ndarray, order: int) -> list[Runs]:
        """``first`` marks the first token of each text; a start sign stands before it."""
        nothing = np.zeros(len(tokens), np.uint64)
        found = [cls(_mixed(nothing, tokens, 1), nothing, np.ones(len(tokens), bool))]
        for length in range(2, order + 1):
            before = found[-1]
            histories = np.where(first, START, np.roll(before.keys, 1))
            whole = np.roll(before.whole, 1) & ~first if length > 2 else before.whole
            found.append(cls(_mixed(histories, tokens, length), histories, whole))
        return found


class Block(NamedTuple):
    """A block's n-grams of each length, its distinct keys in order, and each text's first token."""

    runs: list[Runs]
    keys: np.ndarray
    at: np.ndarray  # a token at which each key's n-gram ends
    number: list[np.ndarray]  # each n-gram's place among the keys
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, row, order: int) -> Block:
        tokens = _unpacked_keys(row.vocabulary)[_unpacked(row.tokens, np.uint32)]
        lengths = np.array(row.lengths)
        starts = np.cumsum(lengths) - lengths
        first = np.zeros(len(tokens), bool)
        first[starts] = True
        runs = Runs.of_all_lengths(tokens, first, order)
        keys, at, number = np.unique(np.concatenate([r.keys[r.whole] for r in runs]), return_index=True,
                                     return_inverse=True)
        cuts = np.cumsum([r.whole.sum() for r in runs])
        at = np.concatenate([np.flatnonzero(r.whole) for r in runs])[at]
        places = []
        for run, own in zip(runs, np.split(number, cuts[:-1]), strict=True):
            place = np.zeros(len(tokens), np.int64)
            place[run.whole] = own
            places.append(place)
        return cls(runs, keys, at, places, starts, lengths)


def pack(documents: DataFrame, is_training: Column) -> DataFrame:
    """``documents`` as blocks: ids, training flags and token counts of their texts, and the tokens' hashes."""
    result = StructType.fromDDL("block long, doc_ids array<long>, training array<boolean>, lengths array<int>, "
                                "vocabulary binary, tokens binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, count, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids, training, hashes = zip(*held, strict=True)
            vocabulary, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            row = {"block": (partition << 20) + count, "doc_ids": ids, "training": training,
                   "lengths": [len(h) for h in hashes], "vocabulary": _packed_keys(vocabulary),
                   "tokens": _packed(tokens.astype(np.uint32))}
            return pa.RecordBatch.from_pylist([row], to_arrow_schema(result))

        for row in _rows(batches):
            tokens = words(row.text)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
            held.append((row.doc_id, row.training, np.append(hashes, np.uint64(END))))
            size += len(tokens) + 1
            if size >= BLOCK:
                yield block()
                count, held, size = count + 1, [], 0
        if held:
            yield block()

    flagged = documents.select("doc_id", "text", F.coalesce(is_training, F.lit(False)).alias("training"))
    return flagged.mapInArrow(run, result)


def count_ngrams(blocks: DataFrame, order: int) -> DataFrame:
    """Counts in the training texts of the n-grams of every block, in the order of its keys.

    Rows ``block, part, counts, seen``. A count is four times the n-gram's; add
    2 in the one block that answers for the n-gram, and 1 if other texts hold it
    too. ``seen`` totals the n-grams of a part for ``Model``, in one of its rows.
    """
    tokens = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    parts = max(1, -(-tokens * order // TOGETHER))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block.of(row, order)
            learned = np.repeat(np.array(row.training, bool), block.lengths)
            place = np.concatenate([n[r.whole] for n, r in zip(block.number, block.runs, strict=True)])
            learned = np.concatenate([learned[r.whole] for r in block.runs])
            inside = np.bincount(place[learned], minlength=len(block.keys))
            others = np.bincount(place[~learned], minlength=len(block.keys)) > 0
            counts = (inside * 2 + others).astype(np.uint32)
            part = ((block.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            held, cuts = np.unique(part, return_index=True)
            cuts = [slice(*cut) for cut in pairwise([*cuts, len(part)])]
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(held), row.block), "part": held,
                "keys": [_packed_keys(block.keys[cut]) for cut in cuts], "counts": [_packed(counts[cut]) for cut in cuts]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        asked = [_unpacked_keys(k) for k in rows["keys"]]
        keys, number = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([_unpacked(c, np.uint32) for c in rows["counts"]]).astype(np.int64)
        total = np.bincount(number, weights=counts >> 1).astype(np.int64)
        others = np.bincount(number, weights=counts & 1) > 0
        learned = np.flatnonzero(counts > 1)
        answers = np.full(len(keys), -1)
        answers[number[learned[::-1]]] = learned[::-1]  # the first block that holds it in a training text
        result = total[number] * 4 + (answers[number] == np.arange(len(number))) * 2 + others[number]
        lengths = [len(k) for k in asked]
        seen = []
        for length in range(order):
            own = total[((keys & np.uint64(3)) == length) & (total > 0)]
            seen += [*np.bincount(np.minimum(own, RELIABLE + 2), minlength=RELIABLE + 3)[1:-1], len(own), own.sum()]
        pieces = np.split(result, np.cumsum(lengths)[:-1])
        return pd.DataFrame({"block": rows.block, "part": rows.part, "counts": [_packed(p) for p in pieces],
                             "seen": [seen] + [None] * (len(rows) - 1)})

    asked = blocks.mapInArrow(ask, "block long, part int, keys binary, counts binary")
    return asked.groupBy("part").applyInPandas(add_up, "block long, part int, counts binary, seen array<long>")


class Model:
    """What the counts of counts say: discounts for each length, and the share of unknown words."""

    def __init__(self, seen: np.ndarray, texts: int):
        """``seen``: for each length, how many n-grams occur 1, 2, ... times, how many there are, and their sum."""
        self.texts = texts
        self.words, self.tokens = int(seen[0, -2]), int(seen[0, -1])
        self.kept = [self._discounted(row[:RELIABLE + 1]) for row in seen]
        few = seen[0, :RELIABLE]
        known = few @ self.kept[0][1:] + (self.tokens - few @ np.arange(1, RELIABLE + 1)
                                          - SPARED * (self.words - few.sum()))
        self.unknown = 1 - known / self.tokens if self.tokens else 1.0

    @staticmethod
    def _discounted(seen: np.ndarray) -> np.ndarray:
        """What is left of the counts 0 to RELIABLE, by Good-Turing.

        Where the counts of counts don't fall as they should, each count loses the same instead.
        """
        count = np.arange(1, RELIABLE + 1)
        beyond = (RELIABLE + 1) * seen[-1] / max(seen[0], 1)
        if (seen > 0).all() and beyond < 1:
            share = ((count + 1) * seen[1:] / (count * seen[:-1]) - beyond) / (1 - beyond)
            if ((share > 0) & (share < 1)).all():
                return np.append(0, count * share)
        loss = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] and seen[1] else 0.5
        return np.append(0, count - loss)

    def discounted(self, counts: np.ndarray, length: int) -> np.ndarray:
        return np.where(counts > RELIABLE, counts - SPARED, self.kept[length - 1][np.minimum(counts, RELIABLE)])


def _evaluate(row, order: int, model: Model) -> pd.DataFrame:
    """Scores of a block's texts but for the backoff weights, and the block's share in those weights."""
    block = Block.of(row, order)
    answers = np.concatenate([_unpacked(part["counts"], np.int64) for part in row.answers])
    total, answers_for, asked = answers >> 2, answers & 2 > 0, answers & 1 > 0
    count = total[block.number[0]]
    base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
    chance = np.where(count > 0, model.discounted(count, 1) / max(model.tokens, 1), model.unknown)
    text = np.repeat(np.arange(len(block.lengths)), block.lengths)
    first = np.zeros(len(text), bool)
    first[block.starts] = True
    needed, weights = [], []
    for length in range(2, order + 1):
        run, number = block.runs[length - 1], block.number[length - 1]
        before = np.roll(block.number[length - 2], 1)
        history = np.where(first, model.texts, total[before])
        found = np.where(run.whole, total[number], 0)
        seen = np.where(found > 0, model.discounted(found, length) / np.maximum(history, 1), 0)
        own = block.at[answers_for & (block.keys & np.uint64(3) == length - 1)]
        own = own[first[own] | asked[before[own]]]
        weights.append((run.histories[own], seen[own], chance[own]))
        back = run.whole & (found == 0) & (history > 0)
        needed.append((text[back], run.histories[back]))
        chance = np.where(found > 0, seen, chance)
    shared = pd.DataFrame(dict(zip(("history", "seen", "lower"), map(np.concatenate, zip(*weights, strict=True)),
                                   strict=True))).groupby("history", as_index=False).sum()
    texts, histories = map(np.concatenate, zip(*needed, strict=True))
    cuts = np.searchsorted(texts[(order_of := np.argsort(texts, kind="stable"))], np.arange(len(block.lengths) + 1))
    histories = histories[order_of].view(np.int64)
    many = len(block.lengths)
    return pd.DataFrame({
        "row": (row.block << 22) + np.arange(many), "doc_id": pd.array(row.doc_ids, "Int64"), "training": row.training,
        "n_tokens": block.lengths, "n_known": np.add.reduceat(count > 0, block.starts, dtype=np.int64),
        "base_score": np.add.reduceat(base, block.starts), "score": np.add.reduceat(np.log10(chance), block.starts),
        "back": [histories[a:b] for a, b in pairwise(cuts)],
        "history": [shared.history.to_numpy().view(np.int64)] + [None] * (many - 1),
        "seen": [shared.seen.to_numpy()] + [None] * (many - 1),
        "lower": [shared.lower.to_numpy()] + [None] * (many - 1)})


def score_texts(documents: DataFrame, is_training: Column, order: int = 2) -> DataFrame:
    """Base-10 logarithm of each text's chance under a backoff model learned from the training texts.

    Tokens are words split at white space, with A-Z in lower case, then one end
    sign. The chance of a token after up to ``order`` - 1 words, start sign
    included, is its discounted share of what followed these words in the
    training texts. If it never did, it is the chance after one word less, times
    the weight that makes all chances add up to 1. All words that the training
    texts lack are one unknown word, whose chance is what the discounts leave.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` takes every token by itself, with half a count added
    to each. NULL and empty texts are an end sign alone. Rows with a NULL
    ``is_training`` aren't learned from; repeated rows count each. Without
    training texts, both scores are 0.
    """
    if not 2 <= order <= LONGEST:
        raise ValueError(f"order must be 2 to {LONGEST}")
    spark = documents.sparkSession
    blocks = materialize(pack(documents, is_training), "token-blocks")
    counts = materialize(count_ngrams(blocks, order), "ngram-counts")
    texts = blocks.select(F.sum(F.size(F.filter("training", lambda t: t)))).first()[0] or 0
    seen = np.zeros(order * (RELIABLE + 3), np.int64)
    for row in counts.select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        seen[row.pos] = row.n
    result = StructType.fromDDL(
        "row long, doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double, "
        "back array<long>, history array<long>, seen array<double>, lower array<double>")
    model = spark.sparkContext.broadcast(Model(seen.reshape(order, -1), texts))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pandas(_evaluate(row, order, model.value), to_arrow_schema(result))

    answers = counts.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("answers"))
    scored = materialize(blocks.join(answers, "block").mapInArrow(evaluate, result), "scored-texts")
    parts = scored.select(F.explode(F.arrays_zip("history", "seen", "lower")).alias("x")).select("x.*")
    weights = materialize(parts.groupBy("history").agg(
        F.log10((1 - F.sum("seen")) / (1 - F.sum("lower"))).alias("weight")), "backoff-weights")
    back = (scored.select("row", F.explode("back").alias("history")).join(broadcast_if_small(weights), "history")
            .groupBy("row").agg(F.sum("weight").alias("weights")))
    return scored.join(back, "row", "left").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(model.value.tokens).cast("long").alias("train_tokens"),
        "base_score", (F.col("score") + F.coalesce("weights", F.lit(0.0))).alias("score"))
