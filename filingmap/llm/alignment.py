"""Align the tokens that two tokenizers cut the same text into."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize

# How the byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where both tokenizers always start a new token, so that a word's tokens don't depend on its neighbours.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
# Characters of text aligned together, so that memory doesn't grow with the texts in a batch.
PORTION = 2_000_000
# Bits for a token id and for a document's number within a portion, in one sortable number.
ID_BITS, MOST_TOGETHER = 24, 2**15
# Words whose tokens a task remembers before it starts afresh.
REMEMBERED = 500_000


class Vocabulary(NamedTuple):
    """The bytes of each token id, and the id in decimal with the signs that may follow it."""

    pieces: list[bytes]
    lengths: np.ndarray
    within: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes], ends_group: str) -> Vocabulary:
        def names(sign):
            return np.array([f"{i}{sign}".encode() for i in range(len(pieces))], object)
        return cls(pieces, np.array([len(p) for p in pieces]), names(","), names(ends_group))


def _byte_alphabet() -> dict[str, int]:
    """The byte behind each character of byte-level tokens: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_level(definition: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """Encoder and vocabulary of a byte-level BPE whose ids follow the order of its merges."""
    model = json.loads(definition)
    special = {token["content"] for token in model["added_tokens"]}
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
             if token not in special}
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoder, Vocabulary.of(pieces, "|")


@lru_cache(maxsize=1)
def word_pieces(definition: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """Encoder and vocabulary of a model of pieces that falls back to bytes."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=definition)
    if any(re.search("[^▁]▁", encoder.id_to_piece(i)) for i in range(encoder.get_piece_size())):
        raise ValueError("the model has pieces that reach over the start of a word")
    pieces = [bytes([int(encoder.id_to_piece(i)[3:5], 16)]) if encoder.is_byte(i)
              else encoder.id_to_piece(i).replace("▁", " ").encode() for i in range(encoder.get_piece_size())]
    return encoder, Vocabulary.of(pieces, ";")


class Words(NamedTuple):
    """Token ids of words, one word after the other, and how many each has."""

    ids: np.ndarray
    many: np.ndarray

    def and_of(self, tokens: list[list[int]]) -> Words:
        many = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ids = np.fromiter(chain.from_iterable(tokens), np.int64, many.sum())
        return Words(np.concatenate([self.ids, ids]), np.concatenate([self.many, many]))


NO_WORDS = Words(np.empty(0, np.int64), np.empty(0, np.int64))


class Side(NamedTuple):
    """All tokens of one tokenizer over the texts of a portion; offsets run on from text to text."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, words: Words, spoken: np.ndarray, text: np.ndarray, lengths: np.ndarray) -> Side:
        """The tokens of the words in the order in which they are ``spoken``, each in its ``text``."""
        many = words.many[spoken]
        first = (np.cumsum(words.many) - words.many)[spoken]
        ids = words.ids[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
        end = np.cumsum(lengths[ids])
        return cls(ids, np.repeat(text, many), end - lengths[ids], end)


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens of both sides whose bytes overlap, each pair once.

    Each token start looks up the other side's token that covers it. Texts
    can't mix, since each starts a token on both sides.
    """
    ours = pd.DataFrame({"start": a.start, "a": np.arange(len(a.ids), dtype=np.int32)})
    theirs = pd.DataFrame({"start": b.start, "b": np.arange(len(b.ids), dtype=np.int32)})
    covering = pd.merge_asof(ours, theirs, on="start")
    covered = pd.merge_asof(theirs, ours, on="start")
    first, second = covered.a.to_numpy(), covered.b.to_numpy()
    later = a.start[first] < b.start  # pairs that start together were found from the other side
    return (np.concatenate([covering.a.to_numpy(), first[later]]),
            np.concatenate([covering.b.to_numpy(), second[later]]))


def _spelled(a: Side, b: Side, names_a: Vocabulary, names_b: Vocabulary) -> tuple[list[str], np.ndarray]:
    """Digest of each text's groups, and their number. A group ends where tokens of both sides end."""
    ends_a = b.end[np.searchsorted(b.end, a.end)] == a.end
    ends_b = a.end[np.searchsorted(a.end, b.end)] == b.end
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    parts = np.empty(len(a.ids) + len(b.ids), object)
    parts[np.arange(len(a.ids)) + (np.cumsum(size_b) - size_b)[group_a]] = np.where(
        ends_a, names_a.last[a.ids], names_a.within[a.ids])
    parts[np.arange(len(b.ids)) + np.cumsum(size_a)[group_b]] = np.where(
        ends_b, names_b.last[b.ids], names_b.within[b.ids])
    cuts = np.cumsum(np.bincount(a.text) + np.bincount(b.text))
    digests = [hashlib.sha256(b"".join(parts[start:end].tolist())[:-1]).hexdigest()
               for start, end in zip([0, *cuts], cuts, strict=False)]
    return digests, np.bincount(a.text[ends_a])


class Encoders:
    """Both tokenizers, and the tokens of the words met so far."""

    def __init__(self, byte_model: str, piece_model: bytes):
        (self.encoder_a, self.a), (self.encoder_b, self.b) = byte_level(byte_model), word_pieces(piece_model)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.words_a = self.words_b = NO_WORDS
        self.whole = np.empty(0, bool)

    def learn(self, words: list[str]) -> np.ndarray:
        """Number of each word; its tokens are those of the word and the space before it."""
        fresh = [word for word in words if word not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED:
            self.forget()
            fresh = words
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
        spaced = [" " + word for word in fresh]
        a = [self.encoder_a.encode_ordinary(word) for word in spaced]
        b = self.encoder_b.encode(fresh, num_threads=1)
        pieces_a, pieces_b = self.a.pieces, self.b.pieces
        whole = [b"".join([pieces_a[i] for i in x]) == word.encode() == b"".join([pieces_b[i] for i in y])
                 for word, x, y in zip(spaced, a, b, strict=True)]
        self.words_a, self.words_b = self.words_a.and_of(a), self.words_b.and_of(b)
        self.whole = np.concatenate([self.whole, np.array(whole, bool)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def align(texts: list[str], encoders: Encoders) -> list[tuple]:
    """``n_a, n_b, n_groups, n_links, pairs, times, digest`` of each text.

    ``pairs`` lists the pairs of ids that overlapping tokens have, as
    a * 2**32 + b, and ``times`` how often each occurs.
    """
    rows = [(0, 0, 0, 0, [], [], "")] * len(texts)
    split = [WORD_START.split(text) if text else [] for text in texts]
    # Each distinct word is encoded once.
    spoken, words = pd.factorize(np.fromiter(chain.from_iterable(split), object))
    spoken = encoders.learn(words.tolist())[spoken]
    text = np.repeat(np.arange(len(texts)), [len(s) for s in split])
    fit = np.bincount(text, minlength=len(texts)) > 0
    fit[text[~encoders.whole[spoken]]] = False
    kept = np.flatnonzero(fit)
    if not len(kept):
        return rows
    spoken, text = spoken[fit[text]], (np.cumsum(fit) - 1)[text[fit[text]]]
    a, b = (Side.of(encoders.words_a, spoken, text, encoders.a.lengths),
            Side.of(encoders.words_b, spoken, text, encoders.b.lengths))
    first, second = overlaps(a, b)
    found, times = np.unique((a.text[first] << 2 * ID_BITS) | (a.ids[first] << ID_BITS) | b.ids[second],
                             return_counts=True)
    low = 2**ID_BITS - 1
    pairs = ((found >> ID_BITS & low) << 32) | (found & low)
    cuts = np.searchsorted(found >> 2 * ID_BITS, np.arange(len(kept) + 1))
    tokens_a, tokens_b, links = np.bincount(a.text), np.bincount(b.text), np.bincount(a.text[first])
    digests, groups = _spelled(a, b, encoders.a, encoders.b)
    for n, at in enumerate(kept):
        own = slice(cuts[n], cuts[n + 1])
        rows[at] = (tokens_a[n], tokens_b[n], groups[n], links[n], pairs[own], times[own], digests[n])
    return rows


def _portions(texts: list[str]) -> Iterator[slice]:
    """Neighbouring texts that are aligned together."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= PORTION or end == len(texts) or end - start == MOST_TOGETHER:
            yield slice(start, end)
            start, held = end, 0


def align_documents(documents: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``byte_model`` is the file of a byte-level BPE (side a), ``piece_model`` that
    of a model of pieces with byte fallback (side b); both encode a space and
    the text. Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. A link is a pair of tokens whose bytes overlap. Its count
    is how many links of all documents join the same two ids; ``count_sum`` adds
    the counts up, and ``n_best`` counts the links with the highest count of
    their id on side b. A group ends wherever tokens of both sides end; the
    digest is over its ids, as ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts, and those whose tokens don't spell the text, have
    zeros and an empty digest. Repeated rows count each and are returned each.
    """
    spark = documents.sparkSession
    with open(byte_model, encoding="utf-8") as one, open(piece_model, "rb") as other:
        models = spark.sparkContext.broadcast((one.read(), other.read()))
    names = ["n_a", "n_b", "n_groups", "n_links", "pairs", "times", "groups_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoders = Encoders(*models.value)
        for batch in batches:
            texts = batch.text.tolist()
            for part in _portions(texts):
                rows = pd.DataFrame(align(texts[part], encoders), columns=names)
                yield pd.concat([batch[["row", "doc_id"]].iloc[part].reset_index(drop=True), rows], axis=1)

    aligned = materialize(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
            run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                 "pairs array<long>, times array<int>, groups_sha256 string"), "aligned-documents")
    linked = (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
              .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")))
    counts = materialize(linked.groupBy("pair").agg(F.sum("times").alias("count")), "linked-ids")
    b = F.col("pair").bitwiseAND(2**32 - 1)
    best = F.col("count") == F.max("count").over(Window.partitionBy(b))
    counts = broadcast_if_small(materialize(counts.withColumn("best", best), "linked-ids-ranked"))
    sums = linked.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
