"""Byte-pair encoding by dynamic programming over the prefixes of each word.

Byte-pair encoding has a useful property: a row of tokens is the encoding of
its text exactly when every two neighbours in it are the encoding of their own
joint text. So each prefix of a word has one last token, namely the token that
ends there and is compatible with the last token of what precedes it. One pass
over a word finds the last tokens of all its prefixes; following them back from
the end gives the ids.
"""

from __future__ import annotations

import json
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Pieces of text, words and pairs of tokens that a worker remembers, about 100 MB together.
REMEMBERED_PIECES, REMEMBERED_WORDS, REMEMBERED_PAIRS = 250_000, 100_000, 250_000


class PrefixBpe:
    """Encoder and decoder for a word-level BPE tokenizer file (its JSON text).

    Supports byte-level BPE models whose words never hold white space, with or
    without an end-of-word suffix. The file's own normalizer and split pattern
    are applied as it states them; special tokens that occur in a text become
    their ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or spec.get("decoder"):
            raise ValueError("expected a BPE model without subword prefix or decoder")
        # The library only normalizes and splits here, so it gets no vocabulary of its own to hold.
        empty = {"type": "BPE", "vocab": {}, "merges": []}
        plain = dict(spec, truncation=None, padding=None, post_processor=None, added_tokens=[], model=empty)
        self.library = Tokenizer.from_str(json.dumps(plain))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
                                if self.special else None)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.encoded: dict[str, tuple[int, ...]] = {}
        self.word_ids = lru_cache(maxsize=REMEMBERED_WORDS)(self.encode_word)
        self._read_merges(model)
        # Printable ASCII needs no normalizing but lower case, so the split pattern alone will do.
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        matches = [s["pattern"]["Regex"] for s in steps
                   if s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"] and "Regex" in s["pattern"]]
        lowers = self.split(ascii_uppercase) == [ascii_lowercase]
        self.pattern = regex.compile(matches[0]) if lowers and len(matches) == 1 and len(steps) == 2 else None
        if (self.split(f"{ascii_lowercase} a") != [ascii_lowercase, "a"]
                or not all(c + self.suffix in model["vocab"] and c in model["vocab"] for c in ByteLevel.alphabet())):
            raise ValueError("expected a model over all bytes that splits texts at spaces and not within words")

    def _read_merges(self, model: dict) -> None:
        vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(ids)}
        self.parts = {joined: (a, b) for a, b, joined in ids}
        # When a token comes into being while merging: single characters are there from the start.
        self.made_at = {joined: rank for rank, (_, _, joined) in enumerate(ids)}
        self.edge = lru_cache(maxsize=None)(self._edge)
        self.tokens = max(vocab.values(), default=0) + 1
        self.fitting: dict[int, bool] = {}  # by one number for each pair, which takes far less memory than a tuple
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            whole = i not in self.parts or self._compatible(*self.parts[i], joined=True)
            if whole and token:  # a token that merging never produces takes no part
                ends = bool(self.suffix) and token.endswith(self.suffix)
                key = token[:len(token) - len(self.suffix)] + "\n" if ends else token
                self.matcher.add_word(key, (i, len(key)))
        self.matcher.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side; frequent pairs are remembered."""
        pair = left * self.tokens + right
        fits = self.fitting.get(pair)
        if fits is None:
            if len(self.fitting) >= REMEMBERED_PAIRS:
                self.fitting.clear()
            fits = self.fitting[pair] = self._compatible(left, right)
        return fits

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Symbols at one edge of a token from the first to the token itself, with their last rank."""
        symbols, until = [], float("inf")
        while True:
            symbols.append((token, until))
            if token not in self.parts:
                return symbols[::-1]
            until = self.made_at[token]
            token = self.parts[token][side]

    def _compatible(self, left: int, right: int, joined: bool = False) -> bool:
        """Whether merging the joint text of two tokens leaves exactly these two.

        It does unless, at some time, the symbols that meet at the border merge
        before either is taken up on its own side. With ``joined`` the question
        is whether they stay apart until they form their own joint token.
        """
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            rank = self.rank.get((a, b))
            # Equal ranks are the same pair twice in a row: the one further left is merged.
            if rank is not None and rank < a_until and rank <= b_until:
                return joined and a == left and b == right
            if a_until == b_until == float("inf"):
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word, given in the model's byte characters."""
        text = word + "\n" if self.suffix else word
        last, size, done = [0] * len(text), [0] * len(text), -1
        for end, (token, length) in self.matcher.iter(text):
            if end != done:
                start = end - length
                if start < 0 or self.compatible(last[start], token):
                    last[end], size[end], done = token, length, end
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= size[at]
        return tuple(ids[::-1])

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of what stands between two spaces or line ends; frequent pieces are remembered."""
        if len(self.encoded) >= REMEMBERED_PIECES:
            self.encoded.clear()
        if self.pattern and piece.isascii() and piece.isprintable():
            words = self.pattern.findall(piece.lower())  # what split() gives, sooner
        else:
            words = self.split(piece)
        ids = self.word_ids(words[0]) if len(words) == 1 else tuple(i for word in words for i in self.word_ids(word))
        self.encoded[piece] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; NULL counts as empty."""
        if not text:
            return []
        ids: list[int] = []
        pieces = self.special_pattern.split(text) if self.special_pattern else [text]
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece])
            else:
                for part in piece.replace("\n", " ").split(" "):
                    known = self.encoded.get(part)
                    ids += self._encode_piece(part) if known is None else known
        return ids

    def split(self, text: str) -> list[str]:
        """The text's words in the model's byte characters."""
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; a file without a decoder joins its tokens by spaces."""
        return " ".join(map(self.names.__getitem__, ids))
