"""Token alignment against both tokenizers' own encoders and all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from filingmap.llm.alignment import _byte_alphabet, align_documents

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# Made up for the test: odd spacing, other scripts, and the strings of special tokens.
TEXTS = ["The quarterly report, it's late.", "  two  spaces ", "line\n\n  next\n", "tab\t end", " ",
         "<|endoftext|> <s> plain", "▁mark and ▁mark", "naïve 日本語 👍🏽 text", "The quarterly report, it's late.",
         "zero\x00byte", "reports reporting unreportable antidisestablishmentarianism", None, "", "word " * 3000]


def spans(pieces):
    at, found = 0, []
    for token, piece in pieces:
        found.append((at, at + len(piece), token))
        at += len(piece)
    return found


def tokens(text):
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    alphabet = _byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in byte_level.id_to_token(i)))
         for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
          else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    whole = (" " + text).encode()
    fits = b"".join(p for _, p in a) == whole == b"".join(p for _, p in b)
    return (spans(a), spans(b)) if text and fits else ([], [])


@pytest.fixture(scope="module")
def expected():
    sides = [tokens(text or "") for text in TEXTS]
    links = [[(x, y) for s, e, x in a for t, f, y in b if s < f and t < e] if len(a) < 500 else
             [(x, y) for s, e, x in a for t, f, y in b[max(0, s // 5 - 3):s // 5 + 4] if s < f and t < e]
             for a, b in sides]
    count = Counter(link for found in links for link in found)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    rows = []
    for number, ((a, b), found) in enumerate(zip(sides, links, strict=True)):
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [",".join(str(x) for _, e, x in a if low < e <= high) + "|"
                  + ",".join(str(x) for _, e, x in b if low < e <= high)
                  for low, high in zip([0, *ends], ends, strict=False)]
        rows.append((number, len(a), len(b), len(ends), len(found), sum(count[k] == best[k[1]] for k in found),
                     sum(count[k] for k in found), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    return rows


def test_alignment_equals_all_pairs(spark, expected):
    assert expected[6][1] == 0 < expected[5][1]  # the mark for a space can't be told from a space
    table = spark.createDataFrame([(n, text, "x") for n, text in enumerate(TEXTS)], "doc_id long, text string, row string")
    assert sorted(tuple(r) for r in align_documents(table, *FILES).collect()) == expected


def test_no_documents(spark):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
