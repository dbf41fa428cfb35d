"""The backoff model against plain recursion over dictionaries."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingmap.llm import language_model
from filingmap.llm.language_model import Model, score_texts

SCHEMA = "doc_id long, text string, score string"


def plain(texts, order):
    """Chance of a word after a history, from the counts of training texts."""
    runs = [Counter() for _ in range(order)]
    for text in texts:
        words = ["<s>", *text, "</s>"]
        for end in range(1, len(words)):
            for length in range(1, order + 1):
                if end - length + 1 >= (1 if length == 1 else 0):
                    runs[length - 1][tuple(words[end - length + 1:end + 1])] += 1
    seen = np.array([[*(sum(n == r for n in run.values()) for r in range(1, 7)), len(run), sum(run.values())]
                     for run in runs])
    model = Model(seen, len(texts))
    followers = [defaultdict(dict) for _ in runs]
    for run, after in zip(runs, followers, strict=True):
        for words, n in run.items():
            after[words[:-1]][words[-1]] = n

    def chance(history, word):
        after = followers[len(history)].get(history)
        length = len(history) + 1
        if not after:
            return chance(history[1:], word)
        share = {w: float(model.discounted(np.array(n), length)) / sum(after.values()) for w, n in after.items()}
        if word in share:
            return share[word]
        left = 1 - sum(share.values())
        return left * chance(history[1:], word) / (1 - sum(chance(history[1:], w) for w in after)) if history else left

    return chance, runs[0]


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_plain_recursion(spark, order):
    rng = np.random.default_rng(order)
    words = [f"W{i}" for i in range(60)] + ["É", "the"]
    odds = 1 / np.arange(1, 63)
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=odds / odds.sum())) for _ in range(150)]
    texts += ["the the\tthe\nunseen w1", "", None, texts[3], "one\x0btwo", "x " * 5000]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in score_texts(table.repartition(5), F.col("doc_id") % 3 != 1, order).collect()}
    split = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    chance, count = plain([t for i, t in enumerate(split) if i % 3 != 1], order)
    total = sum(count.values())
    for i, text in enumerate(split):
        whole = ["<s>", *text, "</s>"]
        score = 0
        if len(text) < 1000:
            score = sum(math.log10(chance(tuple(whole[max(0, at - order + 1):at]), whole[at]))
                        for at in range(1, len(whole)))
            assert found[i].score == pytest.approx(score)
        known = sum((w,) in count for w in whole[1:])
        base = sum(math.log10((count[(w,)] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in whole[1:])
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text) + 1, known, total)
        assert found[i].base_score == pytest.approx(base)
    after_the = sum(chance(("the",), w) for (w,) in count) + chance(("the",), "never seen")
    assert after_the == pytest.approx(1)


def test_without_training_texts(spark):
    table = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x")], SCHEMA)
    found = score_texts(table, F.lit(None).cast("boolean")).collect()
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in found] == [(3, 0, 0.0, 0.0)] * 2
    assert score_texts(table.where("false"), F.lit(True)).collect() == []


def test_keys_and_counts_are_packed_tightly():
    pick = np.random.default_rng(5)
    keys = np.unique(pick.integers(0, 2**64, 100_000, np.uint64))
    packed = language_model._packed_keys(keys)
    assert (language_model._unpacked_keys(packed) == keys).all() and len(packed) < 6.2 * len(keys)
    counts = pick.geometric(0.6, 100_000) * 4
    packed = language_model._packed(counts)
    assert (language_model._unpacked(packed, np.int64) == counts).all() and len(packed) < 0.4 * len(counts)
    assert len(language_model._unpacked_keys(language_model._packed_keys(keys[:0]))) == 0
