"""Document operators against plain versions; all texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from filingmap.llm import language, licenses, lines, linking, mixing, near_duplicates, passages, tokens, toxicity
from filingmap.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, lang string, source string, rank int, n_lines string"
WORDS = "river stone cloud amber night field song paper wheel light garden mirror salt copper".split()


def prose(seed: int, words: int) -> list[str]:
    return [random.Random(f"{seed}-{i}").choice(WORDS) + str(random.Random(f"{i}-{seed}").randrange(99))
            for i in range(words)]


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, odd texts, a repeated row and columns with clashing names."""
    base = prose(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(prose(2, 90)), None, "", "  \n ", "one two",
             "ONE  two", "é" * 300, "ab" * 3000, "1234 !!", " ".join(base[20:80]), "x " * 3000]
    rows = [(i, t, None if i == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).checkpoint()


def test_near_duplicates_match_all_pairs(documents):
    rows = documents.select("doc_id", "text").distinct().collect()
    sets = {}
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= 75 * either:
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(documents).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("few_spans", [passages.FEW_SPANS, -1], ids=["spans sent", "texts shuffled"])
def test_passages_match_a_byte_by_byte_search(documents, monkeypatch, few_spans):
    monkeypatch.setattr(passages, "FEW_SPANS", few_spans)
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = []
    for doc, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected.append((doc, int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = passages.remove_repeated_passages(documents).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)
    assert not [t for t in documents.sparkSession.catalog.listTables() if t.name.startswith("suffixes_")]


def test_spans_become_one_where_their_bytes_touch():
    spans = [(1000 << 32) + 1, (0 << 32) + 5, (204 << 32) + 1, (405 << 32) + 2]
    merged, = passages._merged([pd.DataFrame({"place": [7], "spans": [spans]})])
    # Bytes 0 to 203 and 204 to 403 touch; 404 stays, and so do those between the others.
    assert [(s >> 32, s & 0xFFFFFFFF) for s in merged.spans[0].tolist()] == [(0, 205), (405, 2), (1000, 1)]


def test_empty_tables_give_no_rows(documents):
    none = documents.where("doc_id < 0")
    assert passages.remove_repeated_passages(none).isEmpty()
    assert lines.drop_repeated_lines(none).isEmpty()


def test_tokens_match_the_tokenizer_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in tokens.encode_documents(documents, path).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    encoder = tokens.PrefixBpe(open(path, encoding="utf-8").read())
    odd = ["ΑΣ İa\x1cb \x85c", "don't <|endoftext|>Stop", "aaaaaaa hahahaha", "日本 1½", "é\n\tB"]
    assert [encoder.encode(t) for t in odd] == [library.encode(t, add_special_tokens=False).ids for t in odd]
    digest = tokens.digest_tokens(documents.where("doc_id = 4"), path).first()
    assert digest.n_tokens == 0 and digest.ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None, None if i % 4 == 3 else f"s{i % 4}", 0, "") for i in range(4000)]
    found = mixing.mix_sources(spark.createDataFrame([*rows, (9999, None, None, "s0", 0, "")], SCHEMA)).collect()
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 7
        assert max(r.copies for r in own) <= 3
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r.size for r in found))


def test_repeated_lines_keep_their_first_place(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [(2, f"{line}\nshort", None, None, 0, "a"), (1, f"own words of the first text here\n{line}", None, None, 0, "b"),
            (3, line.replace("today", "again") + "\n}\n}", None, None, 0, "c"), (4, None, None, None, 0, None),
            (None, "", None, None, 0, None)]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == rows[1][1] and found[2].text == "short" and found[3].text == "}\n}"
    assert found[4].text is None and found[None].text == "" and found[2].n_lines == "a"


def test_short_lines_go_when_they_are_equal(spark):
    said = ["Read more here", "see page 3", "今日は雨です。", "я тут живу"]
    kept = ["}", "- ", "* item", "1. 2", "well-known", "don't", "東京", "", "Read more there"]
    rows = [(i, "\n".join(said + kept[:-1] + kept[-1:] * i)) for i in range(2)]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: rows[0][1], 1: "\n".join(kept)}


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "山川日月火水木金土人口田心手足目耳車馬鳥"])
def test_similar_lines_of_any_length_meet(spark, letters):
    rng, rows = random.Random(4), []
    while len(rows) < 3000:  # made-up lines, each with one to three characters changed
        size, space = rng.randrange(20, 160), " " if letters[0] == "a" else ""
        line = space.join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size))[:size].strip()
        other = list(line)
        for _ in range(rng.randint(1, 1 + size // 60)):
            other[rng.randrange(len(other))] = rng.choice(letters + space)
        other = "".join(other).strip()
        one, two = ({x[i:i + 8] for i in range(len(x) - 7)} for x in (line, other))
        if line != other and 4 * len(one & two) >= 3 * len(one | two):
            rows.append((min(len(line) // 20, 4), line, other))
    pairs = spark.createDataFrame(rows, "size int, one string, two string")
    keys = [lines.band_keys(F.col(c)) for c in ("one", "two")]
    recall = pairs.groupBy("size").agg(F.avg(F.arrays_overlap(*keys).cast("int")).alias("met")).collect()
    assert len(recall) >= 4 and min(r.met for r in recall) >= 0.97, recall


def test_shingles_start_at_every_character(spark):
    texts = ["", "seven c", "just eig", "the cat the cat the cat", "été 山川 and more and more", "x" * 50]
    found = spark.createDataFrame([(t,) for t in texts], "line string").select(
        "line", F.size(lines._hashed_runs(F.col("line"), r"(?s)(?=(.{8}))")).alias("n")).collect()
    assert {r.line: r.n for r in found} == {t: len({t[i:i + 8] for i in range(len(t) - 7)}) for t in texts}


def test_languages_are_told_apart(spark):
    said = {"en": "the house and the river that was there with them", "de": "das haus und der fluss die nicht dort waren",
            "fr": "la maison et la riviere qui etait dans les champs", "es": "la casa y el rio que estaba en los campos"}
    rows = [(i * 4 + j, " ".join(random.Random(i).choices(said[lang].split(), k=12)), lang, None, 0, "")
            for i in range(20) for j, lang in enumerate(said)]
    model = language.fit(spark.createDataFrame(rows, SCHEMA))
    assert all(model.predict(text)[0] == lang for lang, text in said.items())
    assert [model.predict(t)[0] for t in (None, "", "12 !?")] == ["und"] * 3


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the house and the river", None), (2, "12 !?", None), (3, None, None), (4, "дом и река", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_toxicity_sees_through_disguises(spark):
    rows = [(i, " ".join(prose(i, 40) + (["grubnak"] * 3 if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(60)]
    table = spark.createDataFrame([*rows, (99, None, 1)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert lexicon.score("you grubnak") > 0.5 and lexicon.score("you GRUBN4K") > 0.5
    assert max(lexicon.score(t) for t in (None, "", "stone river garden")) < 0.5


def test_licenses_are_found_inside_texts(spark):
    rows = [(1, " ".join(prose(5, 400)) + "\nReleased under the MIT License.\n" + " ".join(prose(6, 50)), None, None, 0, ""),
            (2, " ".join(prose(7, 100)), None, None, 0, ""), (3, None, None, None, 0, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT")]


def test_usual_wordings_of_common_licenses_are_told_apart():
    finder = licenses.NoticeFinder(licenses.NOTICES)
    mixed_up = {text: list(finder.find(text)) for name, text in licenses.NOTICES if list(finder.find(text)) != [name]}
    assert mixed_up == {}
    said = {  # made-up sentences
        "This tool is licensed under the MIT License.": "MIT", "SPDX-License-Identifier: MIT": "MIT",
        "Licensed under the Apache License 2.0": "Apache-2.0", "It is BSD licensed.": "BSD",
        "All parts are licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
        "You may share it under the terms of the GNU Affero General Public License v3.": "AGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1": "LGPL",
        "Offered under the Eclipse Public License 2.0.": "EPL", "We release it under the zlib license": "Zlib",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Text is available under the Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
        "Photo: someone, CC BY-NC-ND 3.0, https://creativecommons.org/licenses/by-nc-nd/3.0/": "CC-BY-NC-ND"}
    assert {text: list(finder.find(text)) for text in said} == {text: [name] for text, name in said.items()}
    assert finder.find("They met at MIT under the old license of the town, and BSD was there.") == {}


def test_crowd_of_related_documents_keeps_every_link(spark):
    rng = np.random.default_rng(3)
    start = [f"word{i}" for i in range(60)]
    texts = {}
    for i in range(120):  # made up: one text with 0 to 4 words replaced, so that most are related and few are linked
        changed = list(start)
        for place in rng.choice(60, rng.integers(0, 5), replace=False):
            changed[place] = f"other{rng.integers(6)}"
        texts[i] = " ".join(changed)
    sets = {i: set(shingle_set(text).tolist()) for i, text in texts.items()}
    smallest = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert found == smallest


def test_first_shared_elements_bound_the_overlap(spark):
    rng = np.random.default_rng(5)
    sets = {i: set(rng.choice(14, rng.integers(6, 13), replace=False).tolist()) for i in range(60)}
    rows = spark.createDataFrame([(i, e) for i, found in sets.items() for e in found], "id long, element long")
    keyed = linking.prefix_buckets(rows, 0.75).withColumn("component", F.col("id"))
    pairs = {(r.a, r.b) for r in linking.close_pairs(keyed, 0.75).selectExpr(
        "least(id, partner) a", "greatest(id, partner) b").collect()}
    alike = {(a, b) for a, b in combinations(sets, 2) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    assert alike and alike <= pairs


def test_related_lines_are_left_out_before_they_are_paired(spark):
    rng = np.random.default_rng(6)
    start, sets = rng.integers(0, 2**62, 300), {}
    for i in range(150):  # made up: one set with 10 to 120 elements replaced, so that all are related and few alike
        sets[i] = set(rng.choice(start, 300 - rng.integers(10, 120), replace=False).tolist())
        sets[i] |= set(rng.integers(0, 2**62, 300 - len(sets[i])).tolist())
    rows = spark.createDataFrame([(i, e) for i, found in sets.items() for e in found], "id long, element long")
    crowd = spark.range(150).selectExpr("0L key", "id", "id component")
    pairs = [(r.id, r.partner) for r in linking.outlined_pairs(
        crowd, lambda ids: rows.join(ids, "id", "left_semi"), 0.75).collect()]
    alike = {(a, b) for a, b in combinations(sets, 2) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    assert alike and alike <= set(pairs) and len(pairs) < len(alike) + 150 * 149 / 2 / 10


def test_dense_families_need_few_comparisons(spark):
    compared = []

    def verify(pairs):  # made up: half of all pairs are linked
        compared.append(pairs.count())
        return pairs.where(F.xxhash64("a", "b") % 2 == 0)

    def narrow(crowd):
        others = crowd.toDF("key", "partner", "other")
        return crowd.join(others, "key").where("component < other").select("id", "partner")

    found = linking.linked_components(spark.range(200).selectExpr("0L key", "id"), verify, narrow)
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(1, 200)}
    assert sum(compared) < 6000


def test_loose_families_make_few_pairs(spark):
    made = []

    def verify(pairs):  # made up: a fifth of all pairs are linked
        return pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(5)) == 0)

    def narrow(crowd, drawn=None):
        others = (crowd if drawn is None else drawn).toDF("key", "partner", "other")
        pairs = crowd.join(others, "key").where("component < other" if drawn is None else "component != other")
        made.append(pairs.count())
        return pairs.select("id", "partner")

    found = linking.linked_components(spark.range(400).selectExpr("0L key", "id"), verify, narrow, narrow)
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(1, 400)}
    assert sum(made) < 20000


def test_outlines_never_understate_an_overlap():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 2**63, 9000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, size)) for size in (1, 5, 300, 4000, 20000)]
    for x, y in combinations(sets, 2):
        outlines = [pd.Series([near_duplicates.outline(s)]) for s in (x, y)]
        most = near_duplicates.largest_overlaps(*outlines, np.array([len(x)]), np.array([len(y)]))
        assert most[0] >= len(np.intersect1d(x, y))
