"""What readers' visits say about companies, against plain counts."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from filingmap.operators import readers
from filingmap.operators.suggestions import keyword_suggestions
from filingmap.schemas import CIK_COMPANY, READER_VISITS
from tests.conftest import plan_of


@pytest.fixture(scope="module")
def visits(spark, tables_root):
    return spark.read.schema(READER_VISITS).parquet(f"{tables_root}/sf0.01/reader_visits.parquet").cache()


def test_similar_companies_are_found(visits):
    read = defaultdict(set)
    for r in visits.collect():
        for cik in r.ciks or []:
            if r.ip_net and cik:
                read[r.ip_net].add(cik)
    held = defaultdict(set)
    for ip, companies in read.items():
        if len(companies) <= 100:
            for cik in companies:
                held[cik].add(ip)
    held = {c: ips for c, ips in held.items() if len(ips) >= 5}
    wanted = {(a, b): len(held[a] & held[b]) / len(held[a] | held[b]) for a, b in combinations(sorted(held), 2)}
    for least in (0.3, 0.5):
        close = {pair: share for pair, share in wanted.items() if share >= least}
        found = {(r.cik, r.other_cik): r.similarity for r in readers.similar_companies(visits, least).collect()}
        assert found == {pair: pytest.approx(close[pair]) for pair in found}
        assert len(found) >= (0.9 if least == 0.5 else 0.7) * len(close)


def test_sets_read_together_equal_a_plain_count(spark):
    pick = random.Random(2)
    day = dt.datetime(2015, 1, 1)
    lists = [[str(pick.randrange(7)) for _ in range(pick.randrange(5))] for _ in range(150)]
    lists += [None, [], [None, "1", "1"], [str(n) for n in range(300)], ["a", "b", "c", "a"]]
    lists += [["a", "b", "c"]] * 9
    table = spark.createDataFrame([(n, None, day, x) for n, x in enumerate(lists)], READER_VISITS)
    held = [sorted({c for c in x or [] if c and (len(c) == 1)}) for x in lists]
    count = Counter(s for x in held for size in range(2, len(x) + 1) for s in combinations(x, size))
    expected = {s: n for s, n in count.items() if n >= 10}
    assert ("a", "b", "c") in expected
    found = readers.read_together(table).collect()
    assert {tuple(r.companies): r.visits for r in found} == expected and len(found) == len(expected)
    assert all(r["size"] == len(r.companies) for r in found)
    assert readers.read_together(table.where("false")).collect() == []


def all_cuts(days, shortest, start=0):
    yield [start]
    for cut in range(start + shortest, days - shortest + 1):
        for rest in all_cuts(days, shortest, cut):
            yield [start, *rest]


def test_levels_equal_all_possible_cuts():
    dice = np.random.default_rng(1)
    for _ in range(40):
        daily = dice.integers(0, 4, 17).astype(float)
        daily[dice.integers(4, 14):] += dice.integers(0, 5)
        penalty = 1.5 * (np.diff(daily)**2).mean() / 2

        def cost(starts, daily=daily, penalty=penalty):
            spread = sum(((part - part.mean())**2).sum() for part in np.split(daily, starts[1:]))
            return round(spread + penalty * (len(starts) - 1), 6), len(starts), starts

        assert readers.lasting_levels(daily, 3, 1.5) == min(all_cuts(17, 3), key=cost)
        assert readers.lasting_levels(2 * daily, 3, 1.5) == readers.lasting_levels(daily, 3, 1.5)


def test_planted_changes_are_found(spark):
    start = dt.datetime(2015, 1, 1)
    rows = [(start + dt.timedelta(days=d), [c]) for d in range(120) for c, n in
            (("flat", 2 + d % 2), ("up", 1 + d % 2 + 6 * (d >= 60)), ("burst", 1 + d % 2 + 9 * (d == 50))) for _ in range(n)]
    table = spark.createDataFrame([(n, None, *r) for n, r in enumerate(rows)], READER_VISITS)
    assert [(r.cik, r.change_day, r.before, r.after) for r in readers.change_points(table).collect()] == [
        ("up", dt.date(2015, 3, 2), 1.5, 7.5)]
    assert readers.change_points(table.where("false")).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if not (last := row) else [i, *[0] * len(b)]
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    names = [("1", "ACME  STEEL"), ("2", "ACNE\tSTEEL CO"), ("2", "ACME HOLDING"), ("3", "ÉTOILE"), ("4", "AB"), ("5", "STELE")]
    typed = ["acmee", " STEAL ", "étoil", "ettoile", "zq", "steel", None, "  ", "acme stel", "holdnig", "x" * 300, "acmee"]
    found = keyword_suggestions(spark.createDataFrame([(t,) for t in typed], "keyword string"),
                                spark.createDataFrame(names, CIK_COMPANY)).collect()
    words = defaultdict(set)
    for cik, name in names:
        for word in name.split():
            words[word].add(cik)
    terms = {t.strip().upper() for t in typed if t and t.strip() and not any(t.upper() in name for _, name in names)}
    expected = {(t, w, edits(t, w), len(c)) for t in terms for w, c in words.items() if edits(t, w) <= 2}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 5


def test_remainders_of_terms_are_not_sent_whole(spark):
    found = keyword_suggestions(spark.createDataFrame([("acmee",)], "keyword string"),
                                spark.createDataFrame([("1", "ACME STEEL")], CIK_COMPANY))
    assert "SortMergeJoin [rest" in plan_of(found)
