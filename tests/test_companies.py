"""Companies related by their visitors, on small made-up logs."""

import random
from collections import defaultdict

import numpy as np
import pytest
from filingmap.operators.peers import company_groups
from filingmap.schemas import ACCESS_COUNTS


def line(ip, cik, day=1, crawler="0.0"):
    return (f"{ip}.abc", "2016-01-01", "10:00:00", "0.0", f"{cik}.0", "0000000001-16-1", "a", "200.0", "1.0", "0.0",
            "0.0", "0.0", "0.0", crawler, None, f"log2016010{day}.csv.gz")


def visits_with_a_bulk_visitor():
    """Forty visitors with a few companies each, one who opens all 150 each day, and a crawler."""
    pick = random.Random(4)
    rows = [line(f"1.1.{v}", pick.randrange(v % 10 * 15, v % 10 * 15 + 18), day)
            for v in range(40) for day in (1, 2) for _ in range(pick.randrange(1, 7))]
    rows += [line("9.9.9", c, day) for c in range(150) for day in (1, 2)]
    return rows + [line(f"8.8.{v}", c, crawler="1.0") for v in range(3) for c in range(150)] + rows[:50]


def visits_of_many_bulk_visitors():
    """Five visitors who open 40 of 150 companies each day, and thirty who open two."""
    pick = random.Random(7)
    rows = [line(f"9.9.{v}", c, day) for v in range(5) for day in (1, 2) for c in pick.sample(range(150), 40)]
    return rows + [line(f"1.1.{v}", c) for v in range(30) for c in pick.sample(range(20), 2)]


def check_groups(counts, found, groups):
    """No empty group, nearly every company nearest to its own group's mean, and groups that are tighter than one."""
    totals = defaultdict(lambda: defaultdict(int))
    for r in counts:
        if r["count"] > 0:
            totals[r.cik][r.country_iso_code] += r["count"]
    countries = list({c for held in totals.values() for c in held})
    profiles = {k: np.array([held[c] for c in countries]) / sum(held.values()) for k, held in totals.items()}
    assert sorted(r.cik for r in found) == sorted(profiles)
    points = np.array([profiles[r.cik] for r in found])
    group = np.array([r.peer_group for r in found])
    assert set(group) == set(range(groups))
    centres = np.array([points[group == g].mean(0) for g in range(groups)])
    apart = np.sqrt(((points[:, None] - centres)**2).sum(2))
    own = apart[np.arange(len(group)), group]
    assert own == pytest.approx([r.distance for r in found])
    assert [r.companies for r in found] == np.bincount(group)[group].tolist()
    assert (apart.min(1) >= own - 1e-6).mean() >= 0.99
    assert (own**2).sum() <= 0.9 * ((points - points.mean(0))**2).sum()


def test_peer_groups_of_few_profiles(spark):
    codes = ["DE", "FR", "US", None, "JP", "IT", "ES", "SE"]
    rows = [(1, f"{n}", 5, "2016-01-01", codes[0 if n < 900 else n % 8]) for n in range(1000)]
    rows += [(1, "none", 0, "2016-01-01", "GB")]
    table = spark.createDataFrame(rows, ACCESS_COUNTS)
    check_groups(table.collect(), company_groups(table).collect(), 8)
    two = company_groups(table.where("country_iso_code IN ('DE', 'FR')")).collect()
    assert {r.peer_group for r in two} == {0, 1} and max(r.distance for r in two) < 1e-9
    assert company_groups(table.where("false")).collect() == []
