"""Vector operators against all pairs, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingmap.llm.components import connected_components
from filingmap.llm.embedding_duplicates import joined, near_duplicate_vectors
from filingmap.llm.metric_tree import largest_products

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 16)).astype(np.float32)
    points[100:140] = points[100] + rng.normal(size=(40, 16)).astype(np.float32) * 0.15
    points[140:150] = points[7]
    rows = [(i, [float(x) for x in p], 1) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0], 1)]
    return points.astype(float), spark.createDataFrame(rows + odd, SCHEMA)


def test_links_match_all_pairs(vectors):
    points, table = vectors
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(points))
    for _ in points:
        root = np.array([root[row].min() for row in linked])
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert {i: found.pop(i) for i in range(300)} == {i: (linked[i].sum() - 1, root[i]) for i in range(300)}
    assert found == {i: (0, i) for i in range(900, 905)}


def test_links_that_arrive_in_turn_join_whole_groups():
    root = np.arange(7)
    for a, b in (([1, 2], [2, 6]), ([2, 3, 6], [3, 0, 4])):
        root = joined(root, np.array(a), np.array(b))
    assert root.tolist() == [0, 0, 0, 0, 0, 5, 0]


def test_long_chains_stay_whole(spark):
    rng = np.random.default_rng(8)
    chains = rng.normal(size=(40, 1, 16))
    for _ in range(29):  # each step turns by 15 degrees, so that mostly neighbours are linked
        last = chains[:, -1] / np.linalg.norm(chains[:, -1], axis=1, keepdims=True)
        aside = rng.normal(size=last.shape)
        aside -= (aside * last).sum(1, keepdims=True) * last
        aside *= np.tan(np.pi / 12) / np.linalg.norm(aside, axis=1, keepdims=True)
        chains = np.concatenate([chains, (last + aside)[:, None]], axis=1)
    points = rng.permutation(chains.reshape(-1, 16)).astype(np.float32)
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    found = {r.vec_id: r.component_id for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(points))
    for _ in range(60):
        root = np.where(linked, root, len(root)).min(1)
    assert [found[i] for i in range(len(points))] == root.tolist()


def test_links_across_lists_are_counted(spark):
    angles = np.arange(1100) * 2 * np.pi / 1100  # a ring, so that opposite lists touch
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    assert [found[i] for i in range(1100)] == ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()


@pytest.mark.parametrize("count", [1, 5, 6, 300])
def test_search_is_exact(spark, vectors, count):
    points, table = vectors
    scaled = np.floor(64 * points[:count])
    found = largest_products(table.where((F.col("vec_id") < count) | F.col("vec_id").isin(900, 902, 903)),
                             F.col("vec_id") % 20 == 0, k=5).collect()
    expected = []
    for query in range(0, count, 20):
        scores = scaled @ scaled[query]
        best = [i for i in np.lexsort((np.arange(count), -scores)) if i != query][:5]
        expected += [(query, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == expected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)}
